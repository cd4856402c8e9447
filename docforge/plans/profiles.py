"""Size and cardinality profiles of the collections, with approximate percentiles and distinct
counts. Every figure is one aggregate over the whole data; approximations use Spark's
mergeable sketches (percentile digests, HyperLogLog++), so map tasks combine before shuffling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from docforge import session
from docforge.functions.columns import tag_type, utf8_bytes
from docforge.plans import catalog, hierarchy
from docforge.plans import sources as src

#: Percentile sketch accuracy; rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000
#: Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def document_bytes(df: DataFrame) -> Column:
    """Sum of UTF-8 byte lengths of a document's non-NULL string fields; each element of an
    array of one-string structs (a taxonomy tag) counts as one field."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            parts.append(utf8_bytes(c))
        elif (isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType)
              and all(isinstance(x.dataType, StringType) for x in f.dataType.elementType.fields)):
            names = [x.name for x in f.dataType.elementType.fields]
            per_item = F.transform(c, lambda e: sum((utf8_bytes(e[n]) for n in names), F.lit(0)))
            parts.append(F.coalesce(F.aggregate(per_item, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0)))
    total = parts[0].cast("long")
    for p in parts[1:]:
        total = total + p
    return total


def _size_summary(name: str, docs: DataFrame) -> DataFrame:
    sized = docs.select(document_bytes(docs).alias("size"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return sized.agg(F.count(F.lit(1)).alias("n_documents"), F.max("size").alias("max_size"),
                     q.alias("__q")).select(
        F.lit(name).alias("collection"), "n_documents", F.col("max_size").cast("long").alias("max_size"),
        F.col("__q")[0].cast("long").alias("p50_size"), F.col("__q")[1].cast("long").alias("p90_size"),
        F.col("__q")[2].cast("long").alias("p99_size"))


def document_size_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per collection: documents, exact largest size and approximate 50/90/99th percentiles."""
    return _size_summary("role_hierarchy", hierarchy.role_hierarchy_frame(spark, source_dir)).unionByName(
        _size_summary("course_catalog", catalog.course_catalog_frame(spark, source_dir)))


def tags_per_training_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of taxonomy array lengths over tagged catalogue documents."""
    session.prepare(spark)
    training, tags = catalog.catalog_sources(spark, source_dir)
    # An array has one element per tag row of the id, so its length is a count and no array is built.
    per_id = tags.where(F.col(catalog.KEY).isNotNull()).groupBy(catalog.KEY).agg(F.count(F.lit(1)).alias("n"))
    lengths = training.select(catalog.KEY).join(per_id, catalog.KEY).select("n")
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return lengths.agg(F.count(F.lit(1)).alias("n_documents"), F.max("n").cast("long").alias("max_tags"),
                       q.alias("__q")).select(
        "n_documents", "max_tags", F.col("__q")[0].cast("long").alias("p50_tags"),
        F.col("__q")[1].cast("long").alias("p90_tags"), F.col("__q")[2].cast("long").alias("p99_tags"))


def tag_cardinality_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tag type: tag rows (exact) and distinct tag texts (HyperLogLog++ estimate)."""
    session.prepare(spark)
    tags = src.load(spark, source_dir, src.TRAINING_TAXONOMY_TAG).where(F.col("tag_type_tag_lineage").isNotNull())
    return (tags.groupBy(tag_type(F.col("tag_type_tag_lineage")).alias("tag_type"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("tag_type_tag_lineage", DISTINCT_RSD).cast("long")
                 .alias("approx_distinct_tags")))
