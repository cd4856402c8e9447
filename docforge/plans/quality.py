"""Data-quality reports on the source views: what the documents will drop, split or repeat.

Each report is one declarative Spark plan: anti joins for orphans and dangling references,
partial aggregates for counts, no data pulled to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from docforge import session
from docforge.functions.columns import normal_tag_form
from docforge.plans import hierarchy
from docforge.plans import sources as src

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1

#: Join-key columns of the sources, in report order.
JOIN_KEYS = [
    (src.ROLE_CATEGORY, "job_role_category_id"),
    (src.ROLE_SUBCATEGORY, "job_role_sub_category_id"),
    (src.ROLE_SUBCATEGORY, "job_role_category_id"),
    (src.ROLE_PATH, "job_role_path_id"),
    (src.ROLE_PATH, "job_role_sub_category_id"),
    (src.TRAINING_REF, "training_object_id"),
    (src.TRAINING_TAXONOMY_TAG, "training_object_id"),
]

ALL_SOURCES = [src.ROLE_CATEGORY, src.ROLE_SUBCATEGORY, src.ROLE_PATH, src.TRAINING_REF,
               src.TRAINING_TAXONOMY_TAG]


def _distinct_keys(df: DataFrame, col: str, alias: str = "__k") -> DataFrame:
    return df.select(F.col(col).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _row_identity(df: DataFrame) -> Column:
    """A struct of every column, for counting distinct rows with NULL equal to NULL."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def orphan_role_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Path rows whose sub-category is NULL or missing; they appear in no hierarchy document."""
    session.prepare(spark)
    p = src.load(spark, source_dir, src.ROLE_PATH)
    s_keys = _distinct_keys(src.load(spark, source_dir, src.ROLE_SUBCATEGORY), "job_role_sub_category_id")
    return p.join(s_keys, F.col("job_role_sub_category_id") == F.col("__k"), "left_anti")


def dangling_category_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sub-category rows naming a category id that does not exist (NULL ids not listed)."""
    session.prepare(spark)
    s = src.load(spark, source_dir, src.ROLE_SUBCATEGORY)
    c_keys = _distinct_keys(src.load(spark, source_dir, src.ROLE_CATEGORY), "job_role_category_id")
    return (s.where(F.col("job_role_category_id").isNotNull())
            .join(c_keys, F.col("job_role_category_id") == F.col("__k"), "left_anti"))


def unused_role_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category ids no sub-category references, with their number of versions."""
    session.prepare(spark)
    c = src.load(spark, source_dir, src.ROLE_CATEGORY)
    used = _distinct_keys(src.load(spark, source_dir, src.ROLE_SUBCATEGORY), "job_role_category_id")
    return (c.join(used, F.col("job_role_category_id") == F.col("__k"), "left_anti")
            .groupBy("job_role_category_id").agg(F.count(F.lit(1)).alias("n_versions")))


def orphan_training_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag ids matching no training id exactly, with their tag row counts (NULL ids as one row)."""
    session.prepare(spark)
    g = src.load(spark, source_dir, src.TRAINING_TAXONOMY_TAG)
    t_keys = _distinct_keys(src.load(spark, source_dir, src.TRAINING_REF), "training_object_id")
    per_id = g.groupBy("training_object_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return per_id.join(t_keys, F.col("training_object_id") == F.col("__k"), "left_anti")


def untagged_trainings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training ids with no tag row, with their number of source rows."""
    session.prepare(spark)
    t = src.load(spark, source_dir, src.TRAINING_REF)
    g_keys = _distinct_keys(src.load(spark, source_dir, src.TRAINING_TAXONOMY_TAG), "training_object_id")
    per_id = (t.where(F.col("training_object_id").isNotNull()).groupBy("training_object_id")
              .agg(F.count(F.lit(1)).alias("n_versions")))
    return per_id.join(g_keys, F.col("training_object_id") == F.col("__k"), "left_anti")


def hierarchy_fanout_per_subcategory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sub-category id: hierarchy documents produced, and how many of them lack a path."""
    docs = hierarchy.role_hierarchy_frame(spark, source_dir)
    return (docs.groupBy(F.col("jobRoleSubCategoryId").alias("job_role_sub_category_id"))
            .agg(F.count(F.lit(1)).alias("n_documents"),
                 F.count_if(F.col("jobRolePathId").isNull()).alias("n_without_path")))


def null_id_hierarchy_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hierarchy documents without a path id, counted per sub-category id."""
    docs = hierarchy.role_hierarchy_frame(spark, source_dir)
    return (docs.where(F.col("jobRolePathId").isNull()).groupBy("jobRoleSubCategoryId")
            .agg(F.count(F.lit(1)).alias("n_documents")))


def repeated_path_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Path ids carried by several hierarchy documents, with how many of those differ.

    Counts are pre-combined per distinct document, so a path id shared by many rows is
    reduced map-side before the final count.
    """
    docs = hierarchy.role_hierarchy_frame(spark, source_dir).where(F.col("jobRolePathId").isNotNull())
    per_doc = docs.groupBy(*[F.col(c) for c in docs.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return (per_doc.groupBy("jobRolePathId")
            .agg(F.sum("__n").alias("n_documents"), F.count(F.lit(1)).alias("n_distinct_documents"))
            .where(F.col("n_documents") > 1))


def repeated_training_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training ids with several source rows: rows, distinct rows and rows flagged latest."""
    session.prepare(spark)
    t = src.load(spark, source_dir, src.TRAINING_REF).where(F.col("training_object_id").isNotNull())
    per_row = t.groupBy(*[F.col(c) for c in t.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return (per_row.groupBy("training_object_id")
            .agg(F.sum("__n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"),
                 F.sum(F.when(F.col("is_latest_training_version") == "Y", F.col("__n")).otherwise(0))
                 .alias("n_flagged_latest"))
            .where(F.col("n_rows") > 1))


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source view: all rows and distinct rows (NULL equal to NULL, exact text)."""
    session.prepare(spark)
    parts = []
    for name in ALL_SOURCES:
        df = src.load(spark, source_dir, name)
        distinct_rows = df.groupBy(*[F.col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(distinct_rows.agg(F.sum("__n").cast("long").alias("n_rows"),
                                       F.count(F.lit(1)).alias("n_distinct_rows"))
                     .select(F.lit(name).alias("source_table"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                             "n_distinct_rows"))
    return _union_all(parts)


def null_join_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per join-key column: the table's rows and those with a NULL key (empty text is not NULL)."""
    session.prepare(spark)
    parts = []
    for table, col in JOIN_KEYS:
        df = src.load(spark, source_dir, table)
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(col).isNull()).alias("n_null"))
                     .select(F.lit(table).alias("source_table"), F.lit(col).alias("key_column"),
                             "n_rows", "n_null"))
    return _union_all(parts)


def id_overflow_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scale-0 decimal values in the role tables that a strict 32-bit cast would reject."""
    session.prepare(spark)
    parts = []
    for table in (src.ROLE_CATEGORY, src.ROLE_SUBCATEGORY, src.ROLE_PATH):
        df = src.load(spark, source_dir, table)
        for f in df.schema.fields:
            if isinstance(f.dataType, DecimalType) and f.dataType.scale == 0:
                v = F.col(f.name)
                parts.append(
                    df.where(v.isNotNull() & ((v < INT32_MIN) | (v > INT32_MAX)))
                    .groupBy(v.cast("decimal(38,0)").alias("id_value")).agg(F.count(F.lit(1)).alias("n_rows"))
                    .select(F.lit(table).alias("source_table"), F.lit(f.name).alias("source_column"),
                            "id_value", "n_rows"))
    return _union_all(parts)


def unicode_tag_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tags that differ only by case, surrounding spaces or Unicode form.

    Tag rows are first combined per distinct text (a partial aggregate), so the normal form is
    computed once per distinct tag, not once per row.
    """
    session.prepare(spark)
    g = src.load(spark, source_dir, src.TRAINING_TAXONOMY_TAG)
    per_text = (g.where(F.col("tag_type_tag_lineage").isNotNull()).groupBy("tag_type_tag_lineage")
                .agg(F.count(F.lit(1)).alias("__n")))
    normal = per_text.withColumn("normalized_tag", normal_tag_form(F.col("tag_type_tag_lineage")))
    return (normal.groupBy("normalized_tag")
            .agg(F.count(F.lit(1)).alias("n_variants"),
                 F.sort_array(F.collect_list("tag_type_tag_lineage")).alias("variants"),
                 F.sum("__n").alias("n_rows"))
            .where(F.col("n_variants") >= 2))


def tag_facet_training_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per normalised tag facet (NFC, trimmed, lower-cased): how many existing training
    objects carry it, how many tag rows and how many distinct spellings feed it.

    This is what a search facet on the catalogue would count once spellings are merged. The
    normal form is computed once per distinct tag text and joined back. Rows are combined by
    (training id, tag) before any join, so a training with very many tag rows, such as a
    catalogue-wide bundle, brings no more than its distinct tags to one task.
    """
    session.prepare(spark)
    t_keys = _distinct_keys(src.load(spark, source_dir, src.TRAINING_REF), "training_object_id")
    # The keys are distinct, so an inner join keeps each pair once. Spark would move a semi join before the aggregate.
    per_pair = (src.load(spark, source_dir, src.TRAINING_TAXONOMY_TAG)
                .where(F.col("tag_type_tag_lineage").isNotNull())
                .groupBy("training_object_id", "tag_type_tag_lineage").agg(F.count(F.lit(1)).alias("__n"))
                .join(t_keys, F.col("training_object_id") == F.col("__k")).drop("__k"))
    texts = (per_pair.select("tag_type_tag_lineage").distinct()
             .withColumn("normalized_tag", normal_tag_form(F.col("tag_type_tag_lineage"))))
    per_training = (per_pair.join(texts, "tag_type_tag_lineage").groupBy("normalized_tag", "training_object_id")
                    .agg(F.sum("__n").alias("__n")))
    per_text = texts.groupBy("normalized_tag").agg(F.count(F.lit(1)).alias("n_variants"))
    return (per_training.groupBy("normalized_tag")
            .agg(F.count(F.lit(1)).alias("n_trainings"), F.sum("__n").cast("long").alias("n_rows"))
            .join(per_text, "normalized_tag")
            .select("normalized_tag", "n_trainings", "n_rows", "n_variants"))
