"""Course catalogue documents: one document per training row, with its taxonomy tags nested and
a last-updated time derived over the training object's rows and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from docforge import session
from docforge.operators.nesting import child_counts, greatest_of, nest_counts
from docforge.operators.normalize import normalize_types
from docforge.operators.shape import rename_positional
from docforge.plans import sources as src

#: Document field names for the 27 training columns, in source order.
TRAINING_FIELDS = [
    "trainingObjectId", "trainingType", "activeInactiveFlag", "eventNumber", "trainingTitle",
    "trainingHours", "trainingPrice", "trainingProvider", "firmOrLocal", "deliveryMethod",
    "courseOwnerFirmwideLearning", "courseOwnerLocalOffice", "klpFramework", "coursePriority",
    "courseLevel", "targetAudience", "trainingDescription1", "trainingDescription2",
    "sourceSystem", "trainingAvailability", "sourceDeeplink", "marketingDescription",
    "createDate", "updateDate", "isLatestTrainingVersion", "registerAndLaunchDeeplink",
    "trainingVersionRelationship",
]
#: The nested array of taxonomy tags, its element field, and the derived last-update field.
TAXONOMIES = "trainingTaxonomies"
TAG_FIELD = "tagTypeTagLineage"
LAST_UPDATE = "lastUpdateDate"
CATALOG_FIELDS = TRAINING_FIELDS + [TAXONOMIES, LAST_UPDATE]

KEY = "training_object_id"
TAXONOMY_TYPE = ArrayType(StructType([StructField(TAG_FIELD, StringType())]))


def tag_counts(tags: DataFrame) -> DataFrame:
    """``(training_object_id, tagTypeTagLineage, n, latest)``: tag rows combined per id and tag."""
    renamed = tags.select(KEY, F.col("tag_type_tag_lineage").alias(TAG_FIELD), "update_date")
    return child_counts(renamed, KEY, [TAG_FIELD], "update_date")


def nested_tags(counts: DataFrame) -> DataFrame:
    """``(training_object_id, trainingTaxonomies, tag_latest)``: one row per tagged id."""
    return nest_counts(counts, KEY, [TAG_FIELD], TAXONOMIES, latest_into="tag_latest")


def build_from_counts(training: DataFrame, counts: DataFrame, *, on_overflow: str = "error") -> DataFrame:
    """Catalogue documents from training rows and pre-combined tag counts."""
    return build_from_nested(training, nested_tags(counts), on_overflow=on_overflow)


def build_from_nested(training: DataFrame, nested: DataFrame, *, on_overflow: str = "error") -> DataFrame:
    """Catalogue documents from training rows and the tags nested for each id.

    Rows with an id join their one-row-per-id summary (own latest update, nested tags, tag
    latest update); the last update is the later of the two. Rows with a NULL id match no tag
    and share one last update: the latest of their own update times, from a scalar subquery.
    Timestamps become UTC text and decimals doubles only after all comparisons are made.
    """
    t = training.select(src.TRAINING_COLUMNS)
    keyed_rows = t.where(F.col(KEY).isNotNull())
    own_latest = keyed_rows.groupBy(F.col(KEY).alias("__id")).agg(F.max("update_date").alias("own_latest"))
    summary = own_latest.join(nested, F.col("__id") == F.col(KEY), "left").select(
        "__id", TAXONOMIES, greatest_of("own_latest", "tag_latest").alias("__last"))
    null_group_latest = t.where(F.col(KEY).isNull()).agg(F.max("update_date")).scalar()
    docs = (t.join(summary, F.col(KEY) == F.col("__id"), "left")
            .withColumn("__last", F.when(F.col(KEY).isNull(), null_group_latest).otherwise(F.col("__last"))))
    typed = normalize_types(docs.select(*src.TRAINING_COLUMNS, TAXONOMIES, "__last"),
                            integral="long", on_overflow=on_overflow)
    return rename_positional(typed, CATALOG_FIELDS)


def build_course_catalog(training: DataFrame, tags: DataFrame, *, on_overflow: str = "error") -> DataFrame:
    """Catalogue documents: 29 fields, one per training row, repeats included.

    ``trainingTaxonomies`` holds one ``{tagTypeTagLineage}`` per tag row whose id equals the
    training id exactly, duplicates and NULL tags kept, sorted with NULL first; it is NULL (not
    empty) for a training without tags. ``lastUpdateDate`` is the latest update among all rows of
    the training id and all of its tags.
    """
    return build_from_counts(training, tag_counts(tags), on_overflow=on_overflow)


def catalog_sources(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return (src.load(spark, source_dir, src.TRAINING_REF),
            src.load(spark, source_dir, src.TRAINING_TAXONOMY_TAG))


def course_catalog_frame(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """The catalogue documents over the sources in ``source_dir`` (no side effects)."""
    session.prepare(spark)
    return build_course_catalog(*catalog_sources(spark, source_dir), **options)


def training_tag_arrays(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per tagged training id: its sorted tag array, array length and latest tag update."""
    session.prepare(spark)
    tags = src.load(spark, source_dir, src.TRAINING_TAXONOMY_TAG)
    nested = nested_tags(tag_counts(tags))
    return nested.select(KEY, F.col(TAXONOMIES).alias("tags"), F.size(TAXONOMIES).cast("long").alias("n_tags"),
                         F.col("tag_latest").alias("latest_update"))


def _tag_latest_per_id(tags: DataFrame) -> DataFrame:
    return (tags.where(F.col(KEY).isNotNull()).groupBy(F.col(KEY).alias("__tid"))
            .agg(F.max("update_date").alias("tag_update_date")))


def greatest_update_per_row(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each training row with its tags' latest update and the later of that and its own."""
    session.prepare(spark)
    t, g = catalog_sources(spark, source_dir)
    joined = t.select(KEY, "update_date").join(_tag_latest_per_id(g), F.col(KEY) == F.col("__tid"), "left")
    return joined.select(KEY, "update_date", "tag_update_date",
                         greatest_of("update_date", "tag_update_date").alias("greatest_update"))


def training_last_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each training row with the latest update among its id's rows and tags (raw timestamps)."""
    session.prepare(spark)
    t, g = catalog_sources(spark, source_dir)
    rows = t.select(KEY, "update_date")
    keyed_rows = rows.where(F.col(KEY).isNotNull())
    own = keyed_rows.groupBy(F.col(KEY).alias("__id")).agg(F.max("update_date").alias("own_latest"))
    summary = own.join(_tag_latest_per_id(g), F.col("__id") == F.col("__tid"), "left").select(
        "__id", greatest_of("own_latest", "tag_update_date").alias("last_update_date"))
    keyed = keyed_rows.join(summary, F.col(KEY) == F.col("__id"), "left").drop("__id")
    null_latest = rows.where(F.col(KEY).isNull()).agg(F.max("update_date")).scalar()
    unkeyed = rows.where(F.col(KEY).isNull()).withColumn("last_update_date", null_latest)
    return keyed.unionByName(unkeyed)
