"""Job-role hierarchy documents: categories, sub-categories and paths flattened into one row per
sub-category row and matching path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge import session
from docforge.operators.joins import expand_children, flatten_hierarchy, lookup_parent
from docforge.operators.normalize import normalize_types
from docforge.operators.shape import rename_positional
from docforge.plans import sources as src

#: Document field names of the hierarchy collection, in document order: the category's seven
#: fields, the sub-category's name, description, id, dates and flag, then the path's id, name,
#: description, dates, flag, family id and family name.
HIERARCHY_FIELDS = [
    "jobRoleCategoryId", "jobRoleCategoryName", "jobRoleCategoryDesc", "jobRoleCategoryCode",
    "jrcFromDate", "jrcToDate", "jrcActiveInactiveFlag",
    "jobRoleSubCategoryName", "jobRoleSubCategoryDesc", "jobRoleSubCategoryId",
    "jrscFromDate", "jrscToDate", "jrscActiveInactiveFlag",
    "jobRolePathId", "jobRolePathName", "jobRolePathDesc", "jrpFromDate", "jrpToDate",
    "jrpActiveInactiveFlag", "jobRolePathFamilyId", "jobRolePathFamilyName",
]

#: The hierarchy collection's document id.
HIERARCHY_ID = "jobRolePathId"

#: Source column feeding each document field, as (level prefix, source column).
_FIELD_SOURCES = (
    [("c", c) for c in src.CATEGORY_COLUMNS]
    + [("s", "job_role_sub_category_name"), ("s", "job_role_sub_category_desc"),
       ("s", "job_role_sub_category_id"), ("s", "from_date"), ("s", "to_date"),
       ("s", "active_inactive_flag")]
    + [("p", "job_role_path_id"), ("p", "job_role_path_name"), ("p", "job_role_path_desc"),
       ("p", "from_date"), ("p", "to_date"), ("p", "active_inactive_flag"),
       ("p", "job_role_path_family_id"), ("p", "job_role_path_family_name")]
)


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select([F.col(c).alias(f"{prefix}__{c}") for c in df.columns])


def flatten_roles(category: DataFrame, subcategory: DataFrame, path: DataFrame) -> DataFrame:
    """Raw hierarchy rows: every sub-category row with its category row(s) and path row(s).

    Columns keep their source types and carry a level prefix (``c__``, ``s__``, ``p__``).
    """
    c = _prefixed(category.select(src.CATEGORY_COLUMNS), "c")
    s = _prefixed(subcategory.select(src.SUBCATEGORY_COLUMNS), "s")
    p = _prefixed(path.select(src.PATH_COLUMNS), "p")
    return flatten_hierarchy(s, c, p,
                             middle_to_top=("s__job_role_category_id", "c__job_role_category_id"),
                             middle_to_bottom=("s__job_role_sub_category_id", "p__job_role_sub_category_id"))


def build_role_hierarchy(category: DataFrame, subcategory: DataFrame, path: DataFrame, *,
                         integral: str = "long", on_overflow: str = "error") -> DataFrame:
    """Hierarchy documents: 21 fields, ids as integers, dates as ``yyyy-MM-ddT00:00:00Z``.

    The sub-category level drives both joins, so categories nobody references and paths
    whose sub-category is missing do not appear; ``jobRoleCategoryId`` comes from the category
    side (NULL for a dangling reference) and ``jobRoleSubCategoryId`` from the sub-category.
    """
    flat = flatten_roles(category, subcategory, path)
    ordered = flat.select([F.col(f"{lvl}__{col}") for lvl, col in _FIELD_SOURCES])
    typed = normalize_types(ordered, integral=integral, on_overflow=on_overflow)
    return rename_positional(typed, HIERARCHY_FIELDS)


def hierarchy_sources(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (src.load(spark, source_dir, src.ROLE_CATEGORY),
            src.load(spark, source_dir, src.ROLE_SUBCATEGORY),
            src.load(spark, source_dir, src.ROLE_PATH))


def role_hierarchy_frame(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """The hierarchy documents over the sources in ``source_dir`` (no side effects)."""
    session.prepare(spark)
    return build_role_hierarchy(*hierarchy_sources(spark, source_dir), **options)


def subcategory_category_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sub-category rows with their parent category's attributes, raw; missing parents give NULLs."""
    s = src.load(spark, source_dir, src.ROLE_SUBCATEGORY)
    c = src.load(spark, source_dir, src.ROLE_CATEGORY).select(
        F.col("job_role_category_id").alias("category_id"),
        F.col("job_role_category_name").alias("category_name"),
        F.col("job_role_category_desc").alias("category_desc"),
        F.col("job_role_category_code").alias("category_code"),
        F.col("from_date").alias("category_from_date"),
        F.col("to_date").alias("category_to_date"),
        F.col("active_inactive_flag").alias("category_flag"),
    )
    return lookup_parent(s, c, "job_role_category_id", "category_id")


def subcategory_path_expand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sub-category rows fanned out to their paths, raw; childless sub-categories kept once."""
    s = src.load(spark, source_dir, src.ROLE_SUBCATEGORY)
    p = src.load(spark, source_dir, src.ROLE_PATH).select(
        F.col("job_role_path_id").alias("path_id"),
        F.col("job_role_path_name").alias("path_name"),
        F.col("job_role_path_desc").alias("path_desc"),
        F.col("job_role_sub_category_id").alias("path_sub_category_id"),
        F.col("from_date").alias("path_from_date"),
        F.col("to_date").alias("path_to_date"),
        F.col("active_inactive_flag").alias("path_flag"),
        F.col("job_role_path_family_id").alias("path_family_id"),
        F.col("job_role_path_family_name").alias("path_family_name"),
    )
    out = expand_children(s, p, "job_role_sub_category_id", "path_sub_category_id")
    return out.drop("path_sub_category_id")
