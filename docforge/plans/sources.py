"""The five source views of the learning catalogue and job-role reference data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docforge.sources.readers import read_table, table_path

ROLE_CATEGORY = "role_category"
ROLE_SUBCATEGORY = "role_subcategory"
ROLE_PATH = "role_path"
TRAINING_REF = "training_ref"
TRAINING_TAXONOMY_TAG = "training_taxonomy_tag"

#: Source columns, in source order.
CATEGORY_COLUMNS = [
    "job_role_category_id", "job_role_category_name", "job_role_category_desc",
    "job_role_category_code", "from_date", "to_date", "active_inactive_flag",
]
SUBCATEGORY_COLUMNS = [
    "job_role_sub_category_id", "job_role_sub_category_name", "job_role_sub_category_desc",
    "job_role_category_id", "from_date", "to_date", "active_inactive_flag",
]
PATH_COLUMNS = [
    "job_role_path_id", "job_role_path_name", "job_role_path_desc", "job_role_sub_category_id",
    "from_date", "to_date", "active_inactive_flag", "job_role_path_family_id",
    "job_role_path_family_name",
]
TRAINING_COLUMNS = [
    "training_object_id", "training_type", "active_inactive_flag", "event_number",
    "training_title", "training_hours", "training_price", "training_provider", "firm_or_local",
    "delivery_method", "course_owner_firmwide_learning", "course_owner_local_office",
    "klp_framework", "course_priority", "course_level", "target_audience",
    "training_description1", "training_description2", "source_system", "training_availability",
    "source_deeplink", "marketing_description", "creation_date", "update_date",
    "is_latest_training_version", "register_and_launch_deeplink", "training_version_relationship",
]
TAG_COLUMNS = ["training_object_id", "tag_type_tag_lineage", "update_date"]

SOURCE_COLUMNS = {
    ROLE_CATEGORY: CATEGORY_COLUMNS,
    ROLE_SUBCATEGORY: SUBCATEGORY_COLUMNS,
    ROLE_PATH: PATH_COLUMNS,
    TRAINING_REF: TRAINING_COLUMNS,
    TRAINING_TAXONOMY_TAG: TAG_COLUMNS,
}


def load(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One source view, read in full with its documented columns in source order."""
    return read_table(spark, table_path(source_dir, table), view=None).select(SOURCE_COLUMNS[table])
