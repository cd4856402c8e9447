"""Jobs that expose single steps of the document build on one source view: reading, renaming,
type conversion and conformance to the target's declared schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from docforge import session
from docforge.operators.normalize import narrow_decimals, normalize_types
from docforge.operators.shape import conform_schema, rename_positional
from docforge.plans import catalog, hierarchy
from docforge.plans import sources as src
from docforge.sources.readers import cached_view, read_query, read_query_in_slices, read_table, table_path

#: Declared field types of the catalogue index: text and keyword fields as strings, hours and
#: price as doubles, times as document time text, and the nested taxonomy objects.
CATALOG_INDEX_SCHEMA = StructType(
    [StructField(n, DoubleType() if n in ("trainingHours", "trainingPrice") else StringType())
     for n in catalog.TRAINING_FIELDS]
    + [StructField(catalog.TAXONOMIES, ArrayType(StructType([StructField(catalog.TAG_FIELD, StringType())]))),
       StructField(catalog.LAST_UPDATE, StringType())]
)


def source_query_read(spark: SparkSession, source_dir: str, view: str = "training_ref_query") -> DataFrame:
    """Read the training source through a query naming its 27 columns; registered as ``view``."""
    path = table_path(source_dir, src.TRAINING_REF)
    return read_query(spark, f"SELECT {', '.join(src.TRAINING_COLUMNS)} FROM parquet.`{path}`", view=view)


def tag_query_parallel_read(spark: SparkSession, source_dir: str, view: str = "tag_query", slices: int = 8,
                            lower: dt.datetime = dt.datetime(2015, 1, 1), upper: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    """Read the largest source view, the tags, through a query in several slices of its update time."""
    session.prepare(spark)
    path = table_path(source_dir, src.TRAINING_TAXONOMY_TAG)
    query = f"SELECT training_object_id, {src.TAG_COLUMNS[1]} AS tag, update_date FROM parquet.`{path}`"
    return read_query_in_slices(spark, query, "update_date", lower, upper, slices, view=view)


def whole_table_cached_read(spark: SparkSession, source_dir: str, view: str = "role_path_cached") -> DataFrame:
    """Register the whole path table as a cached view while the job runs, and return the rows that it saw.

    They are written to the shared folder once, so nothing stays cached afterwards.
    """
    df = read_table(spark, table_path(source_dir, src.ROLE_PATH)).select(src.PATH_COLUMNS)
    folder = session.fresh_folder(spark, "cached/role_path")
    with cached_view(df, view):
        spark.table(view).write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def positional_rename_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows under the catalogue's document names, by position; values and types unchanged."""
    training = src.load(spark, source_dir, src.TRAINING_REF)
    return rename_positional(training, catalog.TRAINING_FIELDS)


def training_ref_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows with timestamps as UTC text and decimals as doubles; names and order kept."""
    session.prepare(spark)
    return normalize_types(src.load(spark, source_dir, src.TRAINING_REF))


def role_path_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Path rows with 64-bit integer ids and dates as document time text."""
    session.prepare(spark)
    return normalize_types(src.load(spark, source_dir, src.ROLE_PATH), integral="long")


def id_overflow_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sub-category rows with 32-bit ids; ids that do not fit become NULL, never wrapped."""
    return narrow_decimals(src.load(spark, source_dir, src.ROLE_SUBCATEGORY), integral="int", on_overflow="null")


def role_hierarchy_documents_int_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hierarchy documents with 32-bit integer ids under the lenient cast policy."""
    return hierarchy.role_hierarchy_frame(spark, source_dir, integral="int", on_overflow="null")


def conform_catalog_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue documents conformed to the index's declared fields and types."""
    return conform_schema(catalog.course_catalog_frame(spark, source_dir), CATALOG_INDEX_SCHEMA)
