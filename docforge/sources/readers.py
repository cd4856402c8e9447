"""Source readers: whole tables, queries, cached views and chained SQL steps.

Every reader returns a lazy DataFrame and, when asked, registers it as a temporary view so
later SQL steps can refer to it by name. Nothing is read until an action runs, so Spark prunes
columns and pushes filters into the scan of every source.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel


class SourceReadError(RuntimeError):
    """A source could not be read; the message names the view it was meant for."""


def table_path(source_dir: str, table: str) -> str:
    """Location of a table stored as ``<source_dir>/<table>.parquet``."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, location: str, *, view: str | None = None, fmt: str = "parquet",
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a whole table: a path for file formats, a table name for JDBC-like formats.

    ``fmt="parquet"`` (or any file format) loads ``location`` as a path; ``fmt="table"`` reads a
    catalog table; other formats receive ``location`` as their ``dbtable`` option.
    """
    opts = dict(options or {})
    try:
        if fmt == "table":
            df = spark.read.table(location)
        elif fmt in ("parquet", "orc", "json", "csv", "text", "avro"):
            df = spark.read.format(fmt).options(**opts).load(location)
        else:
            df = spark.read.format(fmt).options(**opts).option("dbtable", location).load()
    except Exception as exc:  # the cause is chained; the message says which view failed
        raise SourceReadError(f"cannot read source for view {view or location!r}: {exc}") from exc
    if view:
        df.createOrReplaceTempView(view)
    return df


def read_query(spark: SparkSession, query: str, *, view: str | None = None, fmt: str | None = None,
               options: Mapping[str, str] | None = None, name: str | None = None) -> DataFrame:
    """Run a query at the source and return its result, registered as ``view``.

    With ``fmt`` unset the query is Spark SQL over already registered views or catalog
    tables; otherwise it is handed to the source connector through its ``query`` option
    (JDBC and most warehouse connectors accept it). ``name`` stands for the view in errors where none is registered.
    """
    try:
        if fmt is None:
            df = spark.sql(query)
        else:
            df = spark.read.format(fmt).options(**dict(options or {})).option("query", query).load()
    except Exception as exc:
        raise SourceReadError(f"cannot read source query for view {view or name!r}: {exc}") from exc
    if view:
        df.createOrReplaceTempView(view)
    return df


def slice_predicates(column: str, lower, upper, slices: int) -> list[str]:
    """SQL conditions that share out all rows of a source by ``column``, every row to exactly one.

    ``lower`` and ``upper`` are integers, dates or times and only say where to cut: the first slice also has what lies below
    and the rows without a value, the last one what lies above.
    """
    if slices < 2:
        return ["1 = 1"]
    width = upper - lower
    cuts = [lower + (width * k // slices if isinstance(lower, int) else width * k / slices) for k in range(1, slices)]

    def literal(v) -> str:
        kind = "TIMESTAMP" if isinstance(v, dt.datetime) else "DATE"
        return str(v) if isinstance(v, int) else f"{kind} '{v}'"

    marks = list(map(literal, sorted(set(cuts))))
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(marks, marks[1:])]
    return [f"{column} < {marks[0]} OR {column} IS NULL", *between, f"{column} >= {marks[-1]}"]


def read_query_in_slices(spark: SparkSession, query: str, column: str, lower, upper, slices: int, *, view: str | None = None,
                         fmt: str | None = None, options: Mapping[str, str] | None = None) -> DataFrame:
    """Run a query at the source as several smaller ones, each over its own connection and task.

    The result is that of :func:`read_query`, whatever the bounds and the number of slices; these decide only how evenly the work
    is shared. See :func:`slice_predicates` for the bounds.
    """
    parts = [read_query(spark, f"SELECT * FROM ({query}) sliced WHERE {where}", fmt=fmt, options=options, name=view)
             for where in slice_predicates(column, lower, upper, slices)]
    df = reduce(DataFrame.unionAll, parts)
    if view:
        df.createOrReplaceTempView(view)
    return df


@contextmanager
def cached_view(df: DataFrame, view: str, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Register ``df`` as ``view`` and keep it cached while the block runs.

    Every action inside the block sees the same rows, even if the source changes meanwhile.
    The cache is released and the view dropped on exit. Cached blocks lost with an executor are
    recomputed from the source by Spark.
    """
    cached = df.persist(level)
    cached.createOrReplaceTempView(view)
    try:
        yield cached
    finally:
        cached.sparkSession.catalog.dropTempView(view)
        cached.unpersist()


def run_sql(spark: SparkSession, steps: Iterable[tuple[str | None, str]]) -> DataFrame:
    """Run SQL steps in order; a step with a name registers its result under that name.

    A step may reuse the name of a view it reads, which replaces that view for later steps.
    Returns the last step's result.
    """
    result = None
    for name, sql in steps:
        result = spark.sql(sql)
        if name:
            result.createOrReplaceTempView(name)
    if result is None:
        raise ValueError("run_sql needs at least one step")
    return result
