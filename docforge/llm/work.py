"""Shared steps of the training-data jobs: table access, intermediate tables, word splitting."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.session import fresh_folder
from docforge.sinks.files import remove_own

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """``df`` written once as Parquet in the shared folder and read back, with the folder's path.

    Cuts the lineage, so a lost executor costs a reread and not a recomputation, and lets
    several later steps use a costly result. The session must name a shared folder in
    ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, purpose)
    df.write.parquet(folder)
    # Spark deletes the shuffle files of finished steps when their plans are garbage-collected, and
    # holds on to the last one until another job has run.
    spark.range(1).count()
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(folder), folder


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder for results that the caller still reads later."""
    return written(df, purpose)[0]


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """``key`` set to ``value`` for the jobs that run inside, and as it was afterwards."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


class Scratch:
    """Tables written for one computation and removed at its end, when its result is written too."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folders = spark, []

    def __enter__(self) -> Scratch:
        return self

    def keep(self, df: DataFrame, purpose: str) -> DataFrame:
        df, folder = written(df, purpose)
        self.folders.append(folder)
        return df

    def drop_all_but_last(self) -> None:
        for folder in self.folders[:-1]:
            remove_own(self.spark, folder)
        del self.folders[:-1]

    def __exit__(self, *error) -> None:
        for folder in self.folders:
            remove_own(self.spark, folder)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text as an array; NULL counts as an empty text."""
    plain = F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, " " * len(WHITE_SPACE))
    return F.array_remove(F.split(plain, " "), "")


def word_count(text: Column) -> Column:
    """Number of words as a long; NULL has none."""
    return F.size(words_of(text)).cast("long")
