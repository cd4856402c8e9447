"""From raw documents to encoded training text, stage by stage.

Each stage takes the documents its predecessor kept and is written before the next one starts, so
a failed stage can be run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docforge.llm import line_templates, mixing, ngram_join, piece_encoding, quality
from docforge.llm.work import kept, table


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines that recur across documents; those left without words go."""
    return line_templates.cleaned_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    return ngram_join.first_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return piece_encoding.encoded_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line de-duplication", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = kept(stage(spark, docs, source_dir), "pipeline")
    return docs
