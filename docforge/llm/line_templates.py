"""Line de-duplication with a template tree of fixed depth.

A line descends by its number of words and its first words to a leaf. Words with digits are number
fields, all alike; within a leaf, a word that does not recur at its place is variable.
What remains is the line's template, in which plain words must outweigh the number fields. Words are compared
without regard to the case of ASCII letters. Lines whose template recurs in many documents are boilerplate
and go, except in the first document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.llm.word_hashes import mix64, words_of_texts
from docforge.llm.work import WHITE_SPACE, Scratch, kept, table

#: Leading words that lead to a leaf, after the number of words.
DEPTH = 3
#: Documents a template must occur in to count as boilerplate.
MIN_DOCUMENTS = 5
#: Least share of a line's words that its template fixes, number fields included, and least share of plain words among all.
FIXED_SHARE = 0.8
PLAIN_SHARE = 0.5


def _document_key(doc_id: Column, text: Column) -> Column:
    return F.xxhash64(doc_id, text)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _lines_of(depth: int):
    """Every line with a word: its leaf, and its words as hashes, 0 for a word with digits."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 256) for k in range(0, batch.num_rows, 256)):
                data, bounds, starts, ends, words = words_of_texts(part.column(2))
                digits = np.concatenate(([0], np.cumsum((data >= 48) & (data <= 57))))
                words = np.where(digits[ends] > digits[starts], np.uint64(0), words)
                breaks = np.flatnonzero(data == 10)
                line = np.searchsorted(breaks, starts)
                first = np.flatnonzero(np.diff(line, prepend=-1))
                size = np.diff(np.append(first, len(words)))
                leaf = mix64(size.astype(np.uint64))
                for k in range(depth):
                    leaf = np.where(size > k, mix64(leaf + words[np.minimum(first + k, len(words) - 1)]) if len(words) else leaf, leaf)
                text = np.searchsorted(bounds, starts[first], side="right") - 1
                number = line[first] - np.searchsorted(breaks, bounds[text])
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(text)), part.column(1).take(pa.array(text)), pa.array(number.astype(np.int32)),
                    pa.array(leaf.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.append(first, len(words)), pa.int32()), pa.array((words >> np.uint64(32)).astype(np.uint32).view(np.int32))),
                ], names=["document", "id", "line", "leaf", "words"])

    return read


def boilerplate_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", depth: int = DEPTH,
                      min_documents: int = MIN_DOCUMENTS, fixed_share: float = FIXED_SHARE) -> DataFrame:
    """``document, line`` of every line to drop: its document's key and its place in it, from 0."""
    rows = docs.select(_document_key(docs[doc_id], docs[text]).alias("document"), docs[doc_id].cast("long").alias("id"), docs[text].alias("text"))
    # Only where rows repeat are the texts worth a shuffle.
    if not rows.groupBy("document").agg(F.count("*").alias("n")).where("n > 1").isEmpty():
        rows = rows.dropDuplicates(["document"])
    lines = rows.mapInArrow(_lines_of(depth), "document long, id long, line int, leaf long, words array<int>")
    # Leaves that too few documents reach need no templates; counting them takes only hashes.
    leaves = (lines.groupBy("leaf", "document").agg(F.lit(1).alias("one")).groupBy("leaf").agg(F.count("*").alias("n"))
              .where(F.col("n") >= min_documents).select("leaf"))
    with Scratch(docs.sparkSession) as scratch:
        busy = scratch.keep(lines.join(leaves, "leaf", "left_semi"), "lines")
        return kept(_recurring(busy, min_documents, fixed_share), "boilerplate")


def _recurring(busy: DataFrame, min_documents: int, fixed_share: float) -> DataFrame:
    """``document, line`` of the lines whose template recurs, without each template's first document."""
    # Words and number fields that recur at their place in the leaf are fixed, others variable.
    places = busy.select("leaf", "document", "line", "id", F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
    fixed = (places.groupBy("leaf", "at", "word").agg(F.count("*").alias("uses"))
             .where(F.col("uses") >= min_documents).select("leaf", "at", "word"))
    hashed = F.xxhash64("at", "word")
    templates = (places.join(fixed, ["leaf", "at", "word"]).groupBy("document", "line", "leaf")
                 .agg(F.min("id").alias("id"), F.max("n").alias("n"), F.count("*").alias("n_fixed"), F.count_if(F.col("word") != 0).alias("n_plain"),
                      F.sum(hashed.cast("decimal(20,0)")).alias("template"))
                 .where((F.col("n_fixed") >= fixed_share * F.col("n")) & (F.col("n_plain") >= PLAIN_SHARE * F.col("n"))))
    recurring = (templates.groupBy("leaf", "template", "document").agg(F.min("id").alias("id"))
                 .groupBy("leaf", "template").agg(F.count("*").alias("documents"), F.min(F.struct("id", "document")).alias("first"))
                 .where(F.col("documents") >= min_documents).select("leaf", "template", F.col("first.document").alias("first")))
    return templates.join(recurring, ["leaf", "template"]).where("document <> first").select("document", "line")


def drop_boilerplate(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, plus ``n_lines`` and ``n_dropped``.

    Documents without boilerplate keep their text byte for byte, NULL included. Repeated rows are
    one document. Blank lines always stay. Existing columns of the added names are replaced.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    dropped = (boilerplate_lines(docs, doc_id, text, **limits).groupBy("document")
               .agg(F.collect_set("line").alias("dropped")))
    rows = docs.select(F.struct(*(docs[c] for c in names)).alias("row"), _document_key(docs[doc_id], docs[text]).alias("document"))
    body = F.col("row")[text]
    left = F.array_join(F.filter(_lines(body), lambda _, i: ~F.array_contains("dropped", i)), "\n")
    return (rows.join(dropped, "document", "left").withColumn("clean", F.when(F.col("dropped").isNull(), body).otherwise(left))
            .select(*(F.col("clean").alias(c) if c == text else F.col("row")[c].alias(c) for c in names),
                    F.when(body.isNull(), 0).otherwise(F.size(_lines(body))).cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")))


def cleaned_documents(docs: DataFrame, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """``docs`` without boilerplate lines and without the documents that lose all their words to them.

    Columns stay as they are, but for the length in ``n_chars``, which follows the new text.
    """
    clean = drop_boilerplate(docs, text=text)
    left = clean.where((F.col("n_dropped") == 0) | (F.length(F.translate(clean[text], WHITE_SPACE, "")) > 0))
    length = F.when(left["n_dropped"] > 0, F.length(left[text])).otherwise(left[n_chars]).cast(docs.schema[n_chars].dataType) if n_chars in docs.columns else None
    return left.select(*(length.alias(c) if c == n_chars else left[c] for c in docs.columns))


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    return drop_boilerplate(table(spark, source_dir, "documents").select("doc_id", "text"))
