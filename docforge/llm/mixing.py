"""Mixing document sources to target weights by Pareto order sampling.

A source's target divided by its size is the number of copies each of its words should get. The
whole part is certain: every document is taken that often. The rest is a probability, and a
Pareto order sample realises it: each document draws random odds, divides them by its inclusion
odds, and the lowest ranks fill what is left of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from docforge.llm.work import WHITE_SPACE, kept, table, word_count

#: Relative weights of the sources in code point order, repeating; a missing source comes last.
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
#: Rank cells per source. Whole cells are decided from their sums; only the cell at the cut is ranked row by row.
CELLS = 1 << 16


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``source, source_size`` with the ``target`` of each source: shares of the total by weight.

    No target exceeds ``max_copies`` times its source; what it gives up goes to the others by
    weight. That is one common level per unit of weight, found from running sums over the sources
    in the order in which they reach their limit.
    """
    order = W.orderBy(F.col("source").isNull(), F.col("source"))
    number = F.row_number().over(order) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (number % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(max_copies)
    by_limit = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before = by_limit.rowsBetween(W.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(0, W.unboundedFollowing)
    every = W.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    # The level rises while sources at their limit are set aside and falls after the last of them.
    shared = F.max("level").over(every)
    return (sizes.withColumn("weight", weight).withColumn("limit", limit).withColumn("level", level)
            .withColumn("target", F.least(F.col("limit"), shared * F.col("weight")))
            .select("source", "source_size", "target"))


def _rank(doc_id: Column, share: Column, seed: int) -> Column:
    """Pareto rank in (0, 1): random odds over inclusion odds, mapped back from odds."""
    draw = (F.xxhash64(F.lit(seed), doc_id).bitwiseAND((1 << 52) - 1).cast("double") + 0.5) / float(1 << 52)
    odds = draw / (1 - draw) * (1 - share) / share
    return odds / (1 + odds)


def plan_mix(sizes: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 7) -> DataFrame:
    """One row per source that fixes which of its documents the mix takes, and how often.

    ``sizes`` has ``id, source, size``, one row per document, and is read several times. Whole
    rank cells are decided from their sums; only the rows of the cell at the cut are ranked one by
    one. The document that then best fills the remaining gap is taken as well.
    """
    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (sources.withColumn("ratio", F.least(ratio, F.lit(float(max_copies)))).withColumn("whole", F.floor("ratio"))
            .withColumn("share", F.col("ratio") - F.col("whole")).withColumn("open", F.col("share") * F.col("source_size"))
            .select(F.col("source").alias("of"), "source_size", "target", "whole", "share", "open"))

    def of_source(rows: DataFrame, limits: DataFrame, how: str = "inner") -> DataFrame:
        return rows.join(limits, F.col("source").eqNullSafe(F.col("of")), how)

    def ranked(limits: DataFrame) -> DataFrame:
        return (of_source(sizes.where("size > 0"), limits.where("share > 0"))
                .withColumn("rank", _rank(F.col("id"), F.col("share"), seed))
                .withColumn("cell", F.floor(F.col("rank") * CELLS)))

    cells = ranked(plan).groupBy("of", "open", "cell").agg(F.sum("size").alias("words"))
    run = W.partitionBy("of").orderBy("cell")
    cut = (cells.withColumn("upto", F.sum("words").over(run)).where("upto >= open").groupBy("of")
           .agg(F.min(F.struct("cell", (F.col("open") - F.col("upto") + F.col("words")).alias("left"))).alias("cut"))
           .select("of", F.col("cut.cell").alias("cut_cell"), F.col("cut.left").alias("left")))
    cut = plan.join(cut.withColumnRenamed("of", "cut_of"), F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of")
    within = W.partitionBy("of").orderBy("rank", "id")
    last = (ranked(cut).where("cell = cut_cell").withColumn("upto", F.sum("size").over(within)).where("upto <= left")
            .groupBy("of").agg(F.max(F.struct("rank", "id")).alias("last"), F.max("upto").alias("used"))
            .withColumnRenamed("of", "last_of"))
    ends = (cut.join(last, F.col("of").eqNullSafe(F.col("last_of")), "left").drop("last_of")
            .withColumn("gap", F.col("left") - F.coalesce("used", F.lit(0)))
            .withColumn("end_rank", F.coalesce("last.rank", F.col("cut_cell") / float(CELLS), F.lit(1.0)))
            .withColumn("end_id", F.col("last.id")).drop("last", "used", "left", "cut_cell", "open"))
    miss = F.abs(F.col("gap") - F.col("size"))
    filler = (ranked(ends).where(~_taken(F.col("rank"), F.col("id"))).where(miss < F.col("gap")).groupBy("of")
              .agg(F.min(F.struct(miss.alias("miss"), "rank", "id")).alias("best"))
              .select(F.col("of").alias("filled"), F.col("best.id").alias("filler_id")))
    return ends.join(filler, F.col("of").eqNullSafe(F.col("filled")), "left").drop("filled", "gap")


def _taken(rank: Column, doc_id: Column) -> Column:
    """Whether a document ranks at or before the last one that fits its source's sample."""
    return (rank < F.col("end_rank")) | F.coalesce((rank == F.col("end_rank")) & (doc_id <= F.col("end_id")), F.lit(False))


def mix(docs: DataFrame, size: Column, plan: DataFrame, doc_id: str = "doc_id", source: str = "source", seed: int = 7) -> DataFrame:
    """``docs`` with ``source_size, target, copies``: how often the planned mix takes each document.

    The draw depends on the seed and the document id, so reruns agree, and repeated rows are taken
    alike. NULL sources form a source of their own. Documents of size 0 are never taken. Existing
    columns of the added names are replaced.
    """
    names = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    rows = docs.select(F.struct(*(docs[c] for c in names)).alias("row"), docs[source].alias("source"),
                       docs[doc_id].alias("id"), size.alias("size"))
    extra = _taken(_rank(F.col("id"), F.col("share"), seed), F.col("id")) | F.coalesce(F.col("id") == F.col("filler_id"), F.lit(False))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.when(F.col("share") > 0, extra.cast("int")).otherwise(0)).otherwise(0)
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select("row.*", "source_size", "target", copies.cast("int").alias("copies")))


def document_sizes(docs: DataFrame, text: str = "text") -> DataFrame:
    """``id, source, size`` of every document, its size in words; counted once and written."""
    return kept(docs.select(docs["doc_id"].alias("id"), docs["source"], word_count(docs[text]).alias("size")), "sizes")


def mixed_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The mix itself: every document as often as it is taken, with its columns unchanged."""
    names = docs.columns
    row = docs.select(F.struct(*(docs[c] for c in names)).alias("row"), docs["doc_id"], docs["source"])
    has_words = F.length(F.translate(F.col("row")[text], WHITE_SPACE, "")).cast("long")
    taken = mix(row, has_words, plan_mix(document_sizes(docs, text))).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    sizes = document_sizes(table(spark, source_dir, "documents"))
    taken = mix(sizes, sizes["size"], plan_mix(sizes), doc_id="id")
    return taken.select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))
