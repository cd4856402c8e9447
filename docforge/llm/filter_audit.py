"""How filters interact in every order they could run in, read off decision diagrams.

Documents are first reduced to counts per part and set of failed filters, a few rows however large the
corpus. Each part's counts become a decision diagram with one level per filter, whose nodes carry the
weight of the documents below them and are shared where equal. Swapping neighbouring levels walks the
diagram through all orders, and the path on which every filter passes tells what each step removes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.llm.work import Scratch, kept, table

#: Limits of the five filters: too few words, too many repeated words, too many capitals, symbols, copies.
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = b"#$%&*|"
COPY = 1 << FILTERS.index("E")

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: UTF-8 bytes that continue a character.
FOLLOWING = bytes(range(0x80, 0xC0))
SLICE = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")

COUNTS = ("n", "good", "toxic")
STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


class Diagram:
    """A decision diagram over ``levels`` filters with the weights of all failure masks in its leaves.

    A leaf is a tuple of sums; an inner node is ``(sums, passed, failed)``. ``order`` has the filter of each level.
    """

    def __init__(self, levels: int, counts: dict[int, tuple[int, ...]], width: int = len(COUNTS)):
        self.order = list(range(levels))
        self._shared: dict = {}

        def build(level: int, mask: int):
            if level == levels:
                return self._share((tuple(counts.get(mask, (0,) * width)), None, None))
            return self._node(build(level + 1, mask), build(level + 1, mask | 1 << level))

        self.root = build(0, 0)

    def _share(self, node: tuple) -> tuple:
        return self._shared.setdefault((node[0], id(node[1]), id(node[2])), node)

    def _node(self, passed: tuple, failed: tuple) -> tuple:
        return self._share((tuple(a + b for a, b in zip(passed[0], failed[0], strict=True)), passed, failed))

    def swap(self, level: int) -> None:
        """Exchange the filters of a level and the next one; only these two levels change."""
        def swapped(node: tuple, above: int) -> tuple:
            _, passed, failed = node
            if above:
                return self._node(swapped(passed, above - 1), swapped(failed, above - 1))
            return self._node(self._node(passed[1], failed[1]), self._node(passed[2], failed[2]))

        self.root = swapped(self.root, level)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """Filter, weights kept and weights removed of every step along the path where all filters pass."""
        node = self.root
        for name in self.order:
            _, passed, failed = node
            yield name, passed[0], failed[0]
            node = passed


def adjacent_swaps(n: int) -> list[int]:
    """Places to swap with their successors, one after the other, to see every order of ``n`` items once."""
    swaps: list[int] = []
    for size in range(2, n + 1):
        ahead = list(range(size - 1))
        longer = ahead[::-1]
        for k, at in enumerate(swaps):
            # The newest item stands at the front after every other sweep, which moves the others by one.
            longer += [at + 1, *ahead] if k % 2 == 0 else [at, *ahead[::-1]]
        swaps = longer
    return swaps


def order_report(filters: str, counts: dict[int, tuple[int, ...]]) -> list[dict]:
    """One entry per order of ``filters`` and step, from weights per failure mask."""
    diagram = Diagram(len(filters), counts)
    orders = [(tuple(diagram.order), list(diagram.steps()))]
    for level in adjacent_swaps(len(filters)):
        diagram.swap(level)
        orders.append((tuple(diagram.order), list(diagram.steps())))
    share: dict[int, int] = dict.fromkeys(range(len(filters)), 0)
    fails, unique = dict(share), dict(share)
    for _, steps in orders:
        for place, (name, _, removed) in enumerate(steps):
            share[name] += removed[0]
            # The first filter meets all its failures, the last one only those that no other filter has.
            if place == 0:
                fails[name] = removed[0]
            if place == len(filters) - 1:
                unique[name] = removed[0]
    return [{"filter_order": "".join(filters[k] for k in order), "step": place + 1, "kept": kept[0], "removed": removed[0],
             "redundant": fails[name] - removed[0], "unique_fails": unique[name], "good_lost": removed[1],
             "toxic_lost": removed[2], "shapley": share[name]}
            for order, steps in orders for place, (name, kept, removed) in enumerate(steps)]


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every order of ``filters``, step by step, for every ``part``.

    ``counts`` has ``part, mask, n, good, toxic``: in ``mask`` bit ``k`` is set where filter ``k`` fails. Rows
    with the same part and mask add up; a NULL part counts as the empty string.
    """
    whole = (counts.groupBy(F.coalesce("part", F.lit("")).alias("part"), "mask").agg(*(F.sum(c).alias(c) for c in COUNTS))
             .groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("masks")))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = {m["mask"]: tuple(m[c] for c in COUNTS) for m in row["masks"]}
                steps = [{"part": row["part"], **step} for step in order_report(filters, found)]
                out = pa.Table.from_pylist(steps)
                yield from out.set_column(2, "step", out.column("step").cast(pa.int32())).to_batches()

    return whole.mapInArrow(report, STEPS)


def _word_counts(text: bytes) -> tuple[int, int]:
    """Number of words and of distinct ones; long texts are split up in slices."""
    n, seen, at = 0, set(), 0
    while at < len(text):
        gap = _SPACE.search(text, at + SLICE)
        end = gap.end() if gap else len(text)
        words = text[at:end].split()
        n, at = n + len(words), end
        seen.update(words)
    return n, len(seen)


def text_failures(text: Column) -> Column:
    """Bits of the filters that judge a text by itself; NULL counts as an empty text."""
    def judge(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            raw = value.as_buffer().to_pybytes() if value.is_valid else b""
            words, distinct = _word_counts(raw)
            characters = len(raw.translate(None, FOLLOWING))
            capitals = len(raw) - len(raw.translate(None, CAPITALS))
            fails = (words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * words,
                     100 * capitals > MAX_CAPITALS_PERCENT * characters, len(raw.translate(None, SYMBOLS)) < len(raw))
            out.append(sum(bit << k for k, bit in enumerate(fails)))
        return pa.array(out, pa.int32())

    return F.arrow_udf(judge, "int")(text)


def failure_counts(docs: DataFrame, labels: DataFrame, scratch: Scratch, doc_id: str = "doc_id", text: str = "text",
                   part: str = "lang") -> DataFrame:
    """``part, mask, n, good, toxic`` of all documents under the five filters.

    ``labels`` has ``doc_id, quality, toxic``; a document without a label counts as neither. A copy fails if an equal
    text has a smaller id, wherever it is; rows without an id are never copies, and NULL texts equal empty ones.
    """
    judged = docs.select(docs[doc_id].alias("id"), F.coalesce(docs[part], F.lit("")).alias("part"),
                         text_failures(docs[text]).alias("mask"), F.unhex(F.sha2(F.coalesce(docs[text], F.lit("")), 256)).alias("text"))
    marks = labels.groupBy(labels["doc_id"].alias("id")).agg(F.max((labels["quality"] == 1).cast("int")).alias("good"),
                                                             F.max((labels["toxic"] == 1).cast("int")).alias("toxic"))
    sums = [F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    rows = scratch.keep(judged.join(marks, "id", "left").groupBy("id", "text", "part", "mask").agg(
        F.count("*").alias("n"), F.sum(F.coalesce("good", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic")), "failures")
    # Every text's smallest id with its rows: a partial minimum, so thousands of copies meet as one row a task.
    firsts = (rows.where("id IS NOT NULL").groupBy("text", "id").agg(F.collect_list(F.struct("part", "mask", *COUNTS)).alias("own"))
              .groupBy("text").agg(F.min(F.struct("id", "own")).alias("first")).select(F.inline("first.own"))
              .unionAll(rows.where("id IS NULL").select("part", "mask", *COUNTS)))
    as_copies = rows.select("part", F.col("mask").bitwiseOR(COPY).alias("mask"), *COUNTS)
    not_copies = firsts.select("part", F.col("mask").bitwiseOR(COPY).alias("mask"), *(-F.col(c) for c in COUNTS))
    return as_copies.unionAll(not_copies).unionAll(firsts).groupBy("part", "mask").agg(*sums)


def language_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each of the five filters removes per language, in every order they could run in."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    with Scratch(spark) as scratch:
        return kept(audit_orders(failure_counts(docs, labels, scratch)), "filter_audit")
