"""Near-duplicate embeddings by random projection trees.

Every tree projects the vectors on random directions and halves the table at the medians, level by
level, so similar vectors mostly end in the same leaf, also where the table is dense. All vectors
of a leaf are compared. Trees are added until made-up partners at the threshold, drawn towards
other vectors of the table, share a leaf with the wanted probability. Where the sample behind the
trees is too small for as many leaves as the table needs, every full leaf is split further at medians
of its own rows. Links are then counted in full within each group, so the leaves bound the search and
not the result.

Equal vectors take part once, weighted by their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.llm.components import components
from docforge.llm.work import Scratch, kept, table

#: Share of the isolated pairs at the threshold that meet in a leaf of some tree.
RECALL = 0.99
#: Vectors of a leaf, about, at most. Leaves that hold over twice as many are split again.
LEAF = 2048
#: Levels that a full leaf gains in one pass over the table, and rows of its sample for each new leaf.
LEVELS_AT_ONCE, SPLIT_ROWS = 6, 16
#: Passes after which only vectors of one direction can still fill a leaf.
MOST_PASSES = 8
#: Trees at least; members of larger groups find each other through several links.
LEAST_TREES = 8
#: Trees whose leaves are shuffled in one step, which bounds the disk that a step takes.
TREES_AT_ONCE = 16
#: Vectors and numbers in the sample that the trees are built from, at most.
SAMPLE_ROWS, SAMPLE_NUMBERS = 65_536, 4_000_000
PROBES = 1000
#: Vectors of a group that are compared as one block when its links are counted.
BLOCK = 256


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    flat = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.sqrt((flat * flat).sum(axis=1, keepdims=True))


def usable(embeddings: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``id, vector`` of the rows that can be compared: an id, and finite components that are not all 0."""
    vector = embeddings[embedding].cast("array<double>")
    rows = embeddings.select(embeddings[vec_id].cast("long").alias("id"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))


class Tree:
    """Random directions, one for each level, and the medians that split every node."""

    def __init__(self, sample: np.ndarray, depth: int, seed: int):
        self.directions = np.random.default_rng([seed, sample.shape[1]]).standard_normal((sample.shape[1], depth))
        self.medians: list[np.ndarray] = []
        heights, node = sample @ self.directions, np.zeros(len(sample), np.int64)
        for level in range(depth):
            order = np.lexsort((heights[:, level], node))
            sizes = np.bincount(node, minlength=1 << level)
            middle = np.minimum(np.cumsum(sizes) - sizes + sizes // 2, len(sample) - 1)
            self.medians.append(heights[order[middle], level])
            node = 2 * node + (heights[:, level] >= self.medians[level][node])

    def leaves(self, units: np.ndarray) -> np.ndarray:
        heights, node = units @ self.directions, np.zeros(len(units), np.int64)
        for level, medians in enumerate(self.medians):
            node = 2 * node + (heights[:, level] >= medians[node])
        return node

    def part(self, a: np.ndarray, b: np.ndarray, sample: np.ndarray, levels: int, seed: int) -> np.ndarray:
        """Whether ``a[i]`` and ``b[i]`` would part on ``levels`` more levels, judged by the sample's rows in their leaf."""
        directions = np.random.default_rng([seed, levels]).standard_normal((sample.shape[1], levels))
        own, rows = self.leaves(a), self.leaves(sample)
        heights, sides = sample @ directions, (a @ directions, b @ directions)
        parted = np.zeros(len(a), bool)
        for leaf in np.unique(own):
            here = own == leaf
            medians = np.median(heights[rows == leaf], axis=0)
            parted[here] = ((sides[0][here] >= medians) != (sides[1][here] >= medians)).any(axis=1)
        return parted


def _partners(sample: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the sample without a link in it, and for each a made-up one at the threshold."""
    own, other = sample[:PROBES], np.roll(sample, 1, axis=0)[:PROBES]
    alone = (own @ sample[:8 * PROBES].T >= cosine).sum(axis=1) < 2
    own, other = own[alone], other[alone]
    away = other - (own * other).sum(axis=1, keepdims=True) * own
    length = np.sqrt((away * away).sum(axis=1, keepdims=True))
    fit = length[:, 0] > 1e-6
    return own[fit], cosine * own[fit] + np.sqrt(1 - cosine * cosine) * away[fit] / length[fit]


def plan_trees(sample: np.ndarray, n: int, cosine: float) -> list[Tree]:
    """Enough trees for ``n`` vectors of which ``sample`` holds some, as rows of length 1."""
    wanted = max(0, int(np.ceil(np.log2(n / LEAF))))
    depth = min(wanted, int(np.log2(max(1, len(sample) / 8))))
    if not depth:
        return [Tree(sample, 0, 0)]
    own, partners = _partners(sample, cosine)
    trees, met = [], np.zeros(len(own), bool)
    while len(trees) < LEAST_TREES or met.sum() < RECALL * len(met):
        trees.append(Tree(sample, depth, len(trees)))
        together = trees[-1].leaves(own) == trees[-1].leaves(partners)
        if wanted > depth:
            together &= ~trees[-1].part(own, partners, sample, wanted - depth, len(trees))
        met |= together
    return trees


def _forests(rows: DataFrame, cosine: float) -> tuple[dict[int, list[Tree]], bool]:
    """Trees for the vectors of every length, built from those with the smallest hashes of their ids.

    Also tells whether the sample was too small to give some length as many leaves as it needs.
    """
    sizes = {r["length"]: r["n"] for r in rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return {}, False
    shares = {k: min(SAMPLE_ROWS, max(1000, SAMPLE_NUMBERS // k)) / n for k, n in sizes.items()}
    share = F.create_map(*(F.lit(x) for k, v in shares.items() for x in (k, float(v))))[F.size("vector")]
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)).select("vector").toArrow()["vector"].combine_chunks()
    lengths = np.asarray(sample.value_lengths())
    units = {k: _units(sample.filter(pa.array(lengths == k))) if (lengths == k).any() else np.zeros((1, k)) for k in sizes}
    forests = {k: plan_trees(units[k], n, cosine) for k, n in sizes.items()}
    return forests, any(n > LEAF << len(forests[k][0].medians) for k, n in sizes.items())


def _in_leaves(rows: DataFrame, forests: dict[int, list[Tree]], first: int) -> DataFrame:
    """One row per vector and tree, for ``TREES_AT_ONCE`` trees from ``first`` on."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column(1).value_lengths())
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                for some in (part.slice(k, 1000) for k in range(0, part.num_rows, 1000)):
                    units = _units(some.column(1))
                    for number, tree in enumerate(forests[int(length)][first:first + TREES_AT_ONCE]):
                        yield pa.RecordBatch.from_arrays([
                            pa.array(np.full(len(units), length, np.int32)), pa.array(np.full(len(units), number, np.int32)),
                            pa.array(tree.leaves(units)), some.column(0), some.column(1),
                        ], names=["length", "tree", "leaf", "id", "vector"])

    return rows.select("id", "vector").mapInArrow(place, "length int, tree int, leaf long, id long, vector array<double>")


def _split_full(placed: DataFrame, scratch: Scratch) -> DataFrame:
    """``placed`` with the leaves that are too full split at medians of a sample of their own rows.

    The sample of a leaf is bounded by the leaves it gains in a pass, so no task holds a full leaf.
    """
    leaf = ["length", "tree", "leaf"]

    def directions(length: int, tree: int, number: int) -> np.ndarray:
        return np.random.default_rng([length, tree, number]).standard_normal((length, LEVELS_AT_ONCE))

    for number in range(MOST_PASSES):
        full = scratch.keep(placed.groupBy(leaf).agg(F.count("*").alias("n")).where(F.col("n") > 2 * LEAF)
                            .withColumn("levels", F.least(F.lit(LEVELS_AT_ONCE), F.ceil(F.log2(F.col("n") / LEAF))).cast("int")), "full")
        if full.isEmpty():
            break

        def medians(rows: pa.Table) -> pa.Table:
            length, tree, levels = (rows[c][0].as_py() for c in ("length", "tree", "levels"))
            heights = _units(rows["vector"].combine_chunks()) @ directions(length, tree, number)
            # Node k has the nodes 2k + 1 and 2k + 2 below it.
            found, nodes = [], [np.arange(len(heights))]
            for level in range(levels):
                below = []
                for node in nodes:
                    middle = np.median(heights[node, level]) if len(node) else 0.0
                    above = heights[node, level] >= middle
                    found.append(middle)
                    below += [node[~above], node[above]]
                nodes = below
            return pa.table({c: rows[c][:1] for c in leaf} | {"medians": pa.array([found], pa.list_(pa.float64()))})

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths, trees, sizes = (np.asarray(x) for x in (batch["length"], batch["tree"], batch["medians"].value_lengths()))
                for length, tree, size in np.unique(np.stack([lengths, trees, sizes]), axis=1).T.tolist():
                    part = batch.filter(pa.array((lengths == length) & (trees == tree) & (sizes == size)))
                    heights = _units(part["vector"]) @ directions(length, tree, number)
                    splits = np.asarray(part["medians"].flatten()).reshape(-1, size)
                    node, row = np.zeros(part.num_rows, np.int64), np.arange(part.num_rows)
                    for level in range(size.bit_length()):
                        node = 2 * node + 1 + (heights[:, level] >= splits[row, node])
                    leaves = (np.asarray(part["leaf"]) << LEVELS_AT_ONCE) + node - size
                    yield pa.RecordBatch.from_arrays([part["length"], part["tree"], pa.array(leaves), part["id"], part["vector"]], names=[*leaf, "id", "vector"])

        share = SPLIT_ROWS * F.pow(F.lit(2.0), "levels") / F.col("n")
        some = placed.join(full, leaf).where(F.pmod(F.xxhash64("id", F.lit(number)), F.lit(1 << 30)) < share * (1 << 30))
        splits = some.groupBy(leaf).applyInArrow(medians, "length int, tree int, leaf long, medians array<double>")
        # A leaf without a row in its sample waits for the next pass.
        both = placed.join(scratch.keep(splits, "splits"), leaf, "left")
        moved = both.where("medians IS NOT NULL").mapInArrow(place, placed.schema)
        # Leaves that stay move to numbers that no split leaf has.
        stay = both.where("medians IS NULL").select("length", "tree", (F.shiftleft("leaf", LEVELS_AT_ONCE)).alias("leaf"), "id", "vector")
        placed = scratch.keep(moved.unionAll(stay), "leaves")
    return placed


def _joined(a: np.ndarray, b: np.ndarray, near: np.ndarray) -> list[tuple[int, int]]:
    """Enough of the links ``near[i, j]`` between ``a[i]`` and ``b[j]`` to connect all they connect."""
    label: dict[int, int] = {}

    def root(x: int) -> int:
        while label.setdefault(x, x) != x:
            label[x] = x = label[label[x]]
        return x

    found = []
    for i in np.flatnonzero(near.any(axis=1)):
        own = root(int(a[i]))
        for other in b[near[i]].tolist():
            theirs = root(other)
            if theirs != own:
                label[theirs] = own
                found.append((int(a[i]), other))
    return found


def neighbour_links(rows: DataFrame, cosine: float, scratch: Scratch) -> DataFrame:
    """``a, b`` links between vectors that share a leaf of some tree and are similar enough."""
    def compare(leaf: pa.Table) -> pa.Table:
        ids, units = np.asarray(leaf["id"]), _units(leaf["vector"].combine_chunks())
        found = []
        for i in range(0, len(ids), LEAF):
            for j in range(i, len(ids), LEAF):
                a, b = ids[i:i + LEAF], ids[j:j + LEAF]
                found += _joined(a, b, (units[i:i + LEAF] @ units[j:j + LEAF].T >= cosine) & (a[:, None] != b[None, :]))
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    forests, coarse = _forests(rows, cosine)
    found = []
    for first in range(0, max(map(len, forests.values()), default=1), TREES_AT_ONCE):
        with Scratch(rows.sparkSession) as own:
            placed = _in_leaves(rows, forests, first)
            if coarse:
                placed = _split_full(own.keep(placed, "leaves"), own)
            found.append(scratch.keep(placed.groupBy("length", "tree", "leaf").applyInArrow(compare, "a long, b long"), "neighbours"))
    return reduce(DataFrame.unionAll, found)


def link_counts(distinct: DataFrame, groups: DataFrame, cosine: float, scratch: Scratch) -> DataFrame:
    """``id, linked``: for every grouped vector, how many rows with other vectors it is linked with.

    ``distinct`` has ``id, vector, copies``. Groups are cut into blocks; every pair of blocks is a row
    of its own and yields two rows of counts per vector at most.
    """
    members = distinct.join(groups.select(F.col("node").alias("id"), "component"), "id")
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    packed = (members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
              .groupBy("component", "block").agg(F.collect_list(F.struct("id", "vector", "copies")).alias("rows")))
    packed = scratch.keep(packed, "blocks")
    other = packed.select(F.col("component").alias("c"), F.col("block").alias("other"), F.col("rows").alias("others"))
    pairs = packed.join(other, (F.col("component") == F.col("c")) & (F.col("block") <= F.col("other")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                a, b = batch.column(0)[k].values, batch.column(1)[k].values
                ids, copies = ([np.asarray(x.field(name)) for x in (a, b)] for name in ("id", "copies"))
                near = (_units(a.field("vector")) @ _units(b.field("vector")).T >= cosine) & (ids[0][:, None] != ids[1][None, :])
                both = [(ids[0], near @ copies[1])] + ([(ids[1], copies[0] @ near)] if not batch.column(2)[k].as_py() else [])
                for own, n in both:
                    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(n.astype(np.int64))], names=["id", "n"])

    counted = pairs.select("rows", "others", (F.col("block") == F.col("other")).alias("same")).mapInArrow(count, "id long, n long")
    return counted.groupBy("id").agg(F.sum("n").alias("linked"))


def similar_vectors(embeddings: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row; ``kept`` marks the smallest id of each group.

    Vectors that are NULL, zero, or hold a missing or non-finite component link with nothing, and
    vectors of different lengths do not link. Repeated rows of one id count as one vector.
    """
    with Scratch(embeddings.sparkSession) as scratch:
        rows = scratch.keep(usable(embeddings, vec_id, embedding).dropDuplicates(["id"]), "vectors")
        # Equal vectors are searched and counted as one, so that many copies neither fill a leaf nor
        # are compared in pairs.
        distinct = scratch.keep(rows.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct")
        groups = components(neighbour_links(distinct, cosine, scratch))
        counts = link_counts(distinct, groups, cosine, scratch)
        placed = scratch.keep(
            distinct.select("id", "copies").join(groups.withColumnRenamed("node", "id"), "id", "left").join(counts, "id", "left")
            .select("id", "copies", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id")), "placed")
        repeated = distinct.where("copies > 1").select("vector", F.col("id").alias("first"))
        first = placed.where("copies > 1").select(F.col("id").alias("first"), "n_links", "component_id")
        copies = rows.join(repeated.join(first, "first"), "vector").select("id", "n_links", "component_id")
        found = kept(placed.where("copies = 1").select("id", "n_links", "component_id").unionAll(copies), "links")
    return (embeddings.select(embeddings[vec_id].cast("long").alias("vec_id")).join(found, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group and number of near duplicates of every embedding."""
    return similar_vectors(table(spark, source_dir, "embeddings"))
