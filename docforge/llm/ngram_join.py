"""Near-duplicate documents by a Jaccard join on word shingles with count-vector boxes.

Shingles are hashed into groups, and a document becomes the point of its group counts. Two sets
that are similar enough differ in few shingles, so with more blocks of groups than that, some block
has equal counts in both. Equal blocks gather documents into families; every link lies within one.

A family is indexed like an R-tree: its points are packed into leaves with boxes around them. The
coordinate minima of two boxes, or two points, sum up to a bound on the overlap of the sets. Boxes
use few coordinates; points are then compared with about one coordinate for every four shingles.
Only pairs that pass both bounds are compared shingle by shingle, and only their shingles travel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from docforge.llm.components import components
from docforge.llm.word_hashes import mix64, shingle_sets
from docforge.llm.work import Scratch, setting, table

#: Coordinates of a box.
GROUPS = 64
#: Shingles for each coordinate of a point, at least; larger sets get more coordinates.
CELL_SHINGLES = 4
#: Points in a leaf, and shingles in it, at most on average.
LEAF_POINTS = 256
LEAF_SHINGLES = 1 << 18
#: The setting for the least size of a table whose join may build a Bloom filter.
BLOOM_FILTER_FROM = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
#: Ratio between the set sizes at the ends of a size band.
BAND = 1.5


def _blocks(sizes: np.ndarray, percent: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """``(band, blocks, used, members)``: the sets of each size band, the blocks they are cut into, and how many of
    these must be looked at.

    A pair belongs to the band of its smaller set. Similar sets differ in at most
    ``(100 - percent) / percent`` of the smaller set's size, and each difference spoils one block.
    All other blocks are equal, so two sets that look at one block more than there are differences,
    in an order common to all sets, meet in one of them.
    """
    if not len(sizes) or not sizes.max():
        return
    edges = [1]
    while edges[-1] <= sizes.max():
        edges.append(max(edges[-1] + 1, math.ceil(edges[-1] * BAND)))
    smallest = -(-sizes * percent // 100)
    for band, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        members = np.flatnonzero((sizes >= low) & (smallest < high) & (sizes > 0))
        if len(members):
            differences = (high - 1) * (100 - percent) // percent
            yield band, differences + 1 + differences // 2, differences + 1, members


def block_keys(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` of every block of every set; equal keys mean equal group counts in a block.

    A key sums a random value per shingle group of the block, so it depends on the counts alone.
    Fuller blocks come first in the common order: they are the least likely to be equal by chance.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    rows, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for band, blocks, used, members in _blocks(sizes, percent):
        flat = np.concatenate([sets[m] for m in members])
        local = np.repeat(np.arange(len(members)), sizes[members])
        scrambled = mix64(flat + np.uint64(band + 1))
        cell = local * blocks + (scrambled % np.uint64(blocks)).astype(np.int64)
        sums = np.zeros(len(members) * blocks, np.uint64)
        np.add.at(sums, cell, mix64(scrambled >> np.uint64(16)))
        fill = np.bincount(cell, minlength=len(sums))
        block = np.tile(np.arange(blocks, dtype=np.uint64), len(members))
        own = mix64(sums + mix64(block * np.uint64(1009) + np.uint64(band)))
        order = np.lexsort((own, -fill, np.repeat(np.arange(len(members)), blocks))).reshape(len(members), blocks)[:, :used]
        rows.append(np.repeat(members, used))
        keys.append(own[order.ravel()])
    return np.concatenate(rows), np.concatenate(keys)


def _stars(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per key its smallest id, as ``(key, id)``, and the distinct ``(id, smallest)`` pairs of the others."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, bool)
    hubs = ids[first][np.cumsum(first) - 1] if len(keys) else ids
    pairs = np.unique(np.stack([ids[ids != hubs], hubs[ids != hubs]]), axis=1)
    return keys[first], ids[first], pairs


def candidate_links(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``id, hub`` pairs that tie together all documents with an equal block.

    Each task first settles the keys within its own rows and passes on one id per key, so a block
    shared by very many documents reaches the next task as a few rows.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = 8 * parts

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 2000) for k in range(0, batch.num_rows, 2000)):
                rows, keys = block_keys(list(shingle_sets(part.column(1), width)), percent)
                keys, ids, pairs = _stars(keys, np.asarray(part.column(0))[rows])
                where = (keys % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(where, kind="stable")
                ends = np.searchsorted(where[order], np.arange(buckets + 1))
                offsets = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(buckets), pa.int32()),
                    pa.ListArray.from_arrays(offsets, pa.array(keys[order].view(np.int64))),
                    pa.ListArray.from_arrays(offsets, pa.array(ids[order])),
                ], names=["bucket", "keys", "ids"]).filter(pa.array(np.diff(ends) > 0))
                if pairs.shape[1]:
                    yield _pair_row(pairs)

    def _pair_row(pairs: np.ndarray) -> pa.RecordBatch:
        # Settled pairs travel along with a negative bucket, as lists of both ends.
        one = pa.array([0, pairs.shape[1]], pa.int32())
        return pa.RecordBatch.from_arrays([
            pa.array([-1 - int(pairs[0, 0]) % buckets], pa.int32()),
            pa.ListArray.from_arrays(one, pa.array(pairs[0])), pa.ListArray.from_arrays(one, pa.array(pairs[1]))], names=["bucket", "keys", "ids"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in batches:
            settled = pa.array(np.asarray(batch.column(0)) < 0)
            done, rest = batch.filter(settled), pa.table(batch).filter(pa.array(~np.asarray(settled)))
            yield pa.RecordBatch.from_arrays([done.column(1).flatten(), done.column(2).flatten()], names=["id", "hub"])
            keys += [np.asarray(c.flatten()) for c in rest.column("keys").chunks]
            ids += [np.asarray(c.flatten()) for c in rest.column("ids").chunks]
        _, _, pairs = _stars(np.concatenate(keys), np.concatenate(ids))
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["id", "hub"])

    cells = docs.mapInArrow(cut, "bucket int, keys array<long>, ids array<long>")
    return cells.repartition(parts, "bucket").mapInArrow(settle, "id long, hub long").distinct()


def _cells(shingles: np.ndarray) -> np.ndarray:
    """Counts of a set's shingles in a power of two of groups, few enough per group to fit in a byte."""
    groups = GROUPS
    while groups * 2 * CELL_SHINGLES <= len(shingles):
        groups *= 2
    return np.bincount((shingles % np.uint64(groups)).astype(np.int64), minlength=groups).astype(np.uint8)


def _folded(cells: list[np.ndarray]) -> np.ndarray:
    """One row of counts per set, all in as many groups as the smallest set has."""
    groups = min(len(c) for c in cells)
    return np.stack([c.reshape(-1, groups).sum(axis=0, dtype=np.int32) for c in cells])


def _likely(cells: np.ndarray, sizes: np.ndarray, x: int, percent: int) -> np.ndarray:
    """Which of the sets after ``x`` may be similar to it, by the summed minima of their counts."""
    bound = np.minimum(cells[x], cells[x + 1:]).sum(axis=1)
    return 100 * bound >= percent * (sizes[x] + sizes[x + 1:] - bound)


def _with_sets(docs: DataFrame, width: int) -> DataFrame:
    """``id, family`` rows with their shingle set, its size, a hash of it and its point."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                sets = list(shingle_sets(part.column(2), width))
                points = [np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(mix64(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())), pa.array(points, pa.list_(pa.int32())),
                    pa.array([_cells(s).tobytes() for s in sets], pa.binary()),
                ], names=["id", "family", "n", "set_hash", "shingles", "point", "cells"])

    return docs.mapInArrow(build, "id long, family long, n long, set_hash long, shingles array<long>, point array<int>, cells binary")


def _similar(overlap: Column, n: Column, m: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (n + m - overlap)


def _leaf_pairs(points: DataFrame, percent: int) -> DataFrame:
    """``pair, family, leaf`` of the leaves to compare: two rows per pair, or one for a leaf with itself.

    Boxes whose summed coordinate minima cannot reach the needed overlap are passed over, and so
    are leaves of documents that are all linked with their family's first.
    """
    least = F.min("n").alias("n_min"), F.max("n").alias("n_max")
    boxes = points.groupBy("family", "leaf", "core").agg(*least, F.array(*(F.max(F.col("point")[g]) for g in range(GROUPS))).alias("box"))
    a, b = boxes.alias("a"), boxes.alias("b")
    overlap = F.aggregate(F.zip_with("a.box", "b.box", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    near = ((F.col("a.family") == F.col("b.family")) & (F.col("a.leaf") <= F.col("b.leaf")) & ~(F.col("a.core") & F.col("b.core"))
            & (100 * F.col("a.n_max") >= percent * F.col("b.n_min")) & (100 * F.col("b.n_max") >= percent * F.col("a.n_min"))
            & ((100 + percent) * overlap >= percent * (F.col("a.n_min") + F.col("b.n_min"))))
    pairs = a.join(b, near).select("a.family", F.xxhash64("a.family", "a.leaf", "b.leaf").alias("pair"),
                                   F.explode(F.array_distinct(F.array("a.leaf", "b.leaf"))).alias("leaf"))
    return pairs


def _candidates_in(percent: int):
    """Documents of one pair of leaves that may be similar to another one there."""
    def find(group: pa.Table) -> pa.Table:
        sizes, core = np.asarray(group["n"]), np.asarray(group["core"])
        cells = _folded([np.frombuffer(c, np.uint8) for c in group["cells"].to_pylist()])
        wanted = np.zeros(len(sizes), bool)
        for x in range(len(sizes) - 1):
            near = _likely(cells, sizes, x, percent) & ~(core[x] & core[x + 1:])
            wanted[x + 1:] |= near
            wanted[x] |= near.any()
        return group.select(["pair", "id", "set_hash", "core"]).filter(pa.array(wanted))

    return find


def _links_in(percent: int):
    """Links among the candidates of one pair of leaves that are enough to connect all linked ones."""
    def find(group: pa.Table) -> pa.Table:
        group = group.sort_by([("core", "descending"), ("id", "ascending")]).combine_chunks()
        ids, core, label = np.asarray(group["id"]), np.asarray(group["core"]), np.arange(len(group))
        if core.any():
            label[core] = np.flatnonzero(core)[0]
        lists = group["shingles"].chunk(0)
        sets = [np.asarray(lists[k].values) for k in range(len(ids))]
        sizes = np.array([len(s) for s in sets])
        cells = _folded([_cells(s.view(np.uint64)) for s in sets])
        found = []
        for x in range(len(ids)):
            for y in np.flatnonzero(_likely(cells, sizes, x, percent)) + x + 1:
                if label[x] != label[y]:
                    both = np.intersect1d(sets[x], sets[y], assume_unique=True).size
                    if 100 * both >= percent * (sizes[x] + sizes[y] - both):
                        label[label == label[y]] = label[x]
                        found.append((ids[x], ids[y]))
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return find


def links(docs: DataFrame, width: int, percent: int, scratch: Scratch) -> DataFrame:
    """``a, b`` links that connect exactly the documents connected by similar pairs.

    ``docs`` has ``id, text``. Copies are linked with one of them, similar documents with the first
    of their family where that is similar itself, and only the others are compared in pairs.
    """
    families = components(candidate_links(docs, width, percent))
    families = families.select(F.col("node").alias("id"), F.col("component").alias("family"))
    # Most texts have no family. Where the families are too many to broadcast, a Bloom filter on
    # the ids, which Spark only plans behind a comparison, spares those texts the shuffle.
    members = docs.join(families.where("family <= id"), "id").select("id", "family", "text")
    sets = scratch.keep(_with_sets(members, width), "sets")
    hubs = sets.where("id = family").dropDuplicates(["family"]).select("family", F.col("n").alias("hub_n"), F.col("shingles").alias("hub"))
    overlap = F.size(F.array_intersect("shingles", "hub"))
    core = F.coalesce(_similar(overlap, F.col("n"), F.col("hub_n"), percent), F.lit(False))
    # The shingles stay behind until it is known which documents must be compared.
    points = scratch.keep(sets.join(hubs, "family", "left").select("id", "family", "n", "set_hash", "point", "cells", core.alias("core")), "points")
    starred = points.where("core AND id <> family").select(F.col("family").alias("a"), F.col("id").alias("b"))
    # Equal sets are compared once, under their smallest id.
    unlike = scratch.keep(points.groupBy("family", "n", "set_hash").agg(
        F.min("id").alias("id"), F.first("core").alias("core"), F.first("point").alias("point"), F.first("cells").alias("cells")), "points")
    same = (points.where("NOT core").select("id", "family", "n", "set_hash")
            .join(unlike.where("NOT core").select("family", "n", "set_hash", F.col("id").alias("first")), ["family", "n", "set_hash"])
            .where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")))
    # All were compared with the first of their family, so a family of two different sets is settled.
    unsettled = unlike.groupBy("family").agg(F.count("*").alias("sets"), F.min("core").alias("linked")).where("sets > 2 AND NOT linked")
    strip = F.floor(F.log("n") / math.log(100 / percent))
    slim = unlike.join(unsettled.select("family"), "family", "left_semi").withColumn("strip", strip)
    # Leaves hold documents of about one size; strips that are too full are dealt out by hash.
    full = (slim.groupBy("family", "core", "strip").agg(F.count("*").alias("points"), F.sum("n").alias("shingles"))
            .withColumn("leaves", F.ceil(F.greatest(F.col("points") / LEAF_POINTS, F.col("shingles") / LEAF_SHINGLES)))
            .select("family", "core", "strip", "leaves"))
    packed = scratch.keep(slim.join(full, ["family", "core", "strip"])
                  .withColumn("leaf", F.xxhash64("core", "strip", F.pmod(F.xxhash64("id"), F.col("leaves"))))
                  .select("family", "leaf", "core", "id", "n", "set_hash", "point", "cells"), "leaves")
    candidates = scratch.keep(packed.join(_leaf_pairs(packed, percent), ["family", "leaf"]).select("pair", "id", "set_hash", "core", "n", "cells")
                              .groupBy("pair").applyInArrow(_candidates_in(percent), "pair long, id long, set_hash long, core boolean"), "candidates")
    compared = (candidates.join(sets.select("id", "set_hash", "shingles"), ["id", "set_hash"])
                .groupBy("pair").applyInArrow(_links_in(percent), "a long, b long"))
    return same.unionAll(starred).unionAll(compared)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``node, component`` of every document linked with another one, named after the smallest id.

    Two documents link when their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent`` per cent. Texts without words link with nothing, nor do rows without an id.
    """
    rows = docs.select(docs[doc_id].cast("long").alias("id"), docs[text].alias("text")).where("id IS NOT NULL")
    with Scratch(docs.sparkSession) as scratch, setting(docs.sparkSession, BLOOM_FILTER_FROM, "8MB"):
        return components(links(rows, width, percent, scratch))


def first_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: the smallest id of every group stays, columns unchanged.

    Repeated rows of one id count as duplicates; rows without an id all stay.
    """
    names = docs.columns
    later = near_duplicates(docs, doc_id, text, width, percent).where("node <> component").select(F.col("node").alias("id"))
    rows = docs.select(docs[doc_id].cast("long").alias("id"), F.struct(*(docs[c] for c in names)).alias("row"))
    left = rows.where("id IS NOT NULL").join(later, "id", "left_anti")
    once = left.withColumn("nth", F.row_number().over(W.partitionBy("id").orderBy(F.xxhash64(F.col("row")[text])))).where("nth = 1")
    return once.select("row.*").unionAll(rows.where("id IS NULL").select("row.*"))


def set_sizes(docs: DataFrame, width: int) -> DataFrame:
    """``id, n``: the number of distinct shingles of every ``id, text`` row."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in shingle_sets(batch.column(1), width)], pa.int64())], names=["id", "n"])

    return docs.mapInArrow(count, "id long, n long")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near duplicates and shingle count of every document, on three-word shingles at 90 per cent."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    groups = near_duplicates(docs, width=3, percent=90)
    sizes = set_sizes(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), 3)
    return (sizes.join(groups, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))
