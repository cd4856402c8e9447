"""Sharding documents over fixed virtual slots and a versioned slot-to-shard map.

Documents are hashed by their text into a fixed number of slots, so equal texts share a slot. The
slots' byte sums are small enough for the driver, which deals the slots out to shards by size.
Rebalancing edits that map and leaves every slot that need not move where it is.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from docforge.llm.work import kept, table
from docforge.session import fresh_folder

SLOTS = 4096
#: A slot is cut into parts once it holds more than this share of an even shard.
LARGEST_SLOT = 0.25
#: Rows are numbered in lanes of about this many rows.
LANE_ROWS = 1000

MAP_SCHEMA = "version int, slot int, part int, shard int, bytes long"


def slot_records(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, slot`` of every document; a NULL text counts as an empty one."""
    words = F.coalesce(docs[text], F.lit(""))
    return docs.select(docs[doc_id].alias("doc_id"), (F.octet_length(words) + 1).cast("long").alias("size"),
                       F.crc32(words).alias("text_crc32"), F.pmod(F.xxhash64(words), F.lit(slots)).cast("int").alias("slot"))


def lanes_of(records: DataFrame, shards: int) -> DataFrame:
    """Records with the ``part`` of their slot that moves as a whole and the ``lane`` they are numbered in.

    Only a slot too heavy for an even deal has several parts; one group of equal texts may fill it.
    There are at most ``SLOTS`` rows of slot sums.
    """
    sums = records.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    share = F.sum("bytes").over(W.partitionBy()) * LARGEST_SLOT / shards
    parts = F.when(F.col("bytes") > F.col("share"), F.ceil(F.col("bytes") / F.col("share"))).otherwise(1)
    shape = (sums.withColumn("share", share).withColumn("parts", parts)
             .select("slot", "parts", F.greatest("parts", F.ceil(F.col("rows") / LANE_ROWS)).alias("lanes")))
    return (records.join(shape, "slot").withColumn("lane", F.pmod(F.xxhash64("doc_id", F.lit("lane")), F.col("lanes")))
            .withColumn("part", F.pmod("lane", F.col("parts")).cast("int")).drop("lanes", "parts"))


def deal_slots(sums: list[tuple[int, int, int]], shards: int, version: int = 1) -> list[tuple]:
    """A new map for ``(slot, part, bytes)``: the largest first, each to the emptiest shard."""
    loads = [(0, shard) for shard in range(shards)]
    out = []
    for slot, part, size in sorted(sums, key=lambda x: (-x[2], x[0], x[1])):
        load, shard = heapq.heappop(loads)
        heapq.heappush(loads, (load + size, shard))
        out.append((version, slot, part, shard, size))
    return out


def rebalance(current: list[tuple], sums: list[tuple[int, int, int]], shards: int, tolerance: float = 0.01) -> list[tuple]:
    """The next version of a map for new slot sums and a new number of shards.

    Slots move only from shards above the even share to the emptiest shard, largest fitting slot
    first, until no shard is more than ``tolerance`` above that share or no move helps. New slots
    are dealt out first.
    """
    version = max((row[0] for row in current), default=0) + 1
    at = {(slot, part): shard for _, slot, part, shard, _ in current if shard < shards}
    held: list[list[tuple[int, int, int]]] = [[] for _ in range(shards)]
    loads = [0] * shards

    def put(shard: int, size: int, slot: int, part: int) -> None:
        held[shard].append((size, slot, part))
        loads[shard] += size

    for slot, part, size in sorted(sums, key=lambda x: ((x[0], x[1]) not in at, -x[2])):
        put(at.get((slot, part), loads.index(min(loads))), size, slot, part)
    even = sum(loads) / shards
    while loads and max(loads) > even * (1 + tolerance):
        source, target = loads.index(max(loads)), loads.index(min(loads))
        room = (loads[source] - loads[target]) / 2
        fitting = [x for x in held[source] if 0 < x[0] <= room]
        if not fitting:
            break
        moved = max(fitting)
        held[source].remove(moved)
        loads[source] -= moved[0]
        put(target, *moved)
    return [(version, slot, part, shard, size) for shard, own in enumerate(held) for size, slot, part in sorted(own, key=lambda x: x[1:])]


def write_map(spark: SparkSession, entries: list[tuple], folder: str) -> None:
    """Add a version of the map to ``folder``; versions already there are never changed."""
    version = entries[0][0] if entries else 1
    spark.createDataFrame(entries, MAP_SCHEMA).coalesce(1).write.parquet(f"{folder}/v{version:06d}")


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(f"{folder}/v{version:06d}")


def rebalance_map(spark: SparkSession, folder: str, version: int, sums: list[tuple[int, int, int]], shards: int) -> DataFrame:
    """The map that follows a stored version for new slot sums and shards, stored as the next version."""
    entries = rebalance([tuple(r) for r in read_map(spark, folder, version).collect()], sums, shards)
    write_map(spark, entries, folder)
    return read_map(spark, folder, version + 1)


def slot_sums(laned: DataFrame) -> list[tuple[int, int, int]]:
    """Bytes per slot and part: a few thousand rows, whatever the number of documents."""
    return [tuple(r) for r in laned.groupBy("slot", "part").agg(F.sum("size")).collect()]


def place(laned: DataFrame, shard_map: DataFrame) -> DataFrame:
    """Records with their ``shard`` and their ``position`` in it, counted from 0 without gaps.

    Lanes are numbered on their own and shifted by the rows of the lanes before them.
    """
    mapped = laned.join(shard_map.select("slot", "part", "shard"), ["slot", "part"])
    lanes = mapped.groupBy("shard", "slot", "lane").agg(F.count("*").alias("rows"))
    before = W.partitionBy("shard").orderBy("slot", "lane").rowsBetween(W.unboundedPreceding, -1)
    starts = lanes.select("slot", "lane", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(W.partitionBy("slot", "lane").orderBy("doc_id", "text_crc32"))
    return (mapped.withColumn("number", number).join(starts, ["shard", "slot", "lane"])
            .withColumn("position", (F.col("start") + F.col("number") - 1).cast("long")).drop("number", "start"))


def shard_documents(docs: DataFrame, shards: int, folder: str | None = None) -> DataFrame:
    """Every document with its shard of nearly equal bytes, placed by the first version of a stored map.

    The map is written to ``folder``, by default a new one below the shared folder. Repeated rows are placed one by one. An empty table gives an empty result.
    """
    laned = kept(lanes_of(slot_records(docs), shards), "slots")
    entries = deal_slots(slot_sums(laned), shards)
    folder = folder or fresh_folder(docs.sparkSession, "shard-map")
    write_map(docs.sparkSession, entries, folder)
    return place(laned, read_map(docs.sparkSession, folder, 1))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and position of every document over eight shards of nearly equal bytes."""
    placed = shard_documents(table(spark, source_dir, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                         F.col("slot").alias("virtual_slot"))
