"""Exact removal of text that repeats anywhere in the corpus, by sampled suffixes.

All strings of ``LENGTH`` bytes that occur earlier are to go. Instead of sorting every suffix, a
cover of sampled positions is used: equal strings contain a sampled position at the same offset.

1. Sample. The position with the smallest hash of ``NAME`` bytes represents all strings around it.
2. Name the samples by these bytes and sort them. Names that occur once cannot be in a repeat.
3. Stretches around equal names that are equal as a whole are settled: only the first stays.
4. The strings of the remaining stretches are merged in: sorted among those with their sample's
   name, each is compared with its neighbour, and all but the first are repeats.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.llm.word_hashes import mix64, powers, prefix_sums
from docforge.llm.work import Scratch, kept, table

LENGTH = 100
NAME = 28
SPREAD = LENGTH - NAME + 1
SLICE = 1 << 20
COUNT_BITS = 21
#: Places in a text take this many bits; above them stands the text's version, should one id have several texts.
PLACE_BITS, VERSIONS = 31, 2048


def _windows(data: np.ndarray, sums: np.ndarray, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Hashes of ``length`` bytes from each start."""
    return mix64((sums[starts + length] - sums[starts]) * powers(len(data) + 1)[1][starts] + np.asarray(length).astype(np.uint64))


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """``name, whole, start, count`` of the runs of strings that share a sample.

    ``data`` holds texts back to back that end at ``ends``. A run has ``count`` strings from
    ``start`` on; ``whole`` hashes all its bytes and the place of its sample.
    """
    none = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none
    sums = prefix_sums(data)
    names = _windows(data, sums, np.arange(len(data) - NAME + 1), NAME)
    mask = np.uint64((1 << COUNT_BITS) - 1)
    least = (names & ~mask) | np.arange(len(names), dtype=np.uint64)
    span = 1
    while 2 * span <= SPREAD:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:len(least) - (SPREAD - span)], least[SPREAD - span:])
    sample = (least & mask).astype(np.int64)
    text = np.searchsorted(ends, np.arange(len(sample)), side="right")
    inside = np.arange(len(sample)) + LENGTH <= ends[text]
    new = inside & np.concatenate(([True], (sample[1:] != sample[:-1]) | (text[1:] != text[:-1])))
    stop = inside & np.concatenate((new[1:] | ~inside[1:], [True]))
    start, last = np.flatnonzero(new), np.flatnonzero(stop)
    if not len(start):
        return none
    whole = mix64(_windows(data, sums, start, last - start + LENGTH) + (sample[start] - start).astype(np.uint64))
    return names[sample[start]], whole, start, last - start + 1


def _first_place(raw: bytes) -> int:
    """Where the places of a text begin. Different texts of one id get different ranges, as if they stood far apart in one text."""
    return zlib.crc32(raw) % VERSIONS << PLACE_BITS


def _parts(texts: pa.Array, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``data, ends, ids, offsets``: short texts together, long ones in overlapping slices."""
    group: list[tuple[bytes, int, int]] = []
    size = 0

    def packed():
        data = np.frombuffer(b"".join(g[0] for g in group), np.uint8)
        return data, np.cumsum([len(g[0]) for g in group]), np.array([g[1] for g in group]), np.array([g[2] for g in group])

    for text, own in zip(texts, ids.tolist(), strict=True):
        raw = text.as_buffer().to_pybytes() if text.is_valid else b""
        first = _first_place(raw)
        for at in range(0, max(1, len(raw) - LENGTH + 1), SLICE // 2):
            piece = raw[at:at + SLICE // 2 + LENGTH - 1]
            if size + len(piece) > SLICE and group:
                yield packed()
                group, size = [], 0
            group.append((piece, own, first + at))
            size += len(piece)
    if group:
        yield packed()


def _dealt(buckets: int, keys: np.ndarray, columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """One row per bucket with the values that belong there as lists."""
    where = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(where, kind="stable")
    ends = np.searchsorted(where[order], np.arange(buckets + 1))
    lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(c[order].astype(np.int64, copy=False) if c.dtype != np.uint64 else c[order].view(np.int64))) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(np.arange(buckets), pa.int32()), *lists], names=["bucket", *names]).filter(pa.array(np.diff(ends) > 0))


def _flat(batches: Iterator[pa.RecordBatch], columns: int) -> list[np.ndarray]:
    parts: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(columns)]
    for batch in batches:
        for k in range(columns):
            parts[k].append(np.asarray(batch.column(k + 1).flatten()))
    return [np.concatenate(p) for p in parts]


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return new


def _settle(name: np.ndarray, whole: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the first stretch of each content, and of its repeats. A document's repeated row is no repeat."""
    order = np.lexsort((at, doc, whole, name))
    name, whole, doc, at = name[order], whole[order], doc[order], at[order]
    first = _changes(name, whole)
    return order[first], order[~first & _changes(name, whole, doc, at)]


def repeated_strings(docs: DataFrame, keep=kept) -> DataFrame:
    """``id, at``: starts of repeated strings of ``id, text`` rows, as runs packed into one long each.

    A run's start is shifted left by ``COUNT_BITS`` and carries its number of strings below. ``keep`` writes a table
    and returns it.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = 8 * parts
    columns = ["name", "whole", "doc", "at"]
    schema = "bucket int, " + ", ".join(f"{c} array<long>" for c in columns)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data, ends, ids, offsets in _parts(batch.column(1), np.asarray(batch.column(0))):
                name, whole, start, count = stretches(data, ends)
                text = np.searchsorted(ends, start, side="right")
                local = start - np.concatenate(([0], ends))[text] + offsets[text]
                found.append((name, whole, ids[text], (local << COUNT_BITS) | count))
            if found:
                name, whole, doc, at = (np.concatenate(c) for c in zip(*found, strict=True))
                # Repeats within these rows are settled here, so a common passage reaches the next task as few rows.
                first, again = _settle(name, whole, doc, at)
                yield _dealt(buckets, name[first], [name[first], whole[first], doc[first], at[first]], columns)
                if len(again):
                    yield _dealt(buckets, name[again], [np.zeros(len(again), np.int64), np.zeros(len(again), np.int64), doc[again], at[again]], columns)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, whole, doc, at = _flat(batches, 4)
        settled = (name == 0) & (whole == 0)
        yield _runs(doc[settled], at[settled], np.zeros(int(settled.sum()), np.int64))
        name, whole, doc, at = (c[~settled] for c in (name, whole, doc, at))
        first, again = _settle(name, whole, doc, at)
        yield _runs(doc[again], at[again], np.zeros(len(again), np.int64))
        # Different stretches around one name may still share strings.
        new = _changes(name[first])
        group = np.cumsum(new) - 1
        open_ = first[np.bincount(group)[group] > 1] if len(first) else first
        yield _runs(doc[open_], at[open_], name[open_])

    found = docs.mapInArrow(sample, schema).repartition(parts, "bucket").mapInArrow(compare, "id long, at long, name long")
    found = keep(found, "repeats")
    stretched = found.where("name <> 0").groupBy("id").agg(F.collect_list(F.struct("at", "name")).alias("open"))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                doc, raw, runs = batch.column(0)[k].as_py(), batch.column(1)[k].as_buffer().to_pybytes(), batch.column(2)[k].values
                yield from _strings(doc, raw, np.asarray(runs.field("at")), np.asarray(runs.field("name")), buckets)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, doc, at, count = _flat(batches, 4)
        doc, at = np.repeat(doc, count), _places(at, count)
        order = np.lexsort((at, doc, text))
        text, doc, at = text[order], doc[order], at[order]
        again = ~_changes(text) & _changes(text, doc, at)
        doc, at = doc[again], at[again]
        order = np.lexsort((at, doc))
        doc, at = doc[order], at[order]
        start = np.flatnonzero(_changes(doc, at - np.arange(len(at))))
        count = np.diff(np.append(start, len(at)))
        yield pa.RecordBatch.from_arrays([pa.array(doc[start]), pa.array((at[start] << COUNT_BITS) | count)], names=["id", "at"])

    merged = (docs.join(stretched, "id").select("id", "text", "open")
              .mapInArrow(strings, "bucket int, text array<long>, doc array<long>, at array<long>, count array<long>")
              .repartition(parts, "bucket").mapInArrow(merge, "id long, at long"))
    return found.where("name = 0").select("id", "at").unionAll(keep(merged, "repeats"))


def _runs(doc: np.ndarray, at: np.ndarray, name: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(at), pa.array(name)], names=["id", "at", "name"])


def _places(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All places of runs that begin at ``start`` and have ``count`` strings."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(int(count.sum()))


def _strings(doc: int, raw: bytes, at: np.ndarray, name: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Hashes of all strings in a document's open stretches, dealt out by the name of their sample."""
    data, origin = np.frombuffer(raw, np.uint8), _first_place(raw)
    start, count = (at >> COUNT_BITS) - origin, at & ((1 << COUNT_BITS) - 1)
    order = np.argsort(start)
    order = order[(start[order] >= 0) & (start[order] < len(data))]
    start, count, name = start[order], count[order], name[order]
    low = 0
    while low < len(start):
        high = int(np.searchsorted(start, start[low] + SLICE))
        base, end = int(start[low]), int((start[low:high] + count[low:high]).max()) + LENGTH - 1
        part = data[base:end]
        sums = prefix_sums(part)
        texts = _windows(part, sums, _places(start[low:high], count[low:high]) - base, LENGTH)
        # Document and place travel once a run, so a string costs little more than its hash.
        names = name[low:high].view(np.uint64)
        by_run = _dealt(buckets, names, [np.full(high - low, doc, np.int64), start[low:high] + origin, count[low:high]], ["doc", "at", "count"])
        by_text = _dealt(buckets, np.repeat(names, count[low:high]), [texts], ["text"])
        yield pa.RecordBatch.from_arrays([*by_text.columns, *by_run.columns[1:]], names=["bucket", "text", "doc", "at", "count"])
        low = high


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep=kept) -> DataFrame:
    """``doc_id, kept_bytes, n_bytes, n_removed, n_spans``: what is left of every text as UTF-8 bytes.

    A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier: in a document
    with a smaller id, or further up in the same one. NULL texts count as empty. Repeated rows of
    one id are one document, different texts of one id are several; rows without an id are left whole.
    """
    rows = docs.select(docs[doc_id].cast("long").alias("id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    runs = repeated_strings(rows.where("id IS NOT NULL"), keep).groupBy("id").agg(F.collect_list("at").alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 200) for k in range(0, batch.num_rows, 200)):
                yield pa.RecordBatch.from_arrays([part.column(0), *_left(part.column(1), part.column(2))], names=["id", "kept_bytes", "n_bytes", "n_removed", "n_spans"])

    return (rows.join(runs, "id", "left").select("id", "text", "runs")
            .mapInArrow(cut, "id long, kept_bytes binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("id", doc_id))


def _left(texts: pa.Array, runs: pa.Array) -> list[pa.Array]:
    rest, sizes, removed, spans = [], [], [], []
    for text, own in zip(texts, runs, strict=True):
        raw = text.as_buffer().to_pybytes()
        sizes.append(len(raw))
        at = np.sort(np.asarray(own.values)) - (_first_place(raw) << COUNT_BITS) if own.is_valid else np.zeros(0, np.int64)
        at = at[(at >= 0) & (at >> COUNT_BITS < len(raw))]
        if not len(at):
            rest.append(raw)
            removed.append(0)
            spans.append(0)
            continue
        start = at >> COUNT_BITS
        end = np.maximum.accumulate(start + (at & ((1 << COUNT_BITS) - 1)) + LENGTH - 1)
        first = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1])))
        begins, stops = start[first], np.append(end[first[1:] - 1], end[-1])
        rest.append(b"".join(raw[a:b] for a, b in zip([0, *stops.tolist()], [*begins.tolist(), len(raw)], strict=True)))
        removed.append(int((stops - begins).sum()))
        spans.append(len(first))
    return [pa.array(rest, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans))]


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a checksum of the rest."""
    with Scratch(spark) as scratch:
        left = remove_repeats(table(spark, source_dir, "documents"), keep=scratch.keep)
        return kept(left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256")), "kept_text")
