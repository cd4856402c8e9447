"""Versioned collections behind a stable name.

A collection lives in one folder of a shared file system::

    <root>/<name>/versions/<version>/     immutable parquet data written by one publish
    <root>/<name>/replaced/<version>/     keys whose earlier documents that publish replaced
    <root>/<name>/_layers/<version>.json  the folders a version is made of, if it shares some
    <root>/<name>/_log/<seq>.json         one small JSON entry per publish, rollback or clean-up

A refresh of a few documents writes only these and the keys they replace; the new version refers to
the folders of the earlier one for everything else. Inside a file, rows carry the number of their write
batch, so batches stay small and files large.

A publish writes a complete new version first (Spark's commit protocol makes the files appear
only when every task has succeeded) and only then appends a log entry that points the stable
name at it and the previous name at the version it replaces. Readers resolve the names from the
newest log entry, so they see the old collection until the switch and never a half-written one.
A failed or stopped write leaves no log entry; a rerun writes a fresh version and needs no
clean-up, and leftovers of the failed attempt are never served. Rollback appends an entry that
points the names back; it writes no data. Log entries are created once and never overwritten;
a publisher that loses a race for an entry re-reads the state and appends after the winner.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docforge.operators.documents import dedupe_by_id
from docforge.sinks import files
from docforge.sinks.batched import assign_batches, document_bytes_column

log = logging.getLogger(__name__)

#: How often a switch is retried when another publisher appends a log entry concurrently.
SWITCH_ATTEMPTS = 20

#: Documents per write batch, the bulk-write batch size of the collections.
DEFAULT_BATCH_ROWS = 1000
#: Column of the batch number in data files; rows are served without it.
BATCH = "__batch"
#: Folders a version may be made of before a refresh writes it as a whole again.
MAX_LAYERS = 8
#: Low bits of a batch number count within a task, the others tell the task.
_TASK_SHIFT = 33

#: Folders that this process wrote. Clean-ups delete no others.
_written_here: set[str] = set()


@dataclass
class PublishResult:
    """Outcome of one publish: whether readers were switched, and why not if they were not."""

    collection: str
    published: bool
    skip_reason: str | None = None
    version: str | None = None
    previous_version: str | None = None
    n_result_rows: int | None = None
    n_written: int | None = None
    n_without_id: int | None = None
    input_rows: dict[str, bool] = field(default_factory=dict)


class Collection:
    """A named, versioned document collection under ``root``."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.name = name
        self.location = f"{root.rstrip('/')}/{name}"

    # -- names ---------------------------------------------------------------------------
    def version_path(self, version: str) -> str:
        return f"{self.location}/versions/{version}"

    def replaced_path(self, version: str) -> str:
        return f"{self.location}/replaced/{version}"

    def _log_names(self) -> list[str]:
        return sorted(n for n in files.list_names(self.spark, f"{self.location}/_log")
                      if n.endswith(".json") and n[:-5].isdigit())

    def history(self) -> list[dict]:
        """All log entries, oldest first; empty for a collection never published."""
        return [json.loads(files.read_text(self.spark, f"{self.location}/_log/{n}")) for n in self._log_names()]

    def state(self) -> dict | None:
        """The newest log entry as a dict (``current``, ``previous``, ``seq``...), if any."""
        names = self._log_names()
        if not names:
            return None
        return json.loads(files.read_text(self.spark, f"{self.location}/_log/{names[-1]}"))

    def read(self, which: str = "current") -> DataFrame:
        """The rows served under the stable name (``"current"``) or the previous name."""
        st = self.state()
        version = st.get(which) if st else None
        if version is None:
            raise LookupError(f"collection {self.name!r} has no {which} version")
        return self.read_version(version)

    def layers(self, version: str) -> list[dict]:
        """The folders of a version: ``rows`` names one, ``without`` the key lists its replaced documents are in."""
        path = f"{self.location}/_layers/{version}.json"
        if files.exists(self.spark, path):
            return json.loads(files.read_text(self.spark, path))
        return [{"rows": version, "without": [], "key": None}]

    def _layer(self, layer: dict) -> DataFrame:
        rows = self.spark.read.parquet(self.version_path(layer["rows"]))
        if not layer["without"]:
            return rows
        gone = self.spark.read.parquet(*(self.replaced_path(v) for v in layer["without"]))
        return rows.join(gone, rows[layer["key"]].eqNullSafe(gone["__k"]), "left_anti")

    def read_version(self, version: str) -> DataFrame:
        """The rows of one version, whatever the names currently point at."""
        return reduce(DataFrame.unionByName, map(self._layer, self.layers(version))).drop(BATCH)

    def batches(self, version: str) -> DataFrame:
        """``batch, n_documents`` of every write batch of a version."""
        rows = reduce(DataFrame.unionByName, (self._layer(x).select(F.struct(F.lit(x["rows"]).alias("written_by"), F.col(BATCH).alias("number")).alias("batch"))
                                              for x in self.layers(version)))
        return rows.groupBy("batch").agg(F.count(F.lit(1)).alias("n_documents"))

    def read_batch(self, version: str, batch) -> DataFrame:
        """The documents of one write batch. File statistics spare all parts of the files that lie outside it."""
        layer = next(x for x in self.layers(version) if x["rows"] == batch["written_by"])
        return self._layer(layer).where(F.col(BATCH) == batch["number"]).drop(BATCH)

    def served_after(self, result: PublishResult) -> DataFrame:
        """What the stable name served right after ``result``: its version if it published, else
        the current one. Unlike :meth:`read`, unaffected by a later publish of another writer."""
        return self.read_version(result.version) if result.published else self.read()

    def register_views(self, state: dict | None = None) -> None:
        """Expose the stable name and ``<name>_prev`` as temporary views of this session."""
        st = state if state is not None else (self.state() or {})
        for view, which in ((self.name, "current"), (f"{self.name}_prev", "previous")):
            version = st.get(which)
            if version is None:
                self.spark.catalog.dropTempView(view)
            else:
                self.read_version(version).createOrReplaceTempView(view)

    # -- changes -------------------------------------------------------------------------
    def _append_log(self, action: str, current: str | None, previous: str | None,
                    n_rows: int | None, note: str | None = None, state: dict | None = None,
                    at: dt.datetime | None = None, **more) -> dict:
        st = state if state is not None else self.state()
        seq = (st["seq"] + 1) if st else 1
        entry = {"seq": seq, "action": action, "current": current, "previous": previous,
                 "n_rows": n_rows, "at": (at or dt.datetime.now(dt.timezone.utc)).isoformat(), "note": note, **more}
        files.write_text_once(self.spark, f"{self.location}/_log/{seq:012d}.json", json.dumps(entry))
        return entry

    def write_version(self, df: DataFrame, *, batch_rows: int = DEFAULT_BATCH_ROWS,
                      batch_bytes: int | None = None) -> tuple[str, int]:
        """Write ``df`` as a new immutable version; returns its name and row count.

        Consecutive rows of a file share a batch number. A batch has at most ``batch_rows`` documents and, with
        ``batch_bytes``, at most that many bytes of document JSON (a larger document is a batch
        of its own). Files are as large as the tasks that write them. The row count is observed during the
        write itself, so the data is computed once.
        """
        version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        written = Observation(f"written_{uuid.uuid4().hex[:8]}")
        observed = df.observe(written, F.count(F.lit(1)).alias("n"))
        if batch_bytes is None:
            row = F.monotonically_increasing_id()
            nth = F.floor(row.bitwiseAND((1 << _TASK_SHIFT) - 1) / batch_rows)
        else:
            observed = assign_batches(observed.withColumn("__bytes", document_bytes_column(observed)), batch_rows, batch_bytes)
            nth = F.col("batch")
        number = F.shiftleft(F.spark_partition_id().cast("long"), _TASK_SHIFT) + nth
        _written_here.add(self.version_path(version))
        (observed.select(*(F.col(f"`{c}`") for c in df.columns), number.alias(BATCH))
         .write.option("compression", "zstd").parquet(self.version_path(version)))
        return version, int(written.get["n"])

    def switch_to(self, version: str, n_rows: int | None, action: str = "publish",
                  note: str | None = None, at: dt.datetime | None = None, onto: str | None = None) -> dict:
        """Point the stable name at ``version`` and the previous name at the current one.

        If another publisher appends a log entry at the same moment, the state is read again
        and the switch retried on top of it, so the last switch wins and no entry is lost. A version
        that builds on another one names it in ``onto``; it fails if readers have moved on from that.
        """
        for attempt in range(SWITCH_ATTEMPTS):
            st = self.state()
            if onto is not None and st["current"] != onto:
                raise RuntimeError(f"collection {self.name!r} was published again while {version} was built on {onto}")
            try:
                entry = self._append_log(action, version, st.get("current") if st else None, n_rows, note,
                                         state=st or {}, at=at)
                break
            except FileExistsError:
                if attempt == SWITCH_ATTEMPTS - 1:
                    raise
                time.sleep(0.05 * (attempt + 1))
        self.register_views(entry)
        return entry

    def publish(self, df: DataFrame, *, required: Mapping[str, DataFrame] | None = None,
                id_col: str | None = None, order_by: Sequence[str] = (), on_null_id: str = "drop",
                batch_rows: int = DEFAULT_BATCH_ROWS, batch_bytes: int | None = None, note: str | None = None, at: dt.datetime | None = None) -> PublishResult:
        """Fully refresh the collection with ``df``.

        ``required`` names inputs that must have rows, checked in order before anything is
        written; the result must have rows too, which is observed while it is written, so it is
        computed only once. Any empty one skips the publish: both names stay as they were and
        the result says which was empty (``"result"`` for the result). An empty result's version
        folder is never served. With
        ``id_col`` the collection keeps one document per id and counts the rows without one; ``order_by`` and
        ``on_null_id`` say which document wins and what happens to those rows, see :func:`dedupe_by_id`.
        """
        result = PublishResult(collection=self.name, published=False)
        for name, frame in (required or {}).items():
            has_rows = not frame.isEmpty()
            result.input_rows[name] = has_rows
            if not has_rows:
                result.skip_reason = name
                log.info("collection %s: skipped, required input %s is empty", self.name, name)
                return result
        if id_col is not None and on_null_id == "error" and (missing := df.where(F.col(id_col).isNull()).count()):
            raise ValueError(f"collection {self.name}: {missing} documents have no {id_col}")
        built = Observation(f"built_{uuid.uuid4().hex[:8]}")
        metrics = [F.count(F.lit(1)).alias("n")]
        if id_col is not None:
            metrics.append(F.sum(F.col(id_col).isNull().cast("long")).alias("n_null_id"))
        observed = df.observe(built, *metrics)
        to_write = observed if id_col is None else dedupe_by_id(observed, id_col, order_by, "keep" if on_null_id == "keep" else "drop")
        version, n_written = self.write_version(to_write, batch_rows=batch_rows, batch_bytes=batch_bytes)
        stats = built.get
        result.n_result_rows = int(stats["n"])
        result.n_written = n_written
        if id_col is not None:
            result.n_without_id = int(stats["n_null_id"] or 0)
        result.version = version
        if result.n_result_rows == 0:
            result.skip_reason = "result"
            log.info("collection %s: skipped, the result is empty", self.name)
            return result
        entry = self.switch_to(version, n_written, note=note, at=at)
        result.previous_version = entry["previous"]
        result.published = True
        log.info("collection %s: published version %s (%d rows built, %d written, %s without id); "
                 "previous is %s", self.name, version, result.n_result_rows, n_written,
                 result.n_without_id if result.n_without_id is not None else "no id column",
                 result.previous_version)
        return result

    def rollback(self) -> dict:
        """Serve the previous version again, without writing any data.

        The previous name then points at the version that preceded the restored one, so it no
        longer serves the version that was rolled back.
        """
        st = self.state()
        if not st or st.get("previous") is None:
            raise LookupError(f"collection {self.name!r} has no previous version to roll back to")
        target = st["previous"]
        earlier = [e for e in self.history() if e["current"] == target and e["seq"] < st["seq"]]
        before_target = earlier[-1]["previous"] if earlier else None
        entry = self._append_log("rollback", target, before_target, None, state=st)
        self.register_views(entry)
        log.info("collection %s: rolled back to version %s; previous is %s", self.name, target, before_target)
        return entry


def upsert(collection: Collection, updates: DataFrame, key: str) -> PublishResult:
    """Merge ``updates`` into a keyed collection: replace rows whose key matches, insert new
    keys, keep keys the updates do not mention.

    Rows with a NULL key are not merged (their number is reported); of several update rows
    with one key the greatest wins. The merged table is published as a new version, so readers
    switch atomically and merging the same updates again yields the same rows.
    """
    observed_nulls = Observation(f"null_keys_{uuid.uuid4().hex[:8]}")
    incoming = dedupe_by_id(
        updates.observe(observed_nulls, F.sum(F.col(key).isNull().cast("long")).alias("n")), key)
    try:
        current = collection.read()
    except LookupError:
        current = None
    if current is None:
        merged = incoming
    else:
        kept = current.join(incoming.select(F.col(key).alias("__k")), F.col(key) == F.col("__k"), "left_anti")
        merged = kept.unionByName(incoming)
    result = collection.publish(merged)
    result.n_without_id = int(observed_nulls.get["n"] or 0)
    log.info("keyed table %s: merged by %s; %d incoming rows without a key were not merged",
             collection.name, key, result.n_without_id)
    return result


def replace_groups(collection: Collection, rebuilt: DataFrame, touched: DataFrame, key: str,
                   *, include_null_group: bool = False, note: str | None = None) -> PublishResult:
    """Publish the current rows minus every group in ``touched`` (a one-column frame of keys),
    plus ``rebuilt``, which holds the complete new rows of those groups.

    Only ``rebuilt`` and the keys are written; everything else stays in the files of earlier versions. With
    ``include_null_group`` the rows whose key is NULL count as one more touched group. A refresh that
    leaves no document is skipped.
    """
    spark, base = collection.spark, collection.state()["current"]
    version, n_new = collection.write_version(rebuilt)
    keys = touched.select(F.col(touched.columns[0]).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    if include_null_group:
        keys = keys.unionAll(keys.where("false").agg(F.max("__k").alias("__k")))
    _written_here.add(collection.replaced_path(version))
    keys.write.parquet(collection.replaced_path(version))
    layers = [x | {"without": [*x["without"], version], "key": key} for x in collection.layers(base)]
    files.write_text_once(spark, f"{collection.location}/_layers/{version}.json",
                          json.dumps([*layers, {"rows": version, "without": [], "key": key}]))
    if len(layers) >= MAX_LAYERS:
        version, _ = collection.write_version(collection.read_version(version))
    n_rows = collection.read_version(version).count()
    result = PublishResult(collection.name, False, version=version, n_result_rows=n_rows, n_written=n_new)
    if n_rows == 0:
        result.skip_reason = "result"
        return result
    result.previous_version = collection.switch_to(version, n_rows, note=note, onto=base)["previous"]
    result.published = True
    log.info("collection %s: published version %s with %d documents, %d of them rewritten", collection.name, version, n_rows, n_new)
    return result
