"""Versions of a collection over time, and the removal of those no longer served.

A version is served while the stable or the previous name points at it. Versions may share folders, so
a clean-up frees only the folders that no remaining version refers to.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from docforge.sinks import files, publish
from docforge.sinks.publish import Collection

log = logging.getLogger(__name__)

REPORT = StructType([StructField("version", StringType()), StructField("published_on", DateType()), StructField("n_documents", LongType()),
                     StructField("last_served_on", DateType()), StructField("removed", BooleanType())])


@dataclass
class ServedVersion:
    """When a version was published and when the last name left it (``None`` while one serves it)."""

    version: str
    published: dt.datetime
    n_documents: int | None
    left: dt.datetime | None = None
    removed: bool = False


def served_versions(collection: Collection) -> list[ServedVersion]:
    """Every version ever published, oldest first."""
    found: dict[str, ServedVersion] = {}
    for entry in collection.history():
        at, named = dt.datetime.fromisoformat(entry["at"]), {entry["current"], entry["previous"]}
        if entry["current"] not in found:
            found[entry["current"]] = ServedVersion(entry["current"], at, entry["n_rows"])
        for own in found.values():
            own.left = None if own.version in named else own.left or at
            own.removed |= own.version in entry.get("removed", ())
    return list(found.values())


def versions_due(collection: Collection, keep_for: dt.timedelta, now: dt.datetime) -> list[str]:
    """The versions that both names left at least ``keep_for`` ago."""
    return [v.version for v in served_versions(collection) if not v.removed and v.left is not None and v.left <= now - keep_for]


def _folders(collection: Collection, version: str) -> set[str]:
    layers = collection.layers(version)
    return ({collection.version_path(x["rows"]) for x in layers} | {collection.replaced_path(k) for x in layers for k in x["without"]}
            | {collection.version_path(version)})


def clean_up(collection: Collection, keep_for: dt.timedelta, now: dt.datetime | None = None) -> list[str]:
    """Take the versions that are due out of the collection and free the folders only they use.

    The versions are recorded as removed first, so readers of the log never find one half deleted. Folders
    that this process wrote are deleted; the others are returned, for whoever owns the store to delete. They
    are returned again by later clean-ups as long as they exist. Another clean-up removes no further version.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    due = versions_due(collection, keep_for, now)
    log.info("collection %s: %d versions are due: %s", collection.name, len(due), due)
    if due:
        state = collection.state()
        collection._append_log("clean-up", state["current"], state["previous"], state["n_rows"], state=state, at=now, removed=due)
    versions = served_versions(collection)
    used = set().union(*(_folders(collection, v.version) for v in versions if not v.removed))
    unused = sorted(f for f in set().union(*(_folders(collection, v.version) for v in versions if v.removed), set()) - used
                    if files.exists(collection.spark, f))
    for folder in publish._written_here.intersection(unused):
        files.remove_own(collection.spark, folder)
    return [f for f in unused if f not in publish._written_here]


def version_report(collection: Collection) -> DataFrame:
    """One row per version ever published: when, how large, until when it was served, and whether it was removed."""
    rows = [(v.version, v.published.date(), v.n_documents, v.left and v.left.date(), v.removed) for v in served_versions(collection)]
    return collection.spark.createDataFrame(rows, REPORT)
