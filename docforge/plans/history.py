"""History of the catalogue: which version of each training object was current from when to when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docforge.functions import timestamp_text
from docforge.plans import catalog
from docforge.sinks.bucketed import BucketedTable

HISTORY_KEY = "trainingObjectId"


def current_versions(training: DataFrame) -> DataFrame:
    """``trainingObjectId, updateDate, trainingTitle, trainingPrice`` of each object's row updated last.

    Times count in whole seconds. Rows without an id or an update time are left out.
    """
    rows = training.where(F.col(catalog.KEY).isNotNull() & F.col("update_date").isNotNull()).select(
        F.col(catalog.KEY).alias(HISTORY_KEY),
        F.struct(timestamp_text(F.col("update_date")).alias("updateDate"), F.col("training_title").alias("trainingTitle"),
                 F.col("training_price").cast("double").alias("trainingPrice")).alias("version"))
    return rows.groupBy(HISTORY_KEY).agg(F.max("version").alias("version")).select(HISTORY_KEY, "version.*")


def merge_load(history: BucketedTable, versions: DataFrame, loaded_on: dt.date) -> None:
    """Merge one load's current versions into the history.

    A version that the history does not have yet opens a row and closes the object's open one on ``loaded_on``.
    Known versions change nothing, so neither does a repeated load. Only objects with a new version are rewritten.
    """
    opened = versions.withColumn("valid_from", F.lit(loaded_on)).withColumn("valid_to", F.lit(None).cast("date"))
    if not history.exists():
        history.write_all(opened)
        return
    known = history.read_keys(versions.select(HISTORY_KEY))
    new = opened.join(known.select(HISTORY_KEY, "updateDate"), [HISTORY_KEY, "updateDate"], "left_anti").select(known.columns)
    touched = new.select(HISTORY_KEY)
    closed = (known.join(touched, HISTORY_KEY, "left_semi").withColumn("valid_to", F.coalesce("valid_to", F.lit(loaded_on))))
    history.replace_keys(closed.select(known.columns).unionByName(new), touched)
