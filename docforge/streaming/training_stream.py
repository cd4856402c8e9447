"""Maintain the latest source row per training object while training rows arrive as a stream.

A bucketed keyed table holds, per training id, the row with the greatest ``struct(update_date, row)``
seen so far (NULL update times count lowest; ties are broken by the row itself, so replays choose the
same row). Each micro-batch compares its rows with those held for the same ids and rewrites only the
buckets they fall in. The table is the only state, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge import session
from docforge.plans import sources as src
from docforge.sinks.bucketed import DEFAULT_BUCKETS, BucketedTable
from docforge.streaming.sources import read_table_stream

KEY = "training_object_id"


class TrainingLatestStream:
    def __init__(self, spark: SparkSession, work: str, buckets: int | None = DEFAULT_BUCKETS):
        self.spark = spark
        self.work = work.rstrip("/")
        self.table = BucketedTable(spark, f"{self.work}/training_latest", KEY, buckets)
        self.staging = f"{self.work}/_staging"
        self.checkpoint = f"{self.work}/checkpoint"

    def apply_batch(self, batch: DataFrame, epoch_id: int) -> None:
        touched = batch.select(KEY).distinct()
        if self.table.exists():
            batch = batch.unionByName(self.table.read_keys(touched))
        cols = [c for c in src.TRAINING_COLUMNS if c != KEY]
        latest = (batch.groupBy(KEY)
                  .agg(F.max(F.struct(F.col("update_date").alias("__o"),
                                      F.struct(*[F.col(c) for c in cols]).alias("__r"))).alias("__best"))
                  .select(KEY, *[F.col(f"__best.__r.{c}").alias(c) for c in cols]))
        self.table.replace_keys(latest, touched, self.staging)

    def run(self, training_stream: DataFrame) -> None:
        """Process every training row available now, then stop; resumes from the checkpoint."""
        rows = training_stream.where(F.col(KEY).isNotNull()).select(src.TRAINING_COLUMNS)
        query = (rows.writeStream.option("checkpointLocation", self.checkpoint)
                 .foreachBatch(self.apply_batch)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def held_rows(self) -> DataFrame:
        return self.table.read().select(src.TRAINING_COLUMNS)


def training_stream_latest(spark: SparkSession, source_dir: str, work: str | None = None, *,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Stream the training table; returns the latest row held per training id."""
    session.prepare(spark)
    job = TrainingLatestStream(spark, work or session.fresh_folder(spark, "streams/training_latest"))
    job.run(read_table_stream(spark, source_dir, src.TRAINING_REF, files_per_trigger=files_per_trigger))
    return job.held_rows()
