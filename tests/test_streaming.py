"""Streaming jobs: batches of any size give the batch result; a crash and restart counts rows once."""

import pytest
from pyspark.sql import functions as F

from docforge.plans import catalog, hierarchy
from docforge.plans import sources as src
from docforge.sinks import files
from docforge.streaming.hierarchy_stream import PathStreamHierarchy
from docforge.streaming.training_stream import TrainingLatestStream, training_stream_latest
from tests.oracle import spark_multiset


def _land_in_files(df, folder, n):
    df.repartition(n).write.mode("append").parquet(folder)


def test_training_stream_keeps_latest(spark, sf_small, scratch):
    held = training_stream_latest(spark, sf_small, f"{scratch}/latest")
    t = src.load(spark, sf_small, src.TRAINING_REF).where(F.col("training_object_id").isNotNull())
    best = t.groupBy("training_object_id").agg(F.max("update_date").alias("m"))
    got = {r.training_object_id: r.update_date for r in held.collect()}
    assert got == {r.training_object_id: r.m for r in best.collect()}


def test_training_stream_compares_batches_with_held_rows(spark, sf_small, scratch):
    rows = src.load(spark, sf_small, src.TRAINING_REF).select(src.TRAINING_COLUMNS).where(F.col("training_object_id").isNotNull())
    some = F.pmod(F.xxhash64("update_date"), F.lit(3))
    job = TrainingLatestStream(spark, f"{scratch}/latest")
    # The last batch comes twice, as after a failure.
    for epoch, part in enumerate([0, 1, 2, 2]):
        job.apply_batch(rows.where(F.coalesce(some, F.lit(0)) == part), min(epoch, 2))
    whole = TrainingLatestStream(spark, f"{scratch}/whole")
    whole.apply_batch(rows, 0)
    assert spark_multiset(job.held_rows()) == spark_multiset(whole.held_rows())


def test_path_stream_counts_a_replayed_batch_once(spark, sf_small, scratch):
    tables = [src.load(spark, sf_small, t) for t in (src.ROLE_CATEGORY, src.ROLE_SUBCATEGORY, src.ROLE_PATH)]
    part = F.coalesce(F.pmod(F.xxhash64("job_role_path_id"), F.lit(2)), F.lit(0))
    job = PathStreamHierarchy(spark, *tables[:2], f"{scratch}/paths")
    for epoch in (0, 0, 1, 1):
        job.apply_batch(tables[2].where(part == epoch), epoch)
    expected = hierarchy.build_role_hierarchy(*tables).select(hierarchy.HIERARCHY_FIELDS)
    assert spark_multiset(job.held_documents()) == spark_multiset(expected)
