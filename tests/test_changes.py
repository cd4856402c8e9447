"""Deleted source rows, the version history, and reads in slices."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docforge.plans import catalog, changes, history, publishing
from docforge.plans import conversions
from docforge.sinks import files
from docforge.sinks.publish import Collection
from docforge.sources import SourceReadError, read_query_in_slices
from docforge.sources.readers import slice_predicates
from tests.oracle import spark_multiset
from tests.test_plans import plan_text


def test_aligning_rewrites_only_documents_of_changed_ids(spark, sf_small, scratch):
    training, tags = (t.persist() for t in catalog.catalog_sources(spark, sf_small))
    coll = Collection(spark, scratch, publishing.COURSE_CATALOG)
    coll.publish(catalog.build_course_catalog(training, tags))
    before = [changes.source_state(t, catalog.KEY) for t in (training, tags)]
    ids = [r[0] for r in training.where("training_object_id IS NOT NULL").select("training_object_id").distinct().orderBy("training_object_id").limit(3).collect()]
    gone, cut, new = ids[0], ids[1], "NEW-1"
    added = training.where(F.col("training_object_id") == ids[2]).limit(1).withColumn("training_object_id", F.lit(new))
    fewer = training.where(~F.col("training_object_id").eqNullSafe(gone)).unionByName(added)
    fewer_tags = tags.where(~F.col("training_object_id").eqNullSafe(cut))
    result, report = changes.align_catalog(coll, fewer, fewer_tags, *before)
    outcomes = {r["trainingObjectId"]: r["outcome"] for r in report.collect()}
    assert outcomes[gone] == "removed" and outcomes[new] == "added"
    assert set(outcomes) <= {gone, cut, new} and outcomes.get(cut, "replaced") == "replaced"
    assert spark_multiset(coll.read()) == spark_multiset(catalog.build_course_catalog(fewer, fewer_tags))
    assert result.n_written == fewer.where(F.col("training_object_id").isin(cut, new)).count()
    skipped, _ = changes.align_catalog(coll, fewer.limit(0), tags, *before)
    assert not skipped.published and skipped.skip_reason == "training_ref"


def test_source_states_tell_repeats_and_moved_nulls(spark):
    rows = [(1, "a", None), (1, "a", None), (2, None, "b"), (None, "n", "n"), (3, "same", "same")]
    later = [(1, "a", None), (2, "b", None), (3, "same", "same")]
    a, b = (changes.source_state(spark.createDataFrame(r, "k int, x string, y string"), "k") for r in (rows, later))
    assert {r[0] for r in changes.changed_keys(a, b).collect()} == {1, 2, None}
    assert changes.changed_keys(a, a).count() == 0


@pytest.mark.parametrize("slices", [1, 3, 8])
def test_slices_neither_lose_nor_double_rows(spark, sf_odd, slices):
    want = spark_multiset(spark.read.parquet(f"{sf_odd}/training_taxonomy_tag.parquet"))
    df = conversions.tag_query_parallel_read(spark, sf_odd, "sliced_tags", slices, dt.datetime(2022, 1, 1), dt.datetime(2024, 1, 1))
    assert spark_multiset(df) == want == spark_multiset(spark.table("sliced_tags"))


def test_slices_of_whole_numbers_cover_edges_once(spark):
    spark.createDataFrame([(v,) for v in [None, -5, 0, 1, 2, 3, 4, 9, 10, 99]], "v int").createOrReplaceTempView("edges")
    for slices in (2, 3, 7, 40):
        assert sum(spark.table("edges").where(p).count() for p in slice_predicates("v", 0, 10, slices)) == 10
    with pytest.raises(SourceReadError, match="wanted_view"):
        read_query_in_slices(spark, "SELECT * FROM no_such_table", "v", 0, 9, 3, view="wanted_view")


def test_latest_versions_are_compared_without_their_texts(spark, sf_small):
    training, tags = catalog.catalog_sources(spark, sf_small)
    older = training.where(F.col("update_date") < F.lit("2024-01-01").cast("timestamp_ntz"))
    before, after = catalog.build_course_catalog(older, tags), catalog.build_course_catalog(training, tags)
    diff = changes.latest_version_diff(before, after)
    whole = changes.version_diff(*map(publishing.latest_training_versions_of, (before, after)), "trainingObjectId")
    assert spark_multiset(diff) == spark_multiset(whole)
    assert diff.count() > 0
    assert "training_description1" not in plan_text(diff)
