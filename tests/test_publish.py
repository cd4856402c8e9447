"""Publishing protocol: first and second publish, skips, failed writes, retries and rollback."""

import json
import os

import pytest
from pyspark.sql import functions as F

from docforge.plans import publishing
from docforge.sinks.batched import document_lines, read_json_lines, write_json_lines
from docforge.sinks.publish import Collection, upsert
from tests.oracle import spark_multiset


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_publish_switch_skip_fail_retry_rollback(spark, scratch):
    coll = Collection(spark, scratch, "numbers")
    first = spark.range(0, 10).withColumn("v", F.lit("one"))
    second = spark.range(5, 25).withColumn("v", F.lit("two"))

    r1 = coll.publish(first)
    assert r1.published and r1.previous_version is None
    assert _rows(coll.read()) == _rows(first)
    with pytest.raises(LookupError):
        coll.read("previous")
    assert spark.table("numbers").count() == 10

    r2 = coll.publish(second)
    assert r2.published and r2.previous_version == r1.version
    assert _rows(coll.read()) == _rows(second)
    assert _rows(coll.read("previous")) == _rows(first)
    assert spark.table("numbers_prev").count() == 10

    skipped = coll.publish(second, required={"child": second.limit(0)})
    assert not skipped.published and skipped.skip_reason == "child"
    empty = coll.publish(second.where("id < 0"))
    assert not empty.published and empty.skip_reason == "result"
    assert coll.state()["current"] == r2.version

    failing = second.repartition(3).where(
        F.when(F.spark_partition_id() == 1, F.raise_error(F.lit("stop"))).otherwise(F.lit(True)))
    with pytest.raises(Exception):
        coll.publish(failing)
    assert coll.state()["current"] == r2.version
    assert _rows(coll.read()) == _rows(second)
    r3 = coll.publish(second)
    assert r3.published and _rows(coll.read()) == _rows(second)

    coll.rollback()
    assert _rows(coll.read()) == _rows(second)
    assert coll.state()["current"] == r2.version
    assert coll.state()["previous"] == r1.version


def test_publish_with_id_counts_null_ids(spark, scratch):
    coll = Collection(spark, scratch, "keyed")
    df = spark.createDataFrame([(None, "a"), (None, "b"), (1, "x"), (1, "y"), (2, "z")], "id int, v string")
    r = coll.publish(df, id_col="id")
    assert r.n_result_rows == 5 and r.n_without_id == 2 and r.n_written == 2
    assert sorted(x.id for x in coll.read().collect()) == [1, 2]


def test_upsert_is_idempotent(spark, scratch):
    table = Collection(spark, scratch, "by_id")
    upsert(table, spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string"), "id")
    update = spark.createDataFrame([(2, "B"), (3, "c"), (None, "n")], "id int, v string")
    r = upsert(table, update, "id")
    assert r.n_without_id == 1
    after = _rows(table.read())
    assert after == [(1, "a"), (2, "B"), (3, "c")]
    upsert(table, update, "id")
    assert _rows(table.read()) == after


def test_batched_export_respects_row_and_byte_caps(spark, scratch):
    docs = spark.range(0, 2500).select(F.col("id"), F.repeat(F.lit("x"), (F.col("id") % 7) * 900).alias("text"))
    big = spark.createDataFrame([(99999, "y" * 12000)], "id bigint, text string")
    lines = document_lines(docs.unionByName(big), "id")
    target = f"{scratch}/export"
    write_json_lines(spark, lines, target, batch_rows=1000, batch_bytes=20000)
    sizes = []
    for folder, _, files in os.walk(target):
        for f in files:
            if f.endswith(".txt"):
                path = os.path.join(folder, f)
                with open(path, "rb") as fh:
                    content = fh.read()
                n = content.count(b"\n")
                sizes.append((n, len(content)))
                assert n <= 1000
                assert len(content) <= 20000 or n == 1
    assert sum(n for n, _ in sizes) == 2501
    back = read_json_lines(spark, target).collect()
    ids = sorted(json.loads(r.value)["docId"] for r in back)
    assert ids == list(range(2500)) + [99999]


def test_export_leaves_no_folder_on_failure(spark, scratch):
    bad = spark.range(0, 100).repartition(2).select(
        F.when(F.spark_partition_id() == 1, F.raise_error(F.lit("stop"))).otherwise(F.lit("{}")).alias("value"))
    target = f"{scratch}/never"
    with pytest.raises(Exception):
        write_json_lines(spark, bad, target)
    assert not os.path.exists(target)
    assert not [d for d in os.listdir(scratch) if d.startswith("never")]


def test_publish_all_collections_and_gate(spark, sf_small, scratch):
    summary = {r.collection: r for r in publishing.publish_all_collections(spark, sf_small, scratch).collect()}
    assert summary["role_hierarchy"].published and summary["course_catalog"].published
    assert Collection(spark, scratch, "course_catalog").read().count() == summary["course_catalog"].n_result_rows


def test_pack_batches_matches_a_line_by_line_greedy_packer():
    import numpy as np

    from docforge.sinks.batched import pack_batches

    def line_by_line(sizes, cap_rows, cap_bytes):
        out, batch, rows, used = [], 0, 0, 0
        for s in sizes:
            if rows and (rows + 1 > cap_rows or used + s > cap_bytes):
                batch, rows, used = batch + 1, 0, 0
            out.append(batch)
            rows, used = rows + 1, used + s
        return out

    rng = np.random.default_rng(7)
    for _ in range(200):
        sizes = rng.integers(1, 400, size=rng.integers(0, 60))
        if len(sizes) and rng.random() < 0.3:
            sizes[rng.integers(0, len(sizes))] = 5000
        cap_rows, cap_bytes = int(rng.integers(1, 12)), int(rng.integers(50, 1500))
        got, *_ = pack_batches(sizes.astype(np.int64), cap_rows, cap_bytes)
        assert list(got) == line_by_line(list(sizes), cap_rows, cap_bytes)
        half = len(sizes) // 2
        first, b, r, u = pack_batches(sizes[:half].astype(np.int64), cap_rows, cap_bytes)
        second, *_ = pack_batches(sizes[half:].astype(np.int64), cap_rows, cap_bytes, b, r, u)
        assert list(first) + list(second) == line_by_line(list(sizes), cap_rows, cap_bytes)


def test_published_versions_respect_row_and_byte_caps(spark, sf_small, scratch):
    from docforge.plans import hierarchy
    from docforge.sinks.batched import document_bytes_column

    docs = hierarchy.role_hierarchy_frame(spark, sf_small)
    coll = Collection(spark, scratch, "capped")
    result = coll.publish(docs, batch_rows=40, batch_bytes=30000)
    assert result.published
    served = coll.read()
    assert served.columns == docs.columns
    assert spark_multiset(served) == spark_multiset(docs)
    batches = coll.batches(result.version).collect()
    for b in batches:
        part = coll.read_batch(result.version, b["batch"])
        stats = part.agg(F.count(F.lit(1)).alias("n"), F.sum(document_bytes_column(part)).alias("b")).first()
        assert stats.n == b["n_documents"] <= 40
        assert stats.b <= 30000 or stats.n == 1
    assert len(batches) >= 2 and sum(b["n_documents"] for b in batches) == docs.count()


def test_concurrent_switches_all_land(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    coll = Collection(spark, scratch, "raced")
    versions = [coll.write_version(spark.range(i + 1))[0] for i in range(4)]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda v: coll.switch_to(v, None), versions))
    seqs = [e["seq"] for e in coll.history()]
    assert seqs == [1, 2, 3, 4]
    assert {e["current"] for e in coll.history()} == set(versions)


def test_hierarchy_upsert_rerun_adds_no_rows(spark, sf_small, scratch):
    first = publishing.hierarchy_upsert_by_path_id(spark, sf_small, scratch)
    n, ids = first.count(), {r[0] for r in first.select("jobRolePathId").collect()}
    again = publishing.hierarchy_upsert_by_path_id(spark, sf_small, scratch)
    assert again.count() == n == len(ids)
    assert {r[0] for r in again.select("jobRolePathId").collect()} == ids


def test_refresh_records_its_change_boundary(spark, sf_small, scratch):
    from docforge.plans import catalog, changes

    training, tags = catalog.catalog_sources(spark, sf_small)
    boundary = "2025-07-01 00:00:00"
    old = F.col("update_date") < F.to_timestamp_ntz(F.lit(boundary))
    before = old | F.col("update_date").isNull()
    publishing.publish_course_catalog(spark, sf_small, scratch, training=training.where(before),
                                      tags=tags.where(before))
    coll = Collection(spark, scratch, publishing.COURSE_CATALOG)
    assert changes.last_change_boundary(coll) is None
    result = changes.refresh_catalog(coll, training, tags, boundary)
    assert result.published
    assert changes.last_change_boundary(coll) == boundary
    assert spark_multiset(coll.read()) == spark_multiset(catalog.build_course_catalog(training, tags))


def test_published_ids_beyond_double_precision_stay_exact(spark, scratch):
    rows = [(9007199254740993, "a"), (None, "b"), (9100000000006305, "c")]
    docs = spark.createDataFrame(rows, "id long, v string").coalesce(1)
    served = Collection(spark, scratch, "exact")
    served.publish(docs, batch_bytes=5_000_000)
    assert {(r.id, r.v) for r in served.read().select("id", "v").collect()} == set(rows)


def test_summary_counts_built_rows_when_an_input_is_empty(spark, sf_small, scratch):
    for name in ("training_ref", "role_category", "role_subcategory", "role_path"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{scratch}/in/{name}.parquet")
    spark.read.parquet(f"{sf_small}/training_taxonomy_tag.parquet").limit(0).write.parquet(f"{scratch}/in/training_taxonomy_tag.parquet")
    out = {r.collection: r for r in publishing.publish_all_collections(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert not out["course_catalog"].published
    assert out["course_catalog"].n_result_rows == spark.read.parquet(f"{scratch}/in/training_ref.parquet").count()


def _data_files(coll, version):
    return {f for layer in coll.layers(version) for f in os.listdir(coll.version_path(layer["rows"])) if f.endswith(".parquet")}


def test_batches_share_large_files(spark, scratch):
    coll = Collection(spark, scratch, "large")
    version = coll.publish(spark.range(0, 5500, 1, 2)).version
    assert len(_data_files(coll, version)) == 2
    sizes = [b["n_documents"] for b in coll.batches(version).collect()]
    assert sorted(sizes) == [750, 750, 1000, 1000, 1000, 1000]
    assert coll.read().columns == ["id"]


def test_refresh_keeps_untouched_files_and_clean_up_spares_them(spark, scratch, monkeypatch):
    import datetime as dt

    from docforge.sinks import publish, retention

    coll = Collection(spark, scratch, "shared")
    day = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(k % 50 if k % 7 else None, f"v{k}") for k in range(400)]
    first = coll.publish(spark.createDataFrame(rows, "id int, v string"), at=day)
    want = [r for r in rows if r[0] not in (3, 4)]
    for step in range(publish.MAX_LAYERS + 2):
        null_group = step == 2
        if null_group:
            want = [r for r in want if r[0] is not None] + [(None, "fresh")]
        want = [r for r in want if r[0] != 3] + [(3, f"new{step}")]
        new = [(3, f"new{step}")] + [(None, "fresh")] * null_group
        before = coll.state()["current"]
        result = publish.replace_groups(coll, spark.createDataFrame(new, "id int, v string"), spark.createDataFrame([(3,), (4,)], "id int"), "id",
                                        include_null_group=null_group)
        assert result.n_written == len(new) and result.n_result_rows == len(want)
        assert sorted(map(str, coll.read().collect())) == sorted(str(r) for r in spark.createDataFrame(want, "id int, v string").collect())
        if step < publish.MAX_LAYERS - 1:
            assert _data_files(coll, before) < _data_files(coll, result.version)
        if step == 3:
            later = dt.datetime.now(dt.timezone.utc) + dt.timedelta(days=40)
            assert first.version in retention.versions_due(coll, dt.timedelta(days=30), later)
            assert retention.clean_up(coll, dt.timedelta(days=30), later) == []
            assert os.path.exists(coll.version_path(first.version))  # still part of the current version
            assert retention.versions_due(coll, dt.timedelta(days=30), later) == []
    assert len(coll.layers(coll.state()["current"])) < publish.MAX_LAYERS
    monkeypatch.setattr(publish, "_written_here", set())
    later = dt.datetime.now(dt.timezone.utc) + dt.timedelta(days=80)
    left = retention.clean_up(coll, dt.timedelta(days=30), later)
    assert coll.version_path(first.version) in left and os.path.exists(coll.version_path(first.version))
    assert coll.read().count() == len(want) and coll.read("previous").count() > 0


def test_a_refresh_of_an_outdated_version_fails(spark, scratch):
    coll = Collection(spark, scratch, "moved")
    old = coll.publish(spark.range(3)).version
    coll.publish(spark.range(4))
    with pytest.raises(RuntimeError, match="published again"):
        coll.switch_to(coll.write_version(spark.range(5))[0], 5, onto=old)
