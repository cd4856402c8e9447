"""Edge cases on small tables built by the tests (ids, tags and times are made up)."""

import datetime as dt
from decimal import Decimal

import pytest

from docforge.operators.documents import dedupe_by_id, latest_per_key, to_json_documents
from docforge.operators.normalize import format_dates, format_timestamps, narrow_decimals, normalize_types
from docforge.operators.shape import rename_positional
from docforge.plans import catalog, hierarchy

CAT = ("job_role_category_id decimal(38,0), job_role_category_name string, job_role_category_desc string, "
       "job_role_category_code string, from_date date, to_date date, active_inactive_flag string")
SUB = ("job_role_sub_category_id decimal(38,0), job_role_sub_category_name string, job_role_sub_category_desc string, "
       "job_role_category_id decimal(38,0), from_date date, to_date date, active_inactive_flag string")
PATH = ("job_role_path_id decimal(38,0), job_role_path_name string, job_role_path_desc string, "
        "job_role_sub_category_id decimal(38,0), from_date date, to_date date, active_inactive_flag string, "
        "job_role_path_family_id decimal(38,0), job_role_path_family_name string")
TAG = "training_object_id string, tag_type_tag_lineage string, update_date timestamp_ntz"
D = Decimal


def _cat(spark, ids):
    return spark.createDataFrame([(D(i), f"c{i}", None, None, None, None, "A") for i in ids], CAT)


def _sub(spark, pairs):
    return spark.createDataFrame([(D(s), f"s{s}", None, None if c is None else D(c), None, None, "A")
                                  for s, c in pairs], SUB)


def _path(spark, pairs):
    return spark.createDataFrame([(D(p), f"p{p}", None, None if s is None else D(s), None, None, "A", None, None)
                                  for p, s in pairs], PATH)


def test_hierarchy_fanout_childless_and_dangling(spark):
    docs = hierarchy.build_role_hierarchy(
        _cat(spark, [1, 2]), _sub(spark, [(10, 1), (11, 1), (12, 99), (13, None)]),
        _path(spark, [(100, 10), (101, 10), (102, 12), (103, 77), (104, None)]))
    got = [(r.jobRoleCategoryId, r.jobRoleSubCategoryId, r.jobRolePathId) for r in docs.collect()]
    assert len(got) == 5
    assert set(got) == {(1, 10, 100), (1, 10, 101), (1, 11, None), (None, 12, 102), (None, 13, None)}
    assert docs.columns == hierarchy.HIERARCHY_FIELDS


def _ts(month, day):
    return dt.datetime(2024, month, day)


@pytest.fixture()
def training_schema(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/training_ref.parquet").schema


def _training_rows(spark, schema, rows):
    out = []
    for key, updated in rows:
        r = [None] * 27
        r[0], r[18], r[23] = key, "LMSA", updated
        out.append(tuple(r))
    return spark.createDataFrame(out, schema)


def test_nesting_and_last_update(spark, training_schema):
    tags = spark.createDataFrame([
        ("A", "x", _ts(2, 1)), ("A", "x", _ts(1, 15)), ("A", None, None), ("B", "y", _ts(1, 1)),
        ("C", "z", _ts(1, 5)), ("Z", "o", _ts(9, 1)), (None, "n", _ts(12, 1)), ("A ", "q", _ts(12, 2)),
    ], TAG)
    training = _training_rows(spark, training_schema, [
        ("A", _ts(1, 1)), ("B", _ts(3, 1)), ("B", _ts(4, 1)), ("C", None), ("D", _ts(2, 1)), ("E", None),
        (None, _ts(5, 1)), (None, _ts(6, 1)),
    ])
    docs = catalog.build_course_catalog(training, tags)
    got = sorted(((r.trainingObjectId, r.updateDate,
                   None if r.trainingTaxonomies is None else [t.tagTypeTagLineage for t in r.trainingTaxonomies],
                   r.lastUpdateDate) for r in docs.collect()), key=str)
    want = sorted([
        ("A", "2024-01-01T00:00:00Z", [None, "x", "x"], "2024-02-01T00:00:00Z"),
        ("B", "2024-03-01T00:00:00Z", ["y"], "2024-04-01T00:00:00Z"),
        ("B", "2024-04-01T00:00:00Z", ["y"], "2024-04-01T00:00:00Z"),
        ("C", None, ["z"], "2024-01-05T00:00:00Z"),
        ("D", "2024-02-01T00:00:00Z", None, "2024-02-01T00:00:00Z"),
        ("E", None, None, None),
        (None, "2024-05-01T00:00:00Z", None, "2024-06-01T00:00:00Z"),
        (None, "2024-06-01T00:00:00Z", None, "2024-06-01T00:00:00Z"),
    ], key=str)
    assert got == want


def test_type_conversions(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 7, 1, 12, 0, 0, 999000), dt.date(1, 1, 1), D("3000000000"), D("12345678901234567.89")),
         (None, dt.date(9999, 12, 31), None, None),
         (dt.datetime(2024, 7, 1, 12, 0, 0), dt.date(1582, 10, 10), D(7), D("1.50"))],
        "ts timestamp_ntz, d date, big decimal(38,0), frac decimal(20,2)")
    rows = normalize_types(df, integral="long").collect()
    assert [r.ts for r in rows] == ["2024-07-01T12:00:00Z", None, "2024-07-01T12:00:00Z"]
    assert [r.d for r in rows] == ["0001-01-01T00:00:00Z", "9999-12-31T00:00:00Z", "1582-10-10T00:00:00Z"]
    assert [r.big for r in rows] == [3000000000, None, 7]
    assert rows[0].frac == pytest.approx(1.2345678901234568e16)
    lenient = narrow_decimals(df, integral="int", on_overflow="null").collect()
    assert [r.big for r in lenient] == [None, None, 7]
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        narrow_decimals(df, integral="int", on_overflow="error").collect()


def test_conversion_recurses_and_is_idempotent(spark):
    df = spark.createDataFrame([([dt.date(2024, 1, 2)], ("keep",)), (None, None)],
                               "dates array<date>, s struct<updateDate:string>")
    once = normalize_types(df)
    assert once.schema["dates"].dataType.simpleString() == "array<string>"
    assert once.schema["s"].dataType.simpleString() == "struct<updateDate:string>"
    rows = once.collect()
    assert rows[0].dates == ["2024-01-02T00:00:00Z"] and rows[1].dates is None
    twice = normalize_types(once)
    assert sorted(map(str, twice.collect())) == sorted(map(str, rows))
    assert format_dates(format_timestamps(df)).schema == once.schema


def test_rename_checks(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert rename_positional(df, ["x", "y"]).columns == ["x", "y"]
    with pytest.raises(ValueError):
        rename_positional(df, ["x"])
    with pytest.raises(ValueError):
        rename_positional(df, ["x", "x"])


def test_dedupe_and_latest(spark):
    df = spark.createDataFrame([(None, "a", "2024"), (None, "b", "2023"), (1, "a", "2022"), (1, "b", "2021"),
                                (2, "c", None), (2, "d", "2020")], "id int, v string, u string")
    by_id = {r.id: r.v for r in dedupe_by_id(df, "id").collect()}
    assert by_id == {1: "b", 2: "d"}
    latest = {r.id: r.v for r in latest_per_key(df, "id", "u").collect()}
    assert latest == {1: "a", 2: "d"}


def test_json_documents_keep_nulls(spark):
    df = spark.createDataFrame([(1, None, [("a",), (None,)]), (None, "x", None)],
                               "id bigint, s string, arr array<struct<t:string>>")
    rows = {r.docId: r.doc for r in to_json_documents(df, "id").collect()}
    assert rows[1] == '{"id":1,"s":null,"arr":[{"t":"a"},{"t":null}]}'
    assert rows[None] == '{"id":null,"s":"x","arr":null}'


def test_latest_over_key_matches_a_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from docforge.operators.nesting import latest_over_key

    df = spark.createDataFrame([("a", 1), ("a", None), ("b", None), (None, 5), (None, 7), ("c", 3)],
                               "k string, v int")
    got = sorted(map(tuple, latest_over_key(df, "k", "v", "m").select("k", "v", "m").collect()), key=str)
    want = sorted(map(tuple, df.select("k", "v", F.max("v").over(Window.partitionBy("k")).alias("m"))
                      .collect()), key=str)
    assert got == want


def test_latest_training_versions_against_brute_force(spark, sf_medium):
    from docforge.plans import publishing
    from tests.oracle import canon

    docs = catalog.course_catalog_frame(spark, sf_medium).collect()
    by_id = {}
    for d in docs:
        if d.trainingObjectId is not None:
            by_id.setdefault(d.trainingObjectId, []).append(d)
    latest = publishing.latest_training_versions(spark, sf_medium).collect()
    assert len(latest) == len(by_id)
    for row in latest:
        candidates = by_id[row.trainingObjectId]
        best = max((c.updateDate or "") for c in candidates)
        assert (row.updateDate or "") == best
        assert canon(row) in {canon(c) for c in candidates}
