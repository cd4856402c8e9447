"""Readers, SQL steps, shaping operators, and properties that must hold for any input."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from docforge.operators.joins import expand_children, lookup_parent
from docforge.operators.nesting import attach_children, nest_children
from docforge.operators.normalize import normalize_types
from docforge.operators.shape import conform_schema, project
from docforge.plans import sources as src
from docforge.sources import SourceReadError, cached_view, read_query, read_table, run_sql, table_path


def test_readers_register_views(spark, sf_small):
    t = read_table(spark, table_path(sf_small, "training_ref"), view="t_src")
    q = read_query(spark, "SELECT training_object_id, update_date FROM t_src", view="t_q")
    assert spark.table("t_q").count() == t.count() == q.count()
    with pytest.raises(SourceReadError, match="missing_view"):
        read_table(spark, f"{sf_small}/no_such_table.parquet", view="missing_view")
    with pytest.raises(SourceReadError, match="bad_view"):
        read_query(spark, "SELECT * FROM no_such_view_anywhere", view="bad_view")


def test_run_sql_steps_can_replace_a_view(spark, sf_small):
    read_table(spark, table_path(sf_small, "training_taxonomy_tag"), view="tags_v")
    read_table(spark, table_path(sf_small, "training_ref"), view="training_v")
    out = run_sql(spark, [
        ("tags_v", "SELECT training_object_id, count(*) AS n FROM tags_v GROUP BY training_object_id"),
        (None, "SELECT t.training_object_id, g.n FROM training_v t LEFT JOIN tags_v g "
               "ON t.training_object_id = g.training_object_id"),
    ])
    assert out.count() == spark.table("training_v").count()
    assert spark.table("tags_v").columns == ["training_object_id", "n"]


def test_cached_view_is_released(spark, sf_small):
    df = read_table(spark, table_path(sf_small, "role_path"))
    with cached_view(df, "paths_cached") as cached:
        assert cached.is_cached
        assert spark.table("paths_cached").count() == df.count()
    assert not spark.catalog.tableExists("paths_cached")
    assert not cached.is_cached


def test_project_and_conform(spark):
    df = spark.createDataFrame([(1, "a", "x")], "id int, name string, extra string")
    assert project(df, {"name": "title", "id": "key"}).columns == ["title", "key"]
    target = StructType([StructField("name", StringType()), StructField("id", LongType()),
                         StructField("missing", StringType())])
    out = conform_schema(df, target)
    assert out.columns == ["name", "id", "missing"]
    assert out.first().asDict() == {"name": "a", "id": 1, "missing": None}
    with pytest.raises(Exception):
        conform_schema(df, StructType([StructField("name", LongType())])).collect()


keys = st.one_of(st.none(), st.integers(0, 5))
small_text = st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a", "é", ""]))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(parents=st.lists(st.tuples(keys, small_text), max_size=12),
       children=st.lists(st.tuples(keys, small_text), max_size=25),
       partitions=st.integers(1, 4))
def test_join_and_nesting_properties(spark, parents, children, partitions):
    p = spark.createDataFrame(parents, "pk int, pv string").repartition(partitions)
    c = spark.createDataFrame(children, "ck int, cv string").repartition(partitions)
    expanded = expand_children(p, c, "pk", "ck")
    plain = p.join(c, F.col("pk") == F.col("ck"), "left")
    assert sorted(map(str, expanded.collect())) == sorted(map(str, plain.collect()))
    nested = nest_children(c, "ck", ["cv"], "items")
    attached = attach_children(p, nested, "pk", "ck")
    assert attached.count() == len(parents)
    exploded = attached.select(F.explode("items").alias("i")).count()
    assert exploded == sum(sum(1 for ck, _ in children if ck == pk) for pk, _ in parents if pk is not None)
    looked_up = lookup_parent(c, p, "ck", "pk")
    assert looked_up.count() == sum(max(1, sum(1 for k, _ in parents if k == ck and k is not None))
                                    for ck, _ in children)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(
    st.one_of(st.none(), st.datetimes(dt.datetime(1900, 1, 1), dt.datetime(2100, 1, 1))),
    st.one_of(st.none(), st.dates(dt.date(1, 1, 1), dt.date(9999, 12, 31)))), max_size=10))
def test_normalize_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "ts timestamp_ntz, d date")
    once = normalize_types(df)
    assert sorted(map(str, normalize_types(once).collect())) == sorted(map(str, once.collect()))
    want = sorted(((None if a is None else a.strftime("%Y-%m-%dT%H:%M:%SZ"),
                    None if b is None else f"{b.year:04d}-{b.month:02d}-{b.day:02d}T00:00:00Z") for a, b in rows),
                  key=str)
    assert sorted(((r.ts, r.d) for r in once.collect()), key=str) == want


def test_sources_module_lists_columns():
    assert len(src.TRAINING_COLUMNS) == 27 and len(src.PATH_COLUMNS) == 9


def test_readers_take_other_file_formats(spark, sf_small, scratch):
    t = read_table(spark, table_path(sf_small, "role_category"))
    t.write.json(f"{scratch}/as_json")
    t.select("job_role_category_id", "job_role_category_name").write.option("header", "true").csv(f"{scratch}/as_csv")
    back_json = read_table(spark, f"{scratch}/as_json", fmt="json", view="cat_json")
    back_csv = read_table(spark, f"{scratch}/as_csv", fmt="csv", options={"header": "true"})
    assert back_json.count() == back_csv.count() == t.count()
    assert spark.table("cat_json").count() == t.count()


def test_conform_catalog_schema_matches_the_declared_index(spark, sf_small):
    from docforge.plans import catalog, conversions

    out = conversions.conform_catalog_schema(spark, sf_small)
    declared = conversions.CATALOG_INDEX_SCHEMA
    assert [(f.name, f.dataType) for f in out.schema.fields] == [(f.name, f.dataType) for f in declared.fields]
    assert out.count() == catalog.course_catalog_frame(spark, sf_small).count()
