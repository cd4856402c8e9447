"""Tables stored by key: several builds over the same sources move their rows once."""

from docforge.plans import catalog
from docforge.sinks import by_key, files
from docforge.sinks.by_key import stored_by_key
from tests.oracle import spark_multiset
from tests.test_plans import no_broadcast, plan_text


def test_builds_from_stored_sources_move_no_rows(spark, sf_small, no_broadcast):
    training, tags = catalog.catalog_sources(spark, sf_small)
    expected = spark_multiset(catalog.build_course_catalog(training, tags))
    with stored_by_key(spark, catalog.KEY, training, catalog.tag_counts(tags)) as (rows, counts):
        docs = catalog.build_from_counts(rows, counts)
        assert "Exchange hashpartitioning" not in plan_text(docs, "simple")
        assert spark_multiset(docs) == expected
        folder = rows.inputFiles()[0].rsplit("/", 1)[0]
    assert not files.exists(spark, folder)


def test_large_sources_get_more_buckets(spark, sf_small, monkeypatch):
    training, tags = catalog.catalog_sources(spark, sf_small)
    counts = catalog.tag_counts(tags)
    stored = sum(files.stored_bytes(spark, f"{sf_small}/{t}.parquet") for t in ("training_ref", "training_taxonomy_tag"))
    monkeypatch.setattr(by_key, "BUCKET_SOURCE_BYTES", stored // 20)
    with stored_by_key(spark, catalog.KEY, training, counts) as (_, held):
        assert len(held.inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert spark_multiset(held) == spark_multiset(counts)
