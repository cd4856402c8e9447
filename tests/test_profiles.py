"""Approximate profiles checked against exact brute-force answers, and the tag suggester's
held-out accuracy."""

import math

import pytest

from pyspark.sql import functions as F

from docforge.functions import normal_tag_form
from docforge.plans import suggest
from docforge.plans import catalog, hierarchy, profiles
from docforge.plans import sources as src
from docforge.plans.suggest import suggest_tags


def _rank_ok(value, sorted_values, fraction):
    n = len(sorted_values)
    exact_rank = max(1, math.ceil(fraction * n))
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return bool(ranks) and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1


def test_document_size_profile_within_rank_error(spark, sf_medium):
    prof = {r.collection: r for r in profiles.document_size_profile(spark, sf_medium).collect()}
    for name, docs in (("role_hierarchy", hierarchy.role_hierarchy_frame(spark, sf_medium)),
                       ("course_catalog", catalog.course_catalog_frame(spark, sf_medium))):
        sizes = sorted(r.size for r in docs.select(profiles.document_bytes(docs).alias("size")).collect())
        p = prof[name]
        assert p.n_documents == len(sizes) and p.max_size == sizes[-1]
        for value, fraction in ((p.p50_size, 0.5), (p.p90_size, 0.9), (p.p99_size, 0.99)):
            assert _rank_ok(value, sizes, fraction)


def test_document_bytes_counts_strings_and_tags(spark):
    df = spark.createDataFrame([("ab", 5, [("é",), (None,)]), (None, None, None)],
                               "s string, n int, tags array<struct<t:string>>")
    assert [r.b for r in df.select(profiles.document_bytes(df).alias("b")).collect()] == [4, 0]


def test_tags_per_training_quantiles(spark, sf_medium):
    row = profiles.tags_per_training_quantiles(spark, sf_medium).first()
    docs = catalog.course_catalog_frame(spark, sf_medium).where(F.col("trainingTaxonomies").isNotNull())
    lengths = sorted(r.n for r in docs.select(F.size("trainingTaxonomies").alias("n")).collect())
    assert row.n_documents == len(lengths) and row.max_tags == lengths[-1]
    for value, fraction in ((row.p50_tags, 0.5), (row.p90_tags, 0.9), (row.p99_tags, 0.99)):
        assert _rank_ok(value, lengths, fraction)


def test_tag_quantiles_read_ids_only(spark, sf_medium):
    plan = profiles.tags_per_training_quantiles(spark, sf_medium)._jdf.queryExecution().executedPlan().toString()
    assert "training_object_id" in plan and "description" not in plan and "tag_type_tag_lineage" not in plan


def test_tag_cardinality_within_five_percent(spark, sf_medium):
    got = {r.tag_type: r for r in profiles.tag_cardinality_approx(spark, sf_medium).collect()}
    tags = src.load(spark, sf_medium, src.TRAINING_TAXONOMY_TAG).where(F.col("tag_type_tag_lineage").isNotNull())
    exact = (tags.groupBy(F.substring_index("tag_type_tag_lineage", ":", 1).alias("t"))
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("tag_type_tag_lineage").alias("d")).collect())
    assert len(got) == len(exact)
    for r in exact:
        assert got[r.t].n_rows == r.n
        assert abs(got[r.t].approx_distinct_tags - r.d) <= round(0.05 * r.d)


def test_tag_suggestions_match_popularity_on_held_out_trainings(spark, sf_medium):
    training, tags = catalog.catalog_sources(spark, sf_medium)
    tagged_ids = (tags.select("training_object_id").where("training_object_id IS NOT NULL").distinct()
                  .join(training.select("training_object_id").distinct(), "training_object_id"))
    held = tagged_ids.where(F.xxhash64("training_object_id") % 5 == 0)
    visible_tags = tags.join(held, "training_object_id", "left_anti")
    suggestions = suggest_tags(training, visible_tags, top_k=5)
    held_ids = {r[0] for r in held.collect()}
    truth = {}
    tags = tags.withColumn("tag_type_tag_lineage", normal_tag_form(F.col("tag_type_tag_lineage")))
    visible_tags = visible_tags.withColumn("tag_type_tag_lineage", normal_tag_form(F.col("tag_type_tag_lineage")))
    for r in tags.where(F.col("tag_type_tag_lineage").isNotNull()).collect():
        if r.training_object_id in held_ids:
            truth.setdefault(r.training_object_id, set()).add(r.tag_type_tag_lineage)
    suggested = {}
    for r in suggestions.collect():
        suggested.setdefault(r.training_object_id, set()).add(r.suggested_tag)
    popular = [r.tag for r in visible_tags.groupBy(F.col("tag_type_tag_lineage").alias("tag")).count()
               .where("tag IS NOT NULL").orderBy(F.desc("count"), "tag").limit(5).collect()]
    ids = [i for i in truth if i in suggested]
    precision = sum(len(truth[i] & suggested[i]) for i in ids) / (5 * len(ids))
    baseline = sum(len(truth[i] & set(popular)) for i in ids) / (5 * len(ids))
    print(f"precision@5 {precision:.3f} against popularity {baseline:.3f}")
    assert len(ids) >= 0.9 * len(truth)
    assert precision >= baseline - 0.02


def test_short_words_reach_the_features(spark):
    row = spark.createDataFrame([("AI for <b>HR</b>",)], "t string")
    assert row.select(suggest.word_list("t")).first()[0] == ["ai", "for", "hr"]
