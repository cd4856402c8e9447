"""Accuracy of tag suggestions on held-out outlines."""

from collections import defaultdict

from pyspark.sql import functions as F

from docforge.plans import suggest


def test_suggestions_hit_held_out_tags(spark, data_root):
    sf = f"{data_root}/sf0.1"
    rows = suggest.tag_suggestion_holdout_accuracy(spark, sf).collect()
    tags = spark.read.parquet(f"{sf}/training_outline_tag.parquet").where("tag IS NOT NULL").select(
        "training_object_id", suggest.normal_tag_form(F.col("tag")).alias("tag")).collect()
    ids = {r[0] for r in spark.read.parquet(f"{sf}/training_outline.parquet").select("training_object_id").collect()}
    true = defaultdict(set)
    for own, tag in tags:
        if own in ids:
            true[own].add(tag)
    held_out = {k: sorted(v) for k, v in true.items() if k[-1] in "05"}
    learned = set().union(*(v for k, v in true.items() if k not in held_out))
    assert {r["training_object_id"]: r["true_tags"] for r in rows} == held_out and len(rows) == len(held_out)
    for r in rows:
        assert len(set(r["suggested_tags"])) == 3 and set(r["suggested_tags"]) <= learned
        assert r["hit"] == bool(set(r["true_tags"]) & set(r["suggested_tags"]))
    share = sum(r["hit"] for r in rows) / len(rows)
    assert {round(r["hit_share"], 12) for r in rows} == {round(share, 12)} and share >= 0.85


def test_outlines_without_text_or_anything_to_learn_from(spark):
    outlines = spark.createDataFrame([("A1", "deep sea", "fish"), ("A5", None, None), ("A2", "x", None), ("A0", "", "")],
                                     "training_object_id string, training_title string, training_description string")
    tags = spark.createDataFrame([("A1", " Sea"), ("A5", "sea"), ("A0", None), ("Z9", "lost"), (None, "sea")], "training_object_id string, tag string")
    ends = F.col("training_object_id").rlike("[05]$")
    assert [tuple(r) for r in suggest.holdout_accuracy(outlines, tags, ends).collect()] == [("A5", ["sea"], ["sea"], True, 1.0)]
    nothing = suggest.holdout_accuracy(outlines, tags.where("training_object_id = 'A5'"), ends).collect()
    assert [tuple(r) for r in nothing] == [("A5", ["sea"], [], False, 0.0)]


def test_likeliest_numbers_are_those_of_a_full_sort(spark):
    shares = [[0.1, 0.4, 0.1, 0.4, 0.0], [0.5, 0.5], [0.2] * 5, [1.0]]
    rows = spark.createDataFrame([(p,) for p in shares], "p array<double>").select("p", suggest.likeliest(F.col("p"), 3).alias("best"))
    for p, best in rows.collect():
        assert [(-x["neg"], x["label"]) for x in best] == sorted(((v, i) for i, v in enumerate(p)), key=lambda x: (-x[0], x[1]))[:3]
