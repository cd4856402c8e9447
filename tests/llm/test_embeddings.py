"""Near-duplicate embeddings: copies, full leaves and odd tables."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docforge.llm import embedding_dedup
from docforge.llm.work import Scratch

SCHEMA = "vec_id long, embedding array<double>"


def _table(spark, vectors: np.ndarray):
    lists = pa.FixedSizeListArray.from_arrays(vectors.ravel(), vectors.shape[1]).cast(pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": lists}))


def _brute_force(vectors: np.ndarray) -> dict[int, tuple[int, int]]:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    component = np.arange(len(vectors))
    while True:
        least = np.array([component[row].min() for row in near])
        if (least == component).all():
            return {k: (int(near[k].sum()) - 1, int(component[k])) for k in range(len(vectors))}
        component = least


def test_copies_and_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(11)
    centre = rng.standard_normal((30, 12))
    own = centre[rng.integers(0, 30, 300)] + 0.15 * rng.standard_normal((300, 12))
    vectors = own[np.concatenate([np.arange(300), np.zeros(50, int), rng.integers(0, 300, 150)])]
    found = embedding_dedup.similar_vectors(_table(spark, vectors)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == _brute_force(vectors)


def test_many_copies_are_not_compared_in_pairs(spark, monkeypatch):
    """100,000 copies of one vector and one neighbour of it; a block would hold 256 of them."""
    n = 100_000
    rows = spark.range(n + 1).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), F.when(F.col("id") == n, 0.1).otherwise(0.0)).alias("embedding"))
    seen = []
    counted = embedding_dedup.link_counts
    monkeypatch.setattr(embedding_dedup, "link_counts", lambda distinct, *rest: seen.append(distinct.count()) or counted(distinct, *rest))
    found = embedding_dedup.similar_vectors(rows).groupBy("n_links", "component_id").count().collect()
    assert [tuple(r) for r in found] == [(n, 0, n + 1)] and seen == [2]


@pytest.mark.parametrize("n", [3000, 24_000])
def test_leaves_stay_bounded_however_small_the_sample(spark, monkeypatch, n):
    monkeypatch.setattr(embedding_dedup, "LEAF", 64)
    monkeypatch.setattr(embedding_dedup, "LEVELS_AT_ONCE", 3)
    vectors = np.random.default_rng(3).standard_normal((n, 16))
    rows = _table(spark, vectors).withColumnsRenamed({"vec_id": "id", "embedding": "vector"})
    forests = {16: [embedding_dedup.Tree(vectors[:16], 1, k) for k in range(2)]}
    with Scratch(spark) as scratch:
        split = embedding_dedup._split_full(scratch.keep(embedding_dedup._in_leaves(rows, forests, 0), "leaves"), scratch)
        sizes = split.groupBy("tree", "leaf").count().agg(F.max("count"), F.sum("count"), F.avg("count")).first()
    assert sizes[0] <= 128 and sizes[1] == 2 * n and sizes[2] > 16


def test_split_leaves_keep_pairs_together(spark, monkeypatch):
    """Isolated pairs at cosine 0.95 are found although the sample gives a few leaves only."""
    monkeypatch.setattr(embedding_dedup, "LEAF", 256)
    monkeypatch.setattr(embedding_dedup, "SAMPLE_ROWS", 200)
    rng = np.random.default_rng(8)
    own = rng.standard_normal((5000, 48))
    aside = rng.standard_normal((5000, 48))
    vectors = np.stack([own, 0.95 * own + np.sqrt(1 - 0.95**2) * aside], axis=1).reshape(-1, 48)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit[::2] * unit[1::2]).sum(axis=1) >= 0.9
    found = {r.vec_id: r.component_id for r in embedding_dedup.similar_vectors(_table(spark, vectors)).collect()}
    assert np.mean([found[2 * k + 1] == 2 * k for k in np.flatnonzero(linked)]) >= 0.97


def test_an_empty_table_and_repeated_rows(spark):
    assert embedding_dedup.similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.0]), (2, [2.0, 0.0]), (3, None)]
    found = sorted(embedding_dedup.similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect(), key=str)
    assert [tuple(r) for r in found if r.vec_id] == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
