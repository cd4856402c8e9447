"""Removal of repeated text where one id has several texts."""

import random

from docforge.llm import repeated_text


def test_an_id_with_two_texts_keeps_their_places_apart(spark):
    rng = random.Random(1)
    shared, other = ("".join(rng.choice("abcdefgh ") for _ in range(400)) for _ in range(2))
    rows = [(1, shared), (2, "short"), (2, f"x{shared}y"), (3, other), (3, f"{other[:150]}!"), (3, other), (4, None), (None, shared)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in repeated_text.remove_repeats(docs).collect())
    removed = {r[2] for r in found if r[0] == 3}
    assert [r for r in found if r[0] != 3] == [(0, 400, 0), (1, 400, 0), (2, 5, 0), (2, 402, 400), (4, 0, 0)]
    # One of the two different texts with id 3 counts as the earlier one.
    assert removed in ({0, 150}, {150, 0})
