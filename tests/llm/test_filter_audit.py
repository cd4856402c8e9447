"""Filter orders against removing documents one filter after the other."""

import itertools
import random
import re
from collections import Counter

import pytest

from docforge.llm import filter_audit
from docforge.llm.work import Scratch

WORD = re.compile("[^\x20\x09-\x0D]+")


def failures(rows):
    """Failed filters of ``(doc_id, text, lang)`` rows."""
    out = []
    for i, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": any(i is not None and o is not None and o < i and (t or "") == text for o, t, _ in rows)}
        out.append({k for k, v in fails.items() if v})
    return out


def expected(rows, labels):
    failed = failures(rows)
    out, shapley = {}, Counter()
    for part in {lang or "" for *_, lang in rows}:
        own = [(f, *labels.get(i, (None, None))) for (i, _, lang), f in zip(rows, failed, strict=True) if (lang or "") == part]
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                shapley[part, name] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in d[0] for d in own) - len(gone), sum(d[0] == {name} for d in own),
                    sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone))
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


@pytest.fixture(scope="module")
def rows():
    """Texts made up for these tests: every mix of failures, copies across parts, odd and empty rows."""
    rng = random.Random(5)
    texts = []
    for _ in range(60):
        words = [f"w{rng.randrange(rng.choice([60, 5000]))}" for _ in range(rng.choice([20, 99, 100, 180]))]
        text = rng.choice([" ", "\n", "\x0b"]).join(words)
        texts.append((text.upper() if rng.random() < 0.3 else text) + rng.choice(["", "", "#", " é"]))
    texts += rng.choices(texts, k=40) + [None, "", " ", "ÀÉ" * 20, "A" + "a" * 9, "A" + "a" * 8]
    rows = [(k, t, rng.choice(["en", "de", None, ""])) for k, t in enumerate(texts)]
    return rows + [(3, rows[3][1], "fr"), rows[7], (None, rows[9][1], "en"), (None, "", None)]


def test_every_order_matches_removing_documents_step_by_step(spark, rows):
    labels = {k: (k % 3 % 2, k % 5 % 2) for k in range(0, 90, 2)}
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lang string, mask string").repartition(4)
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    with Scratch(spark) as scratch:
        found = filter_audit.audit_orders(filter_audit.failure_counts(docs, marks, scratch)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected(rows, labels)
    assert len(found) == 600 * len({lang or "" for *_, lang in rows})


def test_no_documents_give_no_orders(spark):
    counts = spark.createDataFrame([], "part string, mask int, n long, good long, toxic long")
    assert filter_audit.audit_orders(counts).count() == 0


def test_swaps_visit_every_order_once():
    for n in range(1, 7):
        order, seen = list(range(n)), set()
        seen.add(tuple(order))
        for at in filter_audit.adjacent_swaps(n):
            order[at], order[at + 1] = order[at + 1], order[at]
            seen.add(tuple(order))
        assert len(seen) == len(filter_audit.adjacent_swaps(n)) + 1 == len(set(itertools.permutations(range(n))))


def test_words_of_long_texts_are_counted_across_slices(monkeypatch):
    monkeypatch.setattr(filter_audit, "SLICE", 50)
    text = " ".join(f"w{k % 70}" for k in range(1000)) + "  "
    assert filter_audit._word_counts(text.encode()) == (1000, 70)
