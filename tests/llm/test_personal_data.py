"""Personal data against plain regular expressions, and numbers known only by the words before them."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docforge.llm import personal_data
from docforge.llm.work import Scratch

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": "[0-9]([\x20-]?[0-9])+",
    "phone": "\\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def expected(text):
    out = []
    for kind, (name, form) in enumerate(FORMS.items()):
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": name == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[name]:
                out.append((kind, *m.span()))
    return out


@settings(max_examples=600, deadline=None)
@given(st.one_of(st.text("ab@.-_ é", max_size=40), st.text("0125.+ -()", max_size=60), st.text("+19@.a ", max_size=40)))
def test_strict_forms_match_plain_expressions(text):
    assert personal_data.strict_spans(text) == expected(text)


def test_cards_are_found_by_their_check_digit():
    text = "4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111"  # well-known test numbers
    assert personal_data.strict_spans(text) == expected(text) == [(2, 0, 19), (2, 45, 61)]


@pytest.mark.parametrize("text", ["a" * 400_000, "1" * 400_000, "+1" + " " * 400_000, "1." * 200_000, "a@" * 200_000, "1 " * 200_000, "a@b." * 100_000])
def test_long_odd_texts_take_linear_time(text):
    spans = personal_data.strict_spans(text)
    personal_data.loose_spans(text, spans)


def run(spark, rows, **limits):
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, row string").repartition(3)
    with Scratch(spark) as scratch:
        return [tuple(r) for r in personal_data.find_personal_data(docs, scratch, **limits).collect()]


def test_context_finds_numbers_without_the_usual_form(spark):
    """All numbers and names are made up for this test."""
    seeds = [(k, f"Some talk. You can call me at +1 (017) 555-{k:04} or later.") for k in range(8)]
    other = [(20 + k, f"The order has number 555-{k:04}-11 and goes out.") for k in range(8)]
    rows = seeds + other + [(40, "Please call me at (017) 555-0999, thanks"), (41, "again 017 555 0999 is mine"), (42, None), (43, ""), (40, None)]
    found = run(spark, rows)
    assert len(found) == len(rows)
    texts = dict(r for r in rows if r[1])
    spans = {i: [(personal_data.KINDS[s["kind"]], texts[i][s["start"]:s["end"]]) for s in spans] for i, _, spans in found if i in texts and spans}
    assert {i: s for i, s in spans.items() if i >= 8} == {40: [("phone", "(017) 555-0999")], 41: [("phone", "017 555 0999")]}
    assert all(s == [("phone", f"+1 (017) 555-{i:04}")] for i, s in spans.items() if i < 8)


def test_common_words_before_identifiers_do_not_make_a_pattern(spark):
    seeds = [(k, f"the +1 (017) 555-{k:04} " + "the house " * 5) for k in range(6)]
    found = run(spark, [*seeds, (9, "the 017 555 0999")])
    assert {i: len(s) for i, _, s in found} == {**dict.fromkeys(range(6), 1), 9: 0}


def test_every_document_of_a_folder_has_its_counts_and_places(spark, sf_small):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    found = personal_data.document_personal_data(spark, sf_small).collect()
    assert len(found) == len(texts)
    for r in found:
        own = expected(texts[r["doc_id"]])
        assert [r[f"n_{k}"] for k in personal_data.KINDS] == [sum(s[0] == k for s in own) for k in range(4)]
        places = [f"{personal_data.KINDS[k]}:{a}:{b}" for k, a, b in own]
        assert r["base_sha256"] == hashlib.sha256(",".join(places).encode()).hexdigest()
        assert set(places) <= set(r["spans"].split(",") if places else [])


def test_no_documents(spark):
    assert run(spark, []) == []
