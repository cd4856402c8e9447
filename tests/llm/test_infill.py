"""Fill-in-the-middle rearrangement against a plain version that joins the parts."""

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st

from docforge.llm import infill

TOKEN = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

#: Made up for these tests: marks, half marks, odd white space, accents, emoji and a long text.
TEXTS = [None, "", " ", "\n\t a", "one", "a <P> b", "x<S>", "<M>", "a < P> <", "<< P>S> <M", "é ü ñ 😀 ok ", "tail  \n",
         "word " * 50_000, *(f"w{k} " * (k % 7 + 1) + "<" * (k % 3) for k in range(120))]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    tokens = TOKEN.findall(text)
    n = len(tokens)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if h4 % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infill_matches_joined_parts_and_restores(spark):
    rows = [(i, t, "clash", i) for i, t in enumerate(TEXTS)] + [(5, "twice", "clash", 0)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, row long").repartition(3)
    made = infill.with_infill(docs)
    back = made.withColumn("back", infill.restored_text(made["output"], made["form"])).collect()
    assert len(back) == len(rows)
    assert {r["form"] for r in back} == {"plain", "psm", "spm"}
    for r in back:
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected(r["doc_id"], r["text"])
        assert r["back"] == (r["text"] or "")


def test_documents_without_an_id_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c")], "doc_id long, text string")
    assert len({tuple(r) for r in infill.with_infill(docs).collect()}) == 1
    assert infill.with_infill(docs.where("false")).count() == 0


@given(st.binary(max_size=300), st.data())
def test_rotation_exchanges_blocks(data, draw):
    low, middle, high = sorted(draw.draw(st.integers(0, len(data))) for _ in range(3))
    buffer = bytearray(data)
    infill.rotate(buffer, low, middle, high)
    assert bytes(buffer) == data[:low] + data[middle:high] + data[low:middle] + data[high:]
