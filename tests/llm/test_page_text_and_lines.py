"""Main texts of odd pages, and boilerplate lines with number fields."""

import time

from docforge.llm import html_text, line_templates

#: Made up for these tests.
LONG = "A long paragraph, with commas, and quite enough text to be counted as running text here. " * 3


def test_short_sections_between_long_ones_stay():
    page = (f"<body><div><p>{LONG}</p></div><div><p>Second part of it.</p></div><div><a href=x>Only links</a></div>"
            f"<div><p>{LONG}</p></div><div><a href=x>More links</a></div></body>")
    assert html_text.main_text(page) == f"{LONG.strip()}\nSecond part of it.\n{LONG.strip()}"


def test_deeply_nested_pages_take_linear_time():
    start = time.monotonic()
    text = html_text.main_text("<body>" + "<div>Some text, that is long enough to count.</i></section>" * 40_000)
    assert text.count("\n") == 39_999 and time.monotonic() - start < 20


def test_pages_keep_other_columns_and_repeated_rows(spark):
    rows = [(1, f"<p>{LONG}</p>", "old"), (1, f"<p>{LONG}</p>", "old"), (2, None, "old"), (None, "", "old"), (3, "<p>", "old")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = html_text.extract_main_text(pages)
    assert found.columns == ["page_id", "text"]
    assert sorted((r[0] or 0, r[1]) for r in found.collect()) == [(0, ""), (1, LONG.strip()), (1, LONG.strip()), (2, ""), (3, "")]
    assert html_text.extract_main_text(pages.where("false")).count() == 0


def test_short_boilerplate_with_numbers_goes_but_tables_stay(spark):
    months = ["May", "June", "July"]
    texts = {k: f"Own text {'abcdefghijklmnop'[k]} stays.\nPage {k} of 12\nPublished {k + 1} {months[k % 3]} 202{k % 5} by admin\n{k} {k * 7} {k + 5}" for k in range(16)}
    rows = [(k, t, "clash") for k, t in texts.items()] + [(3, texts[3], "clash"), (20, None, "clash"), (21, "", "clash"), (None, "lone", "clash")]
    found = line_templates.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, line string").repartition(3)).collect()
    assert len(found) == len(rows)
    for r in found:
        if r["doc_id"] in texts:
            lines = texts[r["doc_id"]].split("\n")
            # Each month's line is a template of its own; its first document keeps it.
            kept = [lines[0], *lines[1:2] * (r["doc_id"] == 0), *lines[2:3] * (r["doc_id"] < 3), lines[3]]
            assert r["text"].split("\n") == kept
        else:
            assert (r["text"], r["n_dropped"]) in {(None, 0), ("", 0), ("lone", 0)}
