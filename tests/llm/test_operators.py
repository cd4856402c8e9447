"""Training-data operators against brute-force versions on small rows, odd rows included."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docforge.llm import (
    embedding_dedup, html_text, line_templates, mixing, ngram_join, piece_encoding, quality, repeated_text, sharding, url_filter,
)

WORD = "[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts():
    """Texts made up for these tests: copies, near copies, shared passages, odd and empty rows."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    base = [[rng.choice(words) for _ in range(rng.choice([3, 12, 60, 300]))] for _ in range(30)]
    passage = " ".join(rng.choice(words) for _ in range(40))
    rows = [" ".join(b) for b in base]
    for b in base[:20]:
        for edits in (0, 1, 3):
            near = list(b)
            for _ in range(edits):
                near[rng.randrange(len(near))] = rng.choice(words)
            rows.append(" ".join(near))
    rows += [f"{passage}\nown {k}" for k in range(6)] + [None, "", " \n\t", "é" * 300, "Aa aA", "aa AA", "same line\n" * 5]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 4}" if i % 9 else None, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row string").repartition(5)


def groups(texts, width, percent):
    sets = {}
    for i, t in texts.items():
        w = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    label = {i: i for i in texts}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicate_groups(docs, texts, width, percent):
    found = {r.node: r.component for r in ngram_join.near_duplicates(docs, width=width, percent=percent).collect()}
    assert {i: found.get(i, i) for i in texts} == groups(texts, width, percent)


def test_an_id_with_two_texts_links_through_both(spark):
    one, other = ([f"{name}{k}" for k in range(100)] for name in "ab")
    near = [[*words[:50], edit, *words[51:]] for words in (one, other) for edit in ("x", "y", "z")]
    rows = [(5, one), (5, other), *zip((1, 7, 8, 2, 9, 9), near, strict=True), (3, [f"c{k}" for k in range(100)])]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    found = {r.node: r.component for r in ngram_join.near_duplicates(docs).collect()}
    assert found == dict.fromkeys((1, 2, 5, 7, 8, 9), 1)


def test_long_texts_that_share_passages(spark):
    """Sets of different sizes around the threshold, with shared halves that are not enough."""
    rng = random.Random(8)
    words = [f"w{k}" for k in range(5000)]
    halves = [[rng.choice(words) for _ in range(1500)] for _ in range(4)]
    rows = [" ".join(a + b) for a in halves for b in halves]
    rows += [" ".join(halves[0] + halves[1] + [rng.choice(words) for _ in range(extra)]) for extra in (100, 700, 800, 1500)]
    texts = dict(enumerate(rows))
    found = ngram_join.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    found = {r.node: r.component for r in found.collect()}
    assert {i: found.get(i, i) for i in texts} == groups(texts, 5, 80)


def test_first_of_each_group_stays(docs, texts):
    kept = ngram_join.first_of_each(docs.unionAll(docs.where("doc_id = 1")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, g in groups(texts, 5, 80).items() if i == g]


def test_repeated_strings_go(docs, texts):
    seen, want = set(), {}
    for i, t in texts.items():
        raw = (t or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 99):
            gone[k:k + 100] |= raw[k:k + 100] in seen
            seen.add(raw[k:k + 100])
        want[i] = int(gone.sum()), hashlib.sha256(np.frombuffer(raw, np.uint8)[~gone].tobytes()).hexdigest()
    got = {r.doc_id: (r.n_removed, hashlib.sha256(r.kept_bytes).hexdigest()) for r in repeated_text.remove_repeats(docs).collect()}
    assert got == want


def test_quality_measures(docs, texts):
    for r in quality.judge(docs).collect():
        words = re.findall(WORD, texts[r.doc_id] or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {p for k, x in enumerate(windows) if often[x] > 1 for p in range(k, k + 5)}
        assert (r.n_words, r.n_repeat_words, r.word_chars) == (len(words), len(repeated), sum(map(len, words)))


def test_mix_meets_its_targets(docs):
    sizes = mixing.document_sizes(docs)
    taken = mixing.mix(sizes, sizes["size"], mixing.plan_mix(sizes), doc_id="id").collect()
    total, target = defaultdict(int), {}
    for r in taken:
        assert 0 <= r.copies <= 3
        total[r.source] += r.copies * r.size
        target[r.source] = min(r.target, 3 * r.source_size)
    assert sum(target.values()) == pytest.approx(sum(r.size for r in taken))
    assert all(abs(total[s] - target[s]) <= 150 for s in target)
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in taken)


def test_shards_are_even_and_gapless(docs):
    placed = sharding.shard_documents(docs, 4).collect()
    loads, places = Counter(), defaultdict(list)
    for r in placed:
        loads[r.shard] += r.size
        places[r.shard].append(r.position)
    assert len(placed) == docs.count()
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    sums = [(s, 0, 100 + s) for s in range(64)]
    first = sharding.deal_slots(sums, 4)
    moved = sharding.rebalance(first, sums, 5)
    at = {r[1]: r[3] for r in first}
    assert moved[0][0] == 2 and all(r[3] in (at[r[1]], 4) for r in moved)


def test_stored_shard_map_places_and_rebalances(spark, docs, sf_small, scratch, monkeypatch):
    monkeypatch.setattr(sharding, "fresh_folder", lambda _, purpose: f"{scratch}/{purpose}")
    placed = {r.virtual_slot for r in sharding.document_shards(spark, sf_small).collect()}
    assert placed == {r.slot for r in sharding.read_map(spark, f"{scratch}/shard-map", 1).collect()}
    laned = sharding.lanes_of(sharding.slot_records(docs), 4)
    before = {(r.doc_id, r.text_crc32): r.shard for r in sharding.shard_documents(docs, 4, f"{scratch}/own").collect()}
    grown = sharding.rebalance_map(spark, f"{scratch}/own", 1, sharding.slot_sums(laned), 5)
    after = {(r.doc_id, r.text_crc32): r.shard for r in sharding.place(laned, grown).collect()}
    assert after.keys() == before.keys() and 4 in after.values()
    assert sum(after[k] != before[k] for k in before) < len(before) / 2
    assert {r.version for r in grown.collect()} == {2} and {r.version for r in sharding.read_map(spark, f"{scratch}/own", 1).collect()} == {1}


def test_recurring_lines_go_but_for_the_first(spark):
    rows = [(k, f"Only here {'abcdefgh'[k]} is this text\nPosted on day {k} by the staff") for k in range(8)]
    out = {r.doc_id: r.text for r in line_templates.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[0] == rows[0][1]
    assert all(out[k] == rows[k][1].split("\n")[0] for k in range(1, 8))


def test_similar_vectors(spark):
    rng = np.random.default_rng(5)
    centre = rng.standard_normal((40, 16))
    rows = [(k, (centre[k % 40] + 0.1 * rng.standard_normal(16) * (k < 120)).tolist()) for k in range(160)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16)]
    unit = np.array([v / np.linalg.norm(v) for _, v in rows])
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = embedding_dedup.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    got = {r.vec_id: r.n_links for r in found}
    assert [got[k] for k in range(160)] == links.tolist() and all(got[k] == 0 for k, _ in odd)


@pytest.mark.parametrize("common", [0.0, 0.7])
def test_isolated_similar_vectors_are_found_in_a_large_table(spark, common):
    """Pairs at cosine 0.905 among vectors whose mean cosine is ``common``."""
    rng = np.random.default_rng(6)
    n, size = 40_000, 64
    own = rng.standard_normal((n, size - 1))
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    inner = (0.905 - common) / (1 - common)
    aside = rng.standard_normal((n // 2, size - 1))
    aside -= (aside * own[::2]).sum(axis=1, keepdims=True) * own[::2]
    own[1::2] = inner * own[::2] + np.sqrt(1 - inner**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    vectors = np.hstack([np.full((n, 1), np.sqrt(common)), np.sqrt(1 - common) * own])
    table = pa.table({"vec_id": np.arange(n), "embedding": pa.FixedSizeListArray.from_arrays(vectors.ravel(), size).cast(pa.list_(pa.float64()))})
    found = {r.vec_id: r.component_id for r in embedding_dedup.similar_vectors(spark.createDataFrame(table)).collect()}
    assert np.mean([found[k] == found[k + 1] for k in range(0, n, 2)]) >= 0.98


def test_pieces_restore_every_text(docs):
    encoded = piece_encoding.encoded_documents(docs).collect()
    assert len(encoded) == docs.count() and all(r.restored for r in encoded)


def test_chunked_encoding_scores_as_the_whole():
    encoder = piece_encoding.PieceEncoder(piece_encoding.unigram_model(piece_encoding.default_model_path()))
    scores = dict(encoder.pieces.values())
    text = "withoutanyspacesbetweenthewordsofthissentence" * 8
    whole, chunked = encoder.encode(text), encoder.encode(text, 7)
    assert encoder.decode(chunked) == text
    assert sum(scores[i] for i in chunked) == pytest.approx(sum(scores[i] for i in whole), abs=1e-3)


def test_main_text_leaves_page_furniture_out():
    page = """<html><head><title>T</title><script>var a="</p>"</script></head><body><header>Site</header><nav><a href=x>Menu</a></nav>
      <div class="cookie-notice">We use cookies, really, on all of our pages.</div><div><h1>Head &amp; line</h1>
      <p>First paragraph, with commas, and enough text to count.<p>Second  one,\n with a <a href=y>link</a>.</div>
      <div id="comments"><p>A reader says, at length, that this was a fine article.</p></div><footer>Imprint</footer>"""
    assert html_text.main_text(page) == "Head & line\nFirst paragraph, with commas, and enough text to count.\nSecond one, with a link."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p>") == ""


@pytest.mark.parametrize("wrapped", [
    '<div class="content has-sidebar">{}</div>', '<article class="comments-open">{}</article>', '<form id="aspnetForm"><div>{}</div></form>',
    '<div class="elementor-widget"><div class="elementor-widget-container">{}</div></div>', '<form><div class="page has-sidebar"><div class="post comments-open">{}</div></div></form>',
])
def test_main_text_survives_names_of_wrappers(wrapped):
    """The page is made up for this test."""
    text = ["A headline", *(f"Paragraph {k} of the article, with commas, and enough text to count." for k in range(4))]
    article = f"<h1>{text[0]}</h1>" + "".join(f"<p>{t}</p>" for t in text[1:])
    comments = '<div id="comments">' + "<p>A reader says, at length, that this was a fine article.</p>" * 9 + "</div>"
    page = "<body><nav>Menu</nav>{}<div class=cookie-notice>We use cookies, really, on all of our pages.</div></body>"
    assert html_text.main_text(page.format(wrapped.format(article))) == "\n".join(text)
    assert html_text.main_text(page.format(wrapped.format(article) + comments)) == "\n".join(text)
    assert html_text.main_text(page.format(wrapped.format(article + comments))) == "\n".join(text)


def test_main_text_prefers_a_short_article_to_an_advert():
    """The page is made up for this test."""
    page = "<article><p>Short, but the article.</p></article><div class=ad>Buy one, get one, and tell all of your friends about it.</div>"
    assert html_text.main_text(page) == "Short, but the article."


def test_main_text_spread_over_widgets():
    """The page is made up for this test."""
    text = [f"Paragraph {k} of the article, with commas, and enough text to count." for k in range(5)]
    page = "<div>" + "".join(f"<div class=widget><p>{t}</p></div>" for t in text) + "</div>"
    assert html_text.main_text(page) == "\n".join(text)


def test_url_rules_and_model(spark):
    words = {w: -5.0 for w in ("cheap", "pills", "daily", "news", "garden")}
    model = url_filter.UrlModel(words).fit([("cheap-pills.org", "/a", "block"), ("daily-news.org", "/a", "allow")] * 20)
    assert model.segment("cheappills") == ["cheap", "pills"]
    urls = ["http://www.example.com/en/1", "http://a.example.com/en/1", "x://B.COM/q?z", "http://cheappills.org/a", "http://dailynews.org/a", "none", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge_urls(pages, model).collect()}
    assert got[0][1:] == ("www.example.com/en/", "allow") and got[1][1:] == ("example.com/en/", "block")
    assert got[2] == ("b.com", "com/", "allow") and got[3][1:] == (None, "block") and got[4][1:] == (None, "allow")
    assert got[5][0] == got[6][0] == ""


def test_run_together_hosts_with_many_pages_are_split(spark, scratch):
    """The pages are made up for this test."""
    urls = [(f"http://{host}/a/{k}", title) for k in range(25) for host, title in (
        ("cheap-pills.org", "Cheap pills"), ("dailynews.org", "Daily news"), ("garden-news.org", "Garden news"),
        ("cheappills.org", "Cheappills"), ("spamfarm.example.org", "Welcome"), ("spam-farm.org", "Welcome"))]
    urls += [(f"http://site{k}.example.org/a", "Daily garden") for k in range(100)]
    rows = [(k, url, f"<title>{title}</title>") for k, (url, title) in enumerate(urls)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    verdicts = {r.host: r.verdict for r in url_filter.page_url_verdicts(spark, scratch).collect()}
    assert {h for h, v in verdicts.items() if v == "block"} == {"cheap-pills.org", "cheappills.org", "spamfarm.example.org", "spam-farm.org"}


def test_sampled_urls_keep_the_ratio_of_the_classes(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "TRAINING_ROWS", 20)
    rows = [(f"site{k}.org", "/a", "allow" if k % 10 else "block") for k in range(1000)]
    model = url_filter.fit_url_model(spark.createDataFrame(rows, "host string, path string, verdict string"), spark.createDataFrame([("site",)], "word string"))
    assert model.bias == pytest.approx(np.log(101 / 901))


def test_empty_tables(spark, docs):
    none = docs.where(F.lit(False))
    assert not ngram_join.first_of_each(none).count() and not line_templates.cleaned_documents(none).count()
    assert not mixing.mixed_documents(none).count() and not repeated_text.remove_repeats(none).count()
    assert not sharding.shard_documents(none, 8).count() and not quality.keep_good(none).count()
