"""Jobs compared with plain Python over small tables with odd rows. All texts and URLs are made up."""

import random
import re
import zlib
from collections import defaultdict

import pytest

from docforge.llm import line_templates, mixing, piece_encoding, quality, sharding, url_filter
from docforge.llm.work import setting

WORD = "[^\x20\x09-\x0D]+"
DOCS = "doc_id long, text string, source string"


def test_quality_verdicts(spark):
    rng = random.Random(4)
    words = ["the", "of", "and", "it", "river", "stone", "#tag", "a|b", "<p>", "$5", "is", "walks", "slowly"]
    texts = ["\n".join(" ".join(rng.choices(words, k=rng.randint(0, 9))) for _ in range(rng.randint(1, 12))) for _ in range(80)]
    texts += [None, "", " \n\t\n", "one two three " * 40, "same line here\n" * 6, "é" * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality.judge(docs).collect():
        text = texts[r.doc_id] or ""
        own = re.findall(WORD, text)
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        windows = [tuple(own[k:k + 5]) for k in range(len(own) - 4)]
        repeated = {p for k, x in enumerate(windows) if windows.count(x) > 1 for p in range(k, k + 5)}
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(own) < 10 or 100 * len(repeated) > 20 * len(own))
        assert not (r.kept and r.base_failed)


def _shared_out(sizes: dict, weights: tuple) -> dict:
    """Targets by weight, none above three times its source, the excess shared out again."""
    weight = {s: weights[k % len(weights)] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, target, open_sources = sum(sizes.values()), {}, set(sizes)
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * unit > 3 * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in open_sources}
        for s in full:
            target[s] = 3 * sizes[s]
            left -= target[s]
        open_sources -= full
    return target


def test_mix_targets_and_reruns(spark):
    rng = random.Random(9)
    names = ["a", "b", "B", "é", "", None]
    rows = [(k, " ".join(["w"] * rng.randint(0, 30)) if k % 17 else None, names[min(rng.randrange(12), 5)]) for k in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    runs = []
    for parts in (1, 7):
        sizes = mixing.document_sizes(docs.repartition(parts))
        runs.append({r.id: (r.source, r.size, r.target, r.copies) for r in mixing.mix(sizes, sizes["size"], mixing.plan_mix(sizes), doc_id="id").collect()})
    assert runs[0] == runs[1] and len(runs[0]) == len(rows)
    total, taken = defaultdict(int), defaultdict(int)
    for source, size, _, copies in runs[0].values():
        total[source] += size
        taken[source] += copies * size
    want = _shared_out(total, mixing.WEIGHTS)
    assert all(target == pytest.approx(want[source]) for source, _, target, _ in runs[0].values())
    assert all(abs(taken[s] - want[s]) <= 30 for s in want)


def test_shards_carry_sizes_and_checksums(spark):
    texts = [None, "", "é", "same", "same", "x" * 5000] + [f"text {k}" for k in range(200)]
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)] + [(None, "same", None)], DOCS)
    placed = sharding.shard_documents(docs, 8).collect()
    raw = {k: (t or "").encode() for k, t in enumerate(texts)} | {None: b"same"}
    assert {r.doc_id: (r.size, r.text_crc32) for r in placed} == {k: (len(b) + 1, zlib.crc32(b)) for k, b in raw.items()}
    assert {r.shard for r in placed} == set(range(8))


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
    hosts = ["example.com", "www.example.com", "a.www.Example.com", "badexample.com", "net", "x.net", "com", "example.org", "example.com.org", ""]
    urls = [f"{scheme}{h}{p}" for scheme in ("http://", "x://") for h in hosts for p in ("", "/", "/en", "/en/", "/en/a?b", "/es/1", "/fr/#x", "?/en/", "#/es/")]
    urls += [None, "", "no scheme/en/", "http://a.com/x://b.net/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    model = url_filter.UrlModel({"plain": -3.0}).fit([("plain.org", "/", "allow"), ("other.org", "/", "block")])
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, model).collect()}
    for k, url in enumerate(urls):
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if url and "://" in url else ("", "")
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule, verdict = max(fits)[1:] if fits else (None, got[k][3])
        assert got[k] == (host, path, rule, verdict), url


def test_pieces_of_texts_spread_over_tasks(spark):
    """Texts above the limit for one task, with and without spaces to cut at, and a repeated one."""
    rng = random.Random(2)
    spaced = " ".join("".join(rng.choices("aeiounrst", k=rng.randint(1, 9))) for _ in range(14_000))
    dense = "".join(rng.choices("abcdefghij", k=piece_encoding.SPREAD_CHARS + 100))
    texts = [spaced, dense, spaced, "short", None]
    assert len(spaced) > piece_encoding.SPREAD_CHARS
    model = piece_encoding.unigram_model(piece_encoding.default_model_path())
    encoder = piece_encoding.PieceEncoder(model)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in piece_encoding.encoded_documents(docs).collect()}
    assert all(got[k].restored for k in range(5))
    assert got[0].piece_ids == got[2].piece_ids == encoder.encode(spaced)
    assert encoder.decode(got[1].piece_ids) == dense


def test_boilerplate_with_odd_rows(spark):
    line = "Read more stories from our newsroom here"
    rows = [(k, f"{line}\nOwn {word} text") for k, word in enumerate(["red", "blue", "green", "grey", "pink", "black", "white", "brown"])]
    odd = [(50, None), (51, ""), (52, " \n\t"), (53, "word " * 30_000), (7, rows[7][1]), (None, line)]
    out = line_templates.drop_boilerplate(spark.createDataFrame(rows + odd, "doc_id long, text string")).collect()
    assert len(out) == len(rows + odd)
    texts = {r.doc_id: r.text for r in out}
    # The row without an id sorts first, so it keeps the line.
    assert texts[None] == line and all(texts[k] == rows[k][1].split("\n")[1] for k in range(8))
    assert texts[53] == odd[3][1] and not (texts[50] or texts[51])


def test_settings_last_for_their_jobs_only(spark):
    key = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
    before = spark.conf.get(key)
    with pytest.raises(ValueError), setting(spark, key, "8MB"):
        assert spark.conf.get(key) == "8MB"
        raise ValueError
    assert spark.conf.get(key) == before
