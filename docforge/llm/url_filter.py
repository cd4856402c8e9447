"""URL filtering: host and path rules first, then naive Bayes over segmented host names.

Host names run words together. A unigram Viterbi pass splits them with word probabilities from
page titles and hyphenated hosts, never from a page's own run-together name; multinomial naive Bayes then scores host words and path tokens.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.llm.work import table, words_of

#: ``(verdict, host, path)``; a rule covers its host with all subdomains below its path.
RULES = [
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"),
]
#: Words that mark a host as unwanted when they stand alone in it; they label the training rows.
UNWANTED = ["adult", "casino", "cheap", "farm", "gambling", "loans", "pharma", "pills", "poker", "porn", "replica", "spam", "viagra", "xxx"]
#: Labelled URLs per class that the classifier is fitted on at most.
TRAINING_ROWS = 20_000
#: Least share of all words for a word to enter the dictionary, which so has at most 100,000 entries.
WORD_SHARE = 1e-5
LONGEST_WORD = 24
UNKNOWN_LETTER = -14.0


def host_of(url: Column) -> Column:
    """Lower-case host after the first ``://``; empty for NULL or a URL without one."""
    return F.translate(F.regexp_extract(_rest(url), "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(_rest(url), "^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    return F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that covers a URL, and its verdict; NULL where none does."""
    name = verdict = F.lit(None).cast("string")
    for decision, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        name = F.when(fits, F.lit(rule_host + rule_path)).otherwise(name)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return name, verdict


def hyphenated_parts(host: Column) -> Column:
    """The words of the host labels that have hyphens; other labels may be several words run together."""
    labels = F.filter(F.split(host, "\\."), lambda label: label.contains("-"))
    return F.array_remove(F.split(F.array_join(labels, "-"), "[^\\p{L}]+"), "")


def word_scores(words: DataFrame) -> dict[str, float]:
    """Log probability of every frequent enough word of a ``word`` column, counted over all rows."""
    counts = words.where(F.length("word").between(2, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 1
    return {r["word"]: math.log(r["n"] / total) for r in counts.where(F.col("n") >= total * WORD_SHARE).collect()}


class UrlModel:
    """Word scores for segmentation and token weights for the verdict."""

    def __init__(self, words: dict[str, float]):
        self.words = words
        self.weights: dict[str, float] = {}
        self.bias = 0.0
        self.unseen = 0.0

    def segment(self, name: str) -> list[str]:
        """The most probable split of a run of letters into words; letters between words stay together."""
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            options = [(best[end - 1][0] + UNKNOWN_LETTER, end - 1)]
            for start in range(max(0, end - LONGEST_WORD), end):
                score = self.words.get(name[start:end])
                if score is not None:
                    options.append((best[start][0] + score, start))
            best.append(max(options))
        out, end = [], len(name)
        while end:
            start = best[end][1]
            if start == end - 1:
                while start and best[start][1] == start - 1:
                    start -= 1
            out.append(name[start:end])
            end = start
        return out[::-1]

    def tokens(self, host: str, path: str) -> list[str]:
        names = re.findall(r"[^\W\d_]+|\d+", host)
        out = [f"host:{'0' if n.isdigit() else w}" for n in names for w in ([n] if n.isdigit() else self.segment(n))]
        return out + [f"path:{'0' if t.isdigit() else t.lower()}" for t in re.findall(r"[^\W_]+", path)]

    def fit(self, rows: Iterable[tuple[str, str, str]], sizes: dict[str, int] | None = None) -> UrlModel:
        """Multinomial naive Bayes with add-one smoothing on ``(host, path, verdict)`` rows.

        ``sizes`` has the number of URLs of each class where the rows are only a sample of them.
        """
        counts = {"block": Counter(), "allow": Counter()}
        seen: Counter = Counter()
        for host, path, verdict in rows:
            counts[verdict].update(self.tokens(host, path))
            seen[verdict] += 1
        size = len(counts["block"].keys() | counts["allow"].keys()) + 1
        total = {k: sum(c.values()) + size for k, c in counts.items()}
        self.unseen = math.log(total["allow"] / total["block"])
        self.weights = {t: math.log((counts["block"][t] + 1) / (counts["allow"][t] + 1)) + self.unseen
                        for t in counts["block"].keys() | counts["allow"].keys()}
        sizes = seen if sizes is None else sizes
        self.bias = math.log((sizes.get("block", 0) + 1) / (sizes.get("allow", 0) + 1))
        return self

    def score(self, host: str, path: str) -> float:
        """Log odds of ``block``; tokens never seen in training say nothing."""
        return self.bias + sum(self.weights.get(t, 0.0) for t in self.tokens(host, path))


def fit_url_model(urls: DataFrame, words: DataFrame) -> UrlModel:
    """A model from ``host, path, verdict`` rows and a ``word`` column.

    The dictionary counts all words and always has the unwanted ones. The classifier is fitted on at most ``TRAINING_ROWS`` URLs of
    each class, those with the smallest hashes, so reruns agree. How common a class is comes from
    all labelled URLs, so verdicts do not shift when a class outgrows the sample.
    """
    model = UrlModel({w: math.log(WORD_SHARE) for w in UNWANTED} | word_scores(words))
    rows = []
    for verdict in ("allow", "block"):
        own = urls.where(F.col("verdict") == verdict)
        rows += own.orderBy(F.xxhash64("host", "path"), "host", "path").limit(TRAINING_ROWS).select("host", "path", "verdict").collect()
    sizes = {r["verdict"]: r["n"] for r in urls.where("verdict IS NOT NULL").groupBy("verdict").agg(F.count("*").alias("n")).collect()}
    return model.fit(map(tuple, rows), sizes)


def judge_urls(pages: DataFrame, model: UrlModel, rules=RULES, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` of every row; a rule's verdict goes before the model's.

    NULL URLs and URLs without a scheme have an empty host and path and are judged by the model's
    prior alone. Repeated rows are judged alike.
    """
    parts = pages.select(pages[page_id].alias("page_id"), host_of(pages[url]).alias("host"), path_of(pages[url]).alias("path"))
    name, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.select("*", name.alias("rule"), verdict.alias("verdict"))
    schema = ruled.withColumn("score", F.lit(0.0)).schema

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = lru_cache(maxsize=100_000)(model.score)
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            scores = [score(h, p) for h, p in zip(columns["host"].to_pylist(), columns["path"].to_pylist(), strict=True)]
            own = [v or ("block" if s > 0 else "allow") for v, s in zip(columns["verdict"].to_pylist(), scores, strict=True)]
            arrays = [*batch.columns[:-1], pa.array(own, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*batch.schema.names, "score"])

    return ruled.mapInArrow(decide, schema)


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, matching rule and verdict of every page's URL."""
    pages = table(spark, source_dir, "pages").select("page_id", "url", "html")
    hosts = pages.select(host_of(pages["url"]).alias("host"), path_of(pages["url"]).alias("path"))
    names = F.split("host", "[^\\p{L}]+")
    # A name that merely contains an unwanted word may be either, so it teaches nothing.
    labelled = hosts.withColumn("verdict", F.when(F.arrays_overlap(names, F.array(*map(F.lit, UNWANTED))), "block")
                                .when(~F.col("host").rlike("|".join(UNWANTED)), "allow"))
    title = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), "(?is)<title[^>]*>([^<]*)", 1))
    titled = F.filter(words_of(F.regexp_replace(title, "[^\\p{L}]+", " ")), lambda w: ~F.array_contains(F.split(host_of(pages["url"]), "[^\\p{L}]+"), w))
    words = hosts.select(F.explode(hyphenated_parts(F.col("host"))).alias("word")).unionAll(pages.select(F.explode(titled).alias("word")))
    return judge_urls(pages, fit_url_model(labelled, words))
