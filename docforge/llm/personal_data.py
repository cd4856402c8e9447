"""Personal data in texts, found by its form and by the words that usually stand before it.

1. Strict forms find e-mail addresses, IP addresses, card and phone numbers. They always count and are the seeds.
2. The one to three words before each find are its lexical patterns. Looser forms, such as a phone number
   without country code, are candidates and have patterns too.
3. Patterns and identifiers form a graph. A pattern is trusted when most of its occurrences anywhere in the texts
   stand before trusted identifiers, several different ones. A trusted pattern makes its candidates
   trusted, wherever they occur, and these may in turn raise other patterns in the next pass.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docforge.llm.word_hashes import mix64, words_of_texts
from docforge.llm.work import Scratch, kept, table

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

#: Words before an identifier that make up its longest pattern.
CONTEXT_WORDS = 3
#: Least share of a pattern's occurrences that stand before trusted identifiers, and least number of different ones.
MIN_SHARE, MIN_INSTANCES = 0.5, 3
#: Passes over the graph of patterns and identifiers.
PASSES = 3
#: Bits of the filter that tells which patterns to count; it takes an eighth of this in bytes, whatever the corpus.
FILTER_BITS = 1 << 22

_LOCAL, _DOMAIN = "[A-Za-z0-9._%+-]++", r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_EMAIL_HERE = re.compile(f"{_LOCAL}@{_DOMAIN}")
_EMAIL_NEXT = re.compile(f"(?<![A-Za-z0-9._%+-]){_LOCAL}@{_DOMAIN}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile("[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Looser forms: addresses written around the @ sign, IPv6, and any group of numbers.
_LOOSE_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64} ?(?:@|[(\[]at[)\]]) ?[\w-]+(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]+)*")
_LOOSE_IP = re.compile("(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}")
_LOOSE_NUMBER = re.compile(r"(?<![\w.])(?:\((?=[0-9]{1,6}\)))?[0-9]++(?:[ ()./-]{1,3}[0-9]++)*+")

#: Characters that separate the words of a pattern, besides white space.
_SEPARATORS = b":=()[]<>\"',;|"
_TO_SPACE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_WINDOW = 300

Span = tuple[int, int, int]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[re.Match]:
    # A run without @ is looked at once; right behind a find, an address may begin inside a run.
    found = _EMAIL_NEXT.search(text)
    while found:
        yield found
        found = _EMAIL_HERE.match(text, found.end()) or _EMAIL_NEXT.search(text, found.end())


def strict_spans(text: str) -> list[Span]:
    """``kind, start, end`` of all finds by form, in order of kind and place."""
    out = [(EMAIL, *m.span()) for m in _emails(text)] if "@" in text else []
    out += [(IP, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            out.append((CARD, *m.span()))
    if "+" in text:
        out += [(PHONE, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return out


def loose_spans(text: str, strict: list[Span]) -> list[Span]:
    """Candidates of each kind that touch no strict find."""
    out = []
    if "@" in text or "at)" in text or "at]" in text:
        out += [(EMAIL, *m.span()) for m in _LOOSE_EMAIL.finditer(text)]
    if ":" in text:
        out += [(IP, *m.span()) for m in _LOOSE_IP.finditer(text)]
    for m in _LOOSE_NUMBER.finditer(text):
        if m.end() - m.start() >= 7:
            n = len(_digits(m[0]))
            out += [(kind, *m.span()) for kind, low, high in ((PHONE, 7, 15), (CARD, 12, 19)) if low <= n <= high]
    if not out or not strict:
        return out
    starts, ends = (np.sort(np.array([s[k] for s in strict])) for k in (1, 2))
    return [s for s in out if np.searchsorted(starts, s[2]) == np.searchsorted(ends, s[1], side="right")]


def _hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the number of words before each text."""
    _, bounds, starts, _, words = words_of_texts(pa.array([t.translate(_TO_SPACE) for t in texts], pa.large_binary()))
    return words, np.searchsorted(starts, bounds)


def _patterns(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word sequences that end at ``last`` and do not begin before ``first``, and which of them exist."""
    hashes, exists = [], []
    run = np.zeros(len(last), np.uint64)
    for size in range(CONTEXT_WORDS):
        at = last - size
        run = mix64(run * np.uint64(31) + (words[np.maximum(at, 0)] if len(words) else run) + np.uint64(size))
        hashes.append(run)
        exists.append(at >= first)
    return np.array(hashes), np.array(exists)


def _instance(kind: int, text: str) -> int:
    """One number per identifier, however its digits are grouped and its letters are cased."""
    plain = text.lower() if kind in (EMAIL, IP) else _digits(text)
    return int.from_bytes(hashlib.blake2b(plain.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


MENTION = pa.struct({"kind": pa.int32(), "start": pa.int32(), "end": pa.int32(), "seed": pa.bool_(), "instance": pa.int64(),
                     "patterns": pa.list_(pa.int64())})
SPAN = pa.struct({"kind": pa.int32(), "start": pa.int32(), "end": pa.int32()})
FOUND = ("strict array<struct<kind: int, start: int, end: int>>, mentions array<struct<kind: int, start: int, end: int, "
         "seed: boolean, instance: long, patterns: array<long>>>")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strict finds of every text, and these and all candidates with the patterns before them."""
    for batch in batches:
        base, mentions, windows = [], [], []
        for value in batch.column(2):
            text = value.as_py() or ""
            strict = strict_spans(text)
            own = []
            for seed, spans in ((True, strict), (False, loose_spans(text, strict))):
                for kind, start, end in spans:
                    before = text[max(0, start - _WINDOW):start]
                    if before and (before[-1].isspace() or before[-1].encode("utf-8", "replace") in _SEPARATORS):
                        # A word cut off by the window must not count.
                        windows.append((before if start <= _WINDOW else before.partition(" ")[2]).encode("utf-8", "replace"))
                        own.append({"kind": kind, "start": start, "end": end, "seed": seed, "instance": _instance(kind, text[start:end])})
            base.append(strict)
            mentions.append(own)
        words, bounds = _hashed_words(windows)
        hashes, exists = _patterns(words, bounds[:-1], bounds[1:] - 1)
        flat = [m for own in mentions for m in own]
        for k, m in enumerate(flat):
            m["patterns"] = hashes[exists[:, k], k].view(np.int64).tolist()
        yield pa.RecordBatch.from_arrays([
            *batch.columns[:2], pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for spans in base], pa.list_(SPAN)),
            pa.array(mentions, pa.list_(MENTION))], names=["row", "id", "strict", "mentions"])


def _occurrences(rows: DataFrame, patterns: DataFrame) -> DataFrame:
    """``pattern, occurrences`` for every pattern: how often its words stand anywhere in the texts."""
    place = F.pmod("pattern", F.lit(FILTER_BITS)).cast("int")
    wanted = np.zeros(FILTER_BITS, bool)
    wanted[patterns.select(place.alias("at")).distinct().toArrow().column(0).to_numpy()] = True
    packed = np.packbits(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely = np.unpackbits(packed).view(bool)
        for batch in batches:
            for part in (batch.column(1).slice(k, 256) for k in range(0, batch.num_rows, 256)):
                words, bounds = _hashed_words([v.as_buffer().to_pybytes() if v.is_valid else b"" for v in part])
                hashes, exists = _patterns(words, np.repeat(bounds[:-1], np.diff(bounds)), np.arange(len(words)))
                hashes = hashes[exists]
                found, n = np.unique(hashes[likely[hashes.view(np.int64) % FILTER_BITS]].view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["pattern", "n"])

    counted = rows.mapInArrow(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("occurrences"))
    return counted.join(patterns.select("pattern").distinct(), "pattern", "left_semi")


def discovered(rows: DataFrame, mentions: DataFrame, scratch: Scratch, min_share: float = MIN_SHARE,
               min_instances: int = MIN_INSTANCES, passes: int = PASSES) -> DataFrame:
    """``kind, instance`` of the candidates that trusted patterns reach."""
    edges = scratch.keep(mentions.select("kind", "instance", "seed", F.explode("patterns").alias("pattern"))
                         .groupBy("kind", "pattern", "instance").agg(F.count("*").alias("n"), F.max("seed").alias("seed")), "edges")
    common = edges.groupBy("kind", "pattern").agg(F.count("*").alias("instances")).where(F.col("instances") >= min_instances)
    graph = scratch.keep(edges.join(_occurrences(rows, common), "pattern"), "graph")
    new = scratch.keep(graph.where("false").select("kind", "instance"), "trusted")
    for _ in range(passes):
        known = graph.where("seed").unionAll(graph.where("NOT seed").join(new, ["kind", "instance"], "left_semi").select(graph.columns))
        trusted = (known.groupBy("kind", "pattern").agg(F.sum("n").alias("n"), F.count("*").alias("instances"), F.max("occurrences").alias("all"))
                   .where((F.col("instances") >= min_instances) & (F.col("n") >= min_share * F.col("all"))))
        found = scratch.keep(graph.where("NOT seed").join(trusted, ["kind", "pattern"], "left_semi").select("kind", "instance").distinct(), "trusted")
        if found.count() == new.count():
            break
        new = found
    return new


def find_personal_data(docs: DataFrame, scratch: Scratch, doc_id: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """``doc_id, strict, spans`` of every row: finds by form, and these with the ones discovered by their context.

    Both are arrays of ``kind, start, end`` in this order, counted in characters; ``kind`` is a place in ``KINDS``. A number
    may be discovered as card and as phone. NULL and empty texts have no spans; repeated rows and ids stay apart.
    ``limits`` go to ``discovered``.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs[doc_id].alias("id"), docs[text].alias("text"))
    schema = StructType([*rows.schema.fields[:2], *StructType.fromDDL(FOUND).fields])
    found = scratch.keep(rows.mapInArrow(_scan, schema), "found")
    mentions = found.select("row", F.inline("mentions"))
    new = discovered(rows.select("row", "text"), mentions, scratch, **limits)
    more = (mentions.where("NOT seed").join(new, ["kind", "instance"], "left_semi").groupBy("row")
            .agg(F.collect_set(F.struct("kind", "start", "end")).alias("more")))
    both = F.when(F.col("more").isNull(), F.col("strict")).otherwise(F.array_sort(F.concat("strict", "more")))
    return found.join(more, "row", "left").select(F.col("id").alias(doc_id), "strict", both.alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _number_of(kind: int) -> Column:
    return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: finds per kind, and the places of all spans."""
    with Scratch(spark) as scratch:
        found = find_personal_data(table(spark, source_dir, "documents"), scratch)
        return kept(found.select("doc_id", *map(_number_of, range(len(KINDS))), F.sha2(span_text(F.col("strict")), 256).alias("base_sha256"),
                                 span_text(F.col("spans")).alias("spans")), "personal_data")
