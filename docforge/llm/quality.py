"""Rule-based text quality: a table of measures and limits, compiled into one projection."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.llm.work import WHITE_SPACE, let, table, words_of

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "with", "as", "be", "by", "this",
    "are", "from", "or", "an",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht",
    "ein", "eine",
    "le", "la", "les", "et", "en", "un", "une", "du", "est", "que", "dans", "qui", "par", "pour", "sur", "au", "pas",
    "de", "el", "los", "las", "y", "se", "del", "con", "una", "su", "no", "al", "lo", "es", "como",
]


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= value <= high``; ``value`` is SQL over the measures."""

    name: str
    value: str
    low: float = float("-inf")
    high: float = float("inf")


#: Base limits: too few words, or too much of the text in repeated five-word windows.
BASE_RULES = [
    Rule("n_words", "n_words", low=10),
    Rule("repeated_words", "100 * n_repeat_words - 20 * n_words", high=0),
]
RULES = [
    Rule("mean_word_length", "try_divide(word_chars, n_words)", low=2, high=14),
    Rule("symbols_per_word", "try_divide(n_symbols, n_words)", high=0.1),
    Rule("stop_word_share", "try_divide(n_stop_words, n_words)", low=0.02),
    Rule("duplicate_line_share", "try_divide(n_dup_lines, n_lines)", high=0.3),
]


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of five words found at least twice in the text.

    Windows are sorted by hash with their position in the low bits, so repeats become
    neighbours; neighbours with equal hash bits are compared word by word.
    """
    n = F.size(words)
    bits = F.length(F.bin(n)).cast("int")
    mask = F.expr("1L")

    def at(i, k):
        return F.get(words, i + k)

    hashes = F.transform(F.sequence(F.lit(0), n - REPEAT_WINDOW), lambda i: F.xxhash64(*(at(i, k) for k in range(REPEAT_WINDOW))))

    def packed(h: Column, b: Column) -> Column:
        return F.sort_array(F.transform(h, lambda x, i: F.call_function("shiftleft", x, b).bitwiseOR(i.cast("long"))))

    def position(x: Column, b: Column) -> Column:
        return x.bitwiseAND(F.call_function("shiftleft", mask, b) - 1).cast("int")

    def same(x: Column, y: Column, b: Column) -> Column:
        near = F.call_function("shiftright", x.bitwiseXOR(y), b) == 0
        return F.when(near, F.slice(words, position(x, b) + 1, REPEAT_WINDOW)
                      == F.slice(words, position(y, b) + 1, REPEAT_WINDOW)).otherwise(False)

    def repeated(s: Column, b: Column) -> Column:
        found = F.filter(s, lambda x, i: F.when(i > 0, same(x, F.get(s, i - 1), b)).otherwise(False)
                         | F.when(i < F.size(s) - 1, same(x, F.get(s, i + 1), b)).otherwise(False))
        return F.sort_array(F.transform(found, lambda x: position(x, b)))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, i: F.least(
            F.lit(REPEAT_WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(REPEAT_WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    def count(h: Column) -> Column:
        return let(bits, lambda b: let(let(packed(h, b), lambda s: repeated(s, b)), covered))

    none = F.lit(0).cast("long")
    return F.when(n > REPEAT_WINDOW, let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), count(h)).otherwise(none))).otherwise(none)


def measures(text: Column) -> Column:
    """One struct with every measure of a text; NULL counts as an empty text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, WHITE_SPACE, "")) > 0)

    def long(c: Column) -> Column:
        return c.cast("long")

    def of_lines(x: Column) -> Column:
        return F.struct(long(F.size(x)).alias("all"), long(F.size(x) - F.size(F.array_distinct(x))).alias("dup"))

    def of_words(w: Column) -> Column:
        return F.struct(
            long(F.size(w)).alias("n"), _repeat_words(w).alias("repeated"),
            long(F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS)))).alias("stop"))

    return let(F.struct(let(words_of(text), of_words).alias("w"), let(lines, of_lines).alias("l")), lambda m: F.struct(
        m["w"]["n"].alias("n_words"),
        long(F.length(F.translate(text, WHITE_SPACE, ""))).alias("word_chars"),
        long(F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
        m["l"]["all"].alias("n_lines"), m["l"]["dup"].alias("n_dup_lines"),
        m["w"]["repeated"].alias("n_repeat_words"), m["w"]["stop"].alias("n_stop_words")))


def _passes(rules: list[Rule]) -> Column:
    """All rules as one condition; a measure that cannot be computed (no words) fails."""
    tests = [F.expr(f"coalesce({r.value} BETWEEN double('{r.low}') AND double('{r.high}'), false)") for r in rules]
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """Measures and verdict per document: ``base_failed`` by the base limits, ``kept`` by all.

    One projection without shuffles or user functions. NULL, empty and blank texts have no words
    and fail; repeated rows are judged alike; other columns are ignored.
    """
    measured = docs.select(docs[doc_id], measures(docs[text]).alias("m")).select(doc_id, "m.*")
    return (measured.withColumn("base_failed", ~_passes(BASE_RULES))
            .withColumn("kept", ~F.col("base_failed") & _passes(rules)))


def keep_good(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """The documents that pass all rules, with their columns unchanged."""
    names = docs.columns
    row = docs.select(F.struct(*(docs[c] for c in names)).alias("row"), measures(docs[text]).alias("m"))
    return row.select("row", "m.*").where(_passes(BASE_RULES) & _passes(rules)).select("row.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge(table(spark, source_dir, "documents").select("doc_id", "text"))
