"""Fill-in-the-middle training text by rotating blocks in place.

A text is cut at two token boundaries into prefix, middle and suffix, and each part gets a mark in
front. One rotation of the buffer then brings the parts into the order the model is trained on; the
inverse rotation restores the text exactly. A rotation is three reversals, so even a very long text
needs one buffer and no second copy.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.llm.word_hashes import SPACES
from docforge.llm.work import table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
SEED = 42
#: Percentage of texts to rearrange, and of those the percentage that starts with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
#: Bytes exchanged at a time.
BLOCK = 1 << 16

ADDED = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()}


def _reverse(view: np.ndarray, low: int, high: int) -> None:
    while high - low > 1:
        n = min(BLOCK, (high - low) // 2)
        head = view[low:low + n][::-1].copy()
        view[low:low + n] = view[high - n:high][::-1]
        view[high - n:high] = head
        low, high = low + n, high - n


def rotate(buffer: bytearray, low: int, middle: int, high: int) -> None:
    """Exchange the neighbouring blocks ``low:middle`` and ``middle:high`` in place."""
    view = np.frombuffer(buffer, np.uint8)
    _reverse(view, low, middle)
    _reverse(view, middle, high)
    _reverse(view, low, high)


def token_ends(text: bytes) -> np.ndarray:
    """End of every token: a word with the white space before it, or white space that ends the text."""
    space = SPACES[np.frombuffer(text, np.uint8)]
    return np.append(np.flatnonzero(~space[:-1] & space[1:]) + 1, [len(text)] if text else []).astype(np.int64)


def arrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """``text`` cut at two places, marked, and brought into the order of ``form`` (``psm`` or ``spm``)."""
    buffer = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    suffix = second + len(PREFIX) + len(MIDDLE)
    rotate(buffer, 0 if form == "spm" else first + len(PREFIX), suffix, len(buffer))
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that ``arrange`` was given, from its output alone."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    if form == "spm":
        rotate(buffer, 0, buffer.find(PREFIX), len(buffer))
    else:
        rotate(buffer, buffer.find(SUFFIX), buffer.find(MIDDLE), len(buffer))
    for mark in MARKS:
        at = buffer.find(mark)
        del buffer[at:at + len(mark)]
    return bytes(buffer)


def _characters(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def _raw(values: pa.Array) -> list[bytes]:
    return [v.as_buffer().to_pybytes() if v.is_valid else b"" for v in values]


def _infill(seed: int, rearranged: int, suffix_first: int):
    def make(ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows = []
        for own, text in zip(ids.to_pylist(), _raw(texts), strict=True):
            digest = hashlib.sha256(f"{seed}:{'' if own is None else own}".encode()).hexdigest()
            one, two, chance, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
            ends = token_ends(text)
            n = len(ends)
            if not text or chance % 100 >= rearranged or any(mark in text for mark in MARKS):
                rows.append((n, "plain", None, None, text))
                continue
            form = "spm" if order % 100 < suffix_first else "psm"
            first, second = (int(ends[k - 1]) if k else 0 for k in sorted((one % (n + 1), two % (n + 1))))
            rows.append((n, form, _characters(text[:first]), _characters(text[first:second]), arrange(text, first, second, form)))
        columns = zip(*rows, strict=True) if rows else [()] * len(ADDED)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, ADDED.values(), strict=True)], names=list(ADDED))

    return F.arrow_udf(make, "struct<n: long, form: string, prefix_chars: long, middle_chars: long, output: string>")


def with_infill(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = SEED,
                rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``docs`` plus ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``seed`` and the id decide the cuts and the form, so reruns agree and repeated rows come out alike;
    rows without an id share one draw. A text that is NULL, empty or holds a mark stays ``plain``, as does
    the share not drawn; its lengths are NULL. Existing columns of the added names are replaced.
    """
    made = _infill(seed, rearranged, suffix_first)(docs[doc_id].cast("string"), docs[text])
    others = [c for c in docs.columns if c not in ADDED]
    row = docs.select(F.struct(*(docs[c] for c in others)).alias("row"), made.alias("made"))
    return row.select("row.*", "made.*")


def restored_text(output: Column, form: Column) -> Column:
    """The original text of ``output``; a NULL text comes back empty."""
    def back(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([restore(o, f) for o, f in zip(_raw(outputs), forms.to_pylist(), strict=True)], pa.string())

    return F.arrow_udf(back, "string")(output, form)


def document_infills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form and cuts of every document's training text, with checksums of that text and of the restored one."""
    made = with_infill(table(spark, source_dir, "documents").select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
