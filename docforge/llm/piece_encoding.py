"""SentencePiece encoding and decoding with a max-plus scan over chunks of long texts.

The best segmentation of a text is a longest path over character positions. Long texts are cut
into chunks. For every chunk a transfer matrix gives the best score from each way a piece can reach
into it to each way a piece can reach out of it. Multiplying these matrices in max-plus algebra
fixes the state at every boundary; after that each chunk finds its pieces on its own. At a boundary
before a space no piece can straddle, so the only state is 0 and the matrix is not needed.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from docforge.llm.work import kept, table

CHUNK_CHARS = 1 << 14
#: Texts above this length are spread over tasks chunk by chunk.
SPREAD_CHARS = 1 << 16
SPACE = "▁"
NONE = -math.inf


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def unigram_model(path: str) -> bytes:
    """The vocabulary of a model file with unigram scores.

    Scores of a merge-based vocabulary are ranks; they become log frequencies by Zipf's law. The
    leading space that the format puts before a text is added by the encoder itself.
    """
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kinds = sentencepiece_model_pb2.TrainerSpec
    if model.trainer_spec.model_type != kinds.UNIGRAM:
        ranked = [p for p in model.pieces if p.type == p.NORMAL]
        total = math.log(sum(1 / (rank + 10) for rank in range(len(ranked))))
        for rank, piece in enumerate(ranked):
            piece.score = -math.log(rank + 10) - total
        model.trainer_spec.model_type = kinds.UNIGRAM
    model.normalizer_spec.add_dummy_prefix = False
    return model.SerializeToString()


class PieceEncoder:
    """Encodes and decodes texts of any length with one vocabulary."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        own = self.library
        plain = [i for i in range(own.get_piece_size()) if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i))]
        self.pieces = {own.id_to_piece(i): (i, own.get_score(i)) for i in plain}
        self.bytes = [own.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.pieces))
        self.unknown = min(s for _, s in self.pieces.values()) - 10
        self.cuts_before_space = not any(SPACE in p.lstrip(SPACE) for p in self.pieces)

    def cut(self, text: str, size: int = CHUNK_CHARS) -> list[tuple[str, str, bool]]:
        """``(chunk, lookahead, open)`` pieces of a text; ``open`` if a vocabulary piece may straddle the end."""
        out, start = [], 0
        while start < len(text):
            end = min(start + size, len(text))
            is_open = end < len(text)
            if is_open and self.cuts_before_space:
                at = text.rfind(" ", start + 1, end + 1)
                while at > start and text[at - 1] == " ":
                    at -= 1
                if at > start:
                    end, is_open = at, False
            out.append((text[start:end], text[end:end + self.longest - 1] if is_open else "", is_open))
            start = end
        return out

    def steps(self, text: str, at: int) -> Iterator[tuple[int, int, float]]:
        """``(length, id, score)`` of the pieces that start at a position; id -1 is a character spelt in bytes."""
        known = False
        for length in range(1, min(self.longest, len(text) - at) + 1):
            found = self.pieces.get(text[at:at + length])
            if found:
                known |= length == 1
                yield length, *found
        if not known:
            yield 1, -1, self.unknown

    @staticmethod
    def _marked(text: str) -> str:
        # A literal marker character must stay distinct from a space: it is spelt in bytes.
        return text.replace(SPACE, "\x00").replace(" ", SPACE)

    def transfer(self, chunk: str, ahead: str) -> np.ndarray:
        """Best score from entering ``row`` characters in to leaving ``column`` characters beyond the end."""
        text, end, width = self._marked(chunk + ahead), len(chunk), self.longest
        best = np.full((len(text) + width + 1, width), NONE)
        for state in range(min(width, len(best))):
            best[state, state] = 0.0
        for at in range(end):
            for length, _, score in self.steps(text, at):
                np.maximum(best[at + length], best[at] + score, out=best[at + length])
        return best[end:end + width].T

    def path(self, chunk: str, ahead: str, entry: int, leave: int) -> list[int]:
        """Piece ids of the best path between two boundary states."""
        text, end = self._marked(chunk + ahead), len(chunk)
        best: list[tuple[float, int, int]] = [(NONE, 0, 0)] * (len(text) + self.longest + 1)
        best[entry] = (0.0, 0, 0)
        for at in range(entry, end):
            base = best[at][0]
            if base > NONE:
                for length, piece, score in self.steps(text, at):
                    if base + score > best[at + length][0]:
                        best[at + length] = (base + score, length, piece)
        out, at, whole = [], end + leave, chunk + ahead
        while at > entry:
            _, length, piece = best[at]
            at -= length
            out.extend([piece] if piece >= 0 else [self.bytes[b] for b in reversed(whole[at:at + 1].encode())])
        return out[::-1]

    def encode_chunk(self, chunk: str, ahead: str = "", entry: int = 0, leave: int = 0) -> list[int]:
        if entry or leave or ahead or SPACE in chunk:
            return self.path(chunk, ahead, entry, leave)
        return self.library.encode(chunk)

    def states(self, chunks: list[tuple[str, str, bool]]) -> list[int]:
        """State at the start of every chunk, and 0 for the end."""
        return boundary_states([None if not after and not before else self.transfer(chunk, ahead) for (chunk, ahead, after), before
                                in zip(chunks, [False, *(c[2] for c in chunks[:-1])], strict=True)])

    def encode(self, text: str | None, size: int = CHUNK_CHARS) -> list[int]:
        if not text:
            return []
        chunks = self.cut(f" {text}", size)
        states = self.states(chunks)
        return [i for k, (chunk, ahead, _) in enumerate(chunks) for i in self.encode_chunk(chunk, ahead, states[k], states[k + 1])]

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids, without the space put before it."""
        return self.library.decode(ids)[1:]


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def boundary_states(matrices: list[np.ndarray | None]) -> list[int]:
    """The best state at each chunk boundary. ``None`` stands for a chunk closed on both sides."""
    states, start = [0] * (len(matrices) + 1), 0
    while start < len(matrices):
        end = start
        while end < len(matrices) and matrices[end] is not None:
            end += 1
        prefix = [np.where(np.arange(len(matrices[start])) == 0, 0.0, NONE)] if end > start else []
        for k in range(start, end):
            prefix.append((prefix[-1][:, None] + matrices[k]).max(axis=0))
        state = 0
        for k in range(end - 1, start - 1, -1):
            states[k + 1] = state
            state = int(np.argmax(prefix[k - start] + matrices[k][:, state]))
        start = end + 1
    return states


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


IDS = "array<int>"


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of ``text`` in place of it.

    NULL and empty texts have no pieces. Texts longer than ``SPREAD_CHARS`` are encoded chunk by
    chunk in many tasks, with the same result. Repeated rows are encoded alike; an existing ``ids``
    column is replaced.
    """
    others = [c for c in docs.columns if c not in (text, ids)]
    is_long = F.coalesce(F.length(docs[text]), F.lit(0)) > SPREAD_CHARS
    short = docs.where(~is_long).select(*others, docs[text].alias(ids))
    schema = short.select(*others, F.lit(None).cast(IDS).alias(ids)).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _encoder(model)
        for batch in batches:
            for part in (batch.slice(k, 256) for k in range(0, batch.num_rows, 256)):
                found = pa.array([own.encode(x.as_py()) for x in part.column(part.num_columns - 1)], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], found], names=part.schema.names)

    long_texts = docs.where(is_long).select(F.struct(*others).alias("row"), docs[text].alias("text"))
    return short.mapInArrow(encode, schema).unionByName(_encode_long(long_texts, model, ids).select("row.*", ids))


def _encode_long(rows: DataFrame, model: bytes, ids: str) -> DataFrame:
    """``row`` with the ids of ``text``, one task per chunk."""
    def cut(batches):
        own = _encoder(model)
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                chunks = own.cut(f" {text.as_py()}")
                before = [False, *(c[2] for c in chunks[:-1])]
                yield pa.RecordBatch.from_arrays([
                    pa.array([key] * len(chunks), pa.int64()), pa.array(range(len(chunks)), pa.int32()),
                    pa.array([c[0] for c in chunks]), pa.array([c[1] for c in chunks]),
                    pa.array([c[2] or b for c, b in zip(chunks, before, strict=True)])], names=["key", "chunk", "text", "ahead", "open"])

    def transfer(batches):
        own = _encoder(model)
        for batch in batches:
            found = [own.transfer(t.as_py(), a.as_py()).ravel() if o.as_py() else None for t, a, o in
                     zip(batch.column(2), batch.column(3), batch.column(4), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.float64()))], names=["key", "chunk", "matrix"])

    def combine(group: pa.Table) -> pa.Table:
        group = group.sort_by("chunk")
        width = _encoder(model).longest
        states = boundary_states([None if m is None else np.array(m).reshape(width, width) for m in group.column("matrix").to_pylist()])
        return pa.table({"key": group.column("key"), "chunk": group.column("chunk"),
                         "entry": pa.array(states[:-1], pa.int32()), "leave": pa.array(states[1:], pa.int32())})

    def solve(batches):
        own = _encoder(model)
        for batch in batches:
            found = [own.encode_chunk(*x) for x in zip(*(batch.column(k).to_pylist() for k in range(2, 6)), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int32()))], names=["key", "chunk", "ids"])

    # The text itself identifies a row's pieces, so repeated texts are encoded once.
    keyed = rows.withColumn("key", F.xxhash64("text"))
    texts = keyed.select("key", "text").dropDuplicates(["key"])
    chunks = kept(texts.mapInArrow(cut, "key long, chunk int, text string, ahead string, open boolean").repartition("key", "chunk"), "chunks")
    is_open = chunks.where("open").select("key").distinct()
    states = (chunks.join(is_open, "key", "left_semi").select("key", "chunk", "text", "ahead", "open")
              .mapInArrow(transfer, "key long, chunk int, matrix array<double>")
              .groupBy("key").applyInArrow(combine, "key long, chunk int, entry int, leave int"))
    solved = (chunks.join(states, ["key", "chunk"], "left")
              .select("key", "chunk", "text", "ahead", F.coalesce("entry", F.lit(0)).alias("entry"), F.coalesce("leave", F.lit(0)).alias("leave"))
              .mapInArrow(solve, f"key long, chunk int, ids {IDS}"))
    whole = solved.groupBy("key").agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("chunk", "ids"))), lambda x: x["ids"])).alias(ids))
    return keyed.drop("text").join(whole, "key")


def decode_texts(docs: DataFrame, model: bytes, ids: str = "piece_ids", text: str = "text") -> DataFrame:
    """``docs`` with the text of its piece ids in place of them; NULL and empty ids give an empty text."""
    others = [c for c in docs.columns if c not in (text, ids)]
    source = docs.select(*others, docs[ids].alias(text))
    schema = source.select(*others, F.lit(None).cast("string").alias(text)).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _encoder(model)
        for batch in batches:
            for part in (batch.slice(k, 256) for k in range(0, batch.num_rows, 256)):
                found = pa.array([own.decode(x.as_py() or []) for x in part.column(part.num_columns - 1)], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], found], names=part.schema.names)

    return source.mapInArrow(decode, schema)


def _crc(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")))


def encoded_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id, piece_ids, n_pieces, restored``; ``restored`` says that decoding gives back the text."""
    model = unigram_model(model_path or default_model_path())
    encoded = encode_texts(docs.select("doc_id", "text", _crc(docs["text"]).alias("crc")), model)
    both = decode_texts(encoded.withColumn("ids", F.col("piece_ids")), model, "ids")
    return both.select("doc_id", "piece_ids", F.coalesce(F.size("piece_ids"), F.lit(0)).alias("n_pieces"), (_crc(F.col("text")) == F.col("crc")).alias("restored"))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them again."""
    return encoded_documents(table(spark, source_dir, "documents"))
