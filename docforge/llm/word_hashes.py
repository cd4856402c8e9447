"""Hashes of the words and word shingles of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SLICE_BYTES = 1 << 20

_BYTE = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 3
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of bytes; ``(sums[b] - sums[a]) * inverse_power[a]`` hashes ``data[a:b]``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers(len(data))[0], out=out[1:])
    return out


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word in a buffer that neither begins nor ends inside one."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], ~SPACES[data], [False])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint64)
    sums = prefix_sums(LOWER[data])
    return starts, ends, mix64((sums[ends] - sums[starts]) * powers(len(data) + 1)[1][starts])


def slices(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """A long buffer in slices of about a megabyte that end at white space."""
    start = 0
    while start < len(data):
        end = min(start + SLICE_BYTES, len(data))
        while end < len(data) and not SPACES[data[end]]:
            gap = np.flatnonzero(SPACES[data[end:end + SLICE_BYTES]])
            end = end + int(gap[0]) if len(gap) else min(end + SLICE_BYTES, len(data))
        yield start, data[start:end]
        start = end


def words_of_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``data, bounds, starts, ends, hashes``: texts joined by line feeds, and all their words.

    Text ``k`` begins at ``bounds[k]``. ASCII letters are lower-cased; a NULL text is empty.
    """
    raw = [b"" if not t.is_valid else t.as_buffer().to_pybytes() for t in texts]
    data = np.frombuffer(b"\n".join(raw), np.uint8)
    found = [(start + a, start + b, h) for start, part in slices(data) for a, b, h in [hash_words(part)]]
    empty = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return data, np.cumsum([0, *(len(r) + 1 for r in raw)]), *(np.concatenate(c) for c in zip(empty, *found, strict=True))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text, ASCII letters lower-cased.

    A text with fewer words than ``width`` has its whole word sequence as one shingle; a text
    without words, or NULL, has none.
    """
    for first in range(0, len(texts), 256):
        _, offsets, starts, _, words = words_of_texts(texts.slice(first, 256))
        bounds = np.searchsorted(starts, offsets)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            runs = mix64(runs * np.uint64(31) + words[k:k + len(runs)] + np.uint64(k))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= width:
                yield np.unique(runs[a:b - width + 1])
            elif b > a:
                whole = np.full(1, b - a, np.uint64)
                for word in words[a:b]:
                    whole = mix64(whole * np.uint64(37) + word)
                yield whole
            else:
                yield np.zeros(0, np.uint64)
