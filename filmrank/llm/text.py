"""Vectorised text helpers for functions that run over Arrow batches.

Texts of a batch lie end to end in one byte buffer.  The helpers work on
that buffer as a whole, so there is no Python work per word or character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; bounds the temporary arrays for texts of any length.
PIECE = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes outside ASCII letters and digits; every non-ASCII character is part of a word.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD) | np.uint64(1)


def powers(n: int, base: np.uint64 = _ODD) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_UP = powers(PIECE * 2)
_DOWN = powers(PIECE * 2, _INVERSE)


class SpanHashes:
    """Hashes of any span of a sequence of bytes or 64-bit codes, from one array of prefix sums."""

    def __init__(self, codes: np.ndarray):
        if codes.dtype == np.uint8:
            codes = _BYTE_CODES[codes]
        n = len(codes)
        up, self._down = (_UP, _DOWN) if n < len(_UP) else (powers(n + 1), powers(n + 1, _INVERSE))
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes * up[:n], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def grams(self, k: int) -> np.ndarray:
        """Hash of the ``k`` codes from each position on."""
        n = len(self._sums) - k
        return mix((self._sums[k:] - self._sums[:n]) * self._down[:n]) if n > 0 else np.zeros(0, np.uint64)


def texts(column) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string or binary column laid end to end, and each text's offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, limit: int = PIECE):
    """Ranges of whole texts that hold about ``limit`` bytes, at least one text each."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, j
        i = j


def words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's offsets among the words.

    A word is a longest run of bytes that ``breaks`` doesn't name, within one text.
    """
    inside = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    start, end = edges[:-1], edges[1:]
    real = inside[start] if len(data) else np.zeros(0, bool)
    start, end = start[real], end[real]
    return start, end, np.searchsorted(start, offsets)


def word_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of every word."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + PIECE, "right")))
        base = start[i]
        out[i:j] = SpanHashes(data[base:end[j - 1]])(start[i:j] - base, end[i:j] - base)
        i = j
    return out


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbouring values."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[:len(values) - (width - have)], values[width - have:]) if have < width else values


def union_mask(n: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``n`` positions lie in any of the spans; spans are cut to the range."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, np.clip(start, 0, n), 1)
    np.add.at(steps, np.clip(end, 0, n), -1)
    return np.cumsum(steps[:-1]) > 0


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each longest run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]
