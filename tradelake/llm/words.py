"""Vectorised word hashing over Arrow text columns.

A *word* is a maximal run of bytes outside ASCII white space
(``[^\\x20\\x09-\\x0D]+``). Words are hashed straight from the column's UTF-8
buffer with a polynomial hash modulo 2**64, so no Python string is made per
word. A-Z hash as a-z unless told otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; the work arrays take about 30 bytes for each.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)

#: Kind of every byte; 0 separates words, and a word holds bytes of one kind.
SOLID = np.ones(256, dtype=np.uint8)
SOLID[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
#: Letters and digits make words; punctuation separates them.
ALPHANUMERIC = np.array([c >= 0x80 or chr(c).isalnum() for c in range(256)], dtype=np.uint8)
#: Letters and digits make words, and so does a run of punctuation.
PUNCTUATED = np.where(SOLID == 0, 0, 2 - ALPHANUMERIC).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over the word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


EXACT = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
FOLDED = EXACT.copy()
FOLDED[ord("A"):ord("Z") + 1] = EXACT[ord("a"):ord("z") + 1]


class _Powers:
    """Powers of the base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE)])
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(n, inverse)])
        return self.up, self.down


_POWERS = _Powers()


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes, text boundaries) of a string column; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray = SOLID) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a text boundary also ends a word."""
    kind = kinds[data]
    change = np.ones(len(data) + 1, dtype=bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[bounds] = True
    edges = np.flatnonzero(change)
    solid = np.flatnonzero(kind[edges[:-1]]) if len(data) else np.zeros(0, dtype=np.int64)
    return edges[solid], edges[solid + 1]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = FOLDED) -> np.ndarray:
    """A 64-bit hash of each span; spans are in order and do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + CHUNK_BYTES, side="right")))
        piece = data[low:ends[j - 1]]
        up, down = _POWERS.upto(max(len(piece), CHUNK_BYTES) + 1)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(values[piece] * up[:len(piece)], out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out)


def hashed_words(texts: pa.Array, kinds: np.ndarray = SOLID) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, first word of each text and the end) of a column."""
    data, bounds = text_buffer(texts)
    starts, ends = word_spans(data, bounds, kinds)
    return hash_spans(data, starts, ends), np.searchsorted(starts, bounds)


def by_bytes(batch: pa.RecordBatch, column: str, most: int = 3 * CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``most`` bytes of text each."""
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, side="right")) - 1)
        yield batch.slice(i, j - i)
        i = j


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    out = np.full(n, np.uint64(size), dtype=np.uint64)
    for k in range(size):
        out = out * _BASE + hashes[k:k + n]
    return mix(out)
