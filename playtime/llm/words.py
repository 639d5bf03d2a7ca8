"""Words of whole Arrow text columns as numpy arrays.

A word is a maximal run of characters other than space, tab, newline, vertical
tab, form feed and carriage return. Words and their hashes are found for a block
of texts at once, straight in the column's UTF-8 buffer, so no Python object is
made per word. Blocks are cut by bytes, never inside a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Multiplier of the polynomial word hash, its inverse modulo 2^64, and a random value per byte.
_BASE = 0x9E3779B97F4A7C17
_INVERSE = pow(_BASE, -1, 1 << 64)
BYTE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a block of texts: `data[start:end]` per word; text `i` has words `first[i]:first[i + 1]`."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that a block holds about `limit` bytes of `column` (or one longer text)."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            upto = max(row + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(row, upto - row)
            row = upto


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offsets in them; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(column: pa.Array, lower: bool = False) -> Words:
    """Words of every text of a column; `lower` folds A-Z to a-z first."""
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = ~SPACE[data]
    starts, lasts = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    lasts[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    head, tail = offsets[:-1][filled], offsets[1:][filled] - 1
    starts[head] = inside[head]
    lasts[tail] = inside[tail]
    start = np.flatnonzero(starts)
    return Words(data, start, np.flatnonzero(lasts) + 1, np.searchsorted(start, offsets))


def _power(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept for the next block."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_values(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of 64-bit values; equal spans have equal hashes wherever they lie."""
    if not len(start):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power(_INVERSE, len(values))[start])


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    return hash_values(BYTE[words.data], words.start, words.end)


def hash_runs(values: np.ndarray, n: int) -> np.ndarray:
    """A hash of every `n` consecutive values, one per starting place."""
    places = len(values) - n + 1
    if places < 1:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * _power(_INVERSE, places))


def whole_runs(first: np.ndarray, n: int) -> np.ndarray:
    """Starting places of `n` consecutive words that all lie in one text, in order."""
    places = np.maximum(np.diff(first) - n + 1, 0)
    return np.repeat(first[:-1] - np.concatenate(([0], np.cumsum(places)[:-1])), places) + np.arange(places.sum())
