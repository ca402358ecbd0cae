"""Hashes of words and word windows for whole blocks of texts at once, on Arrow's own buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20_240_601).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}
WHITESPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _power_table(base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, kept for the next block."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, 1 << 20), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_blocks(texts: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into blocks of about ``most`` bytes: (first row, bytes, row offsets).

    A text is never split; null counts as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


class PrefixHash:
    """Hashes of any slices of a block in constant time each, from one running sum."""

    def __init__(self, data: np.ndarray) -> None:
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _power_table(_BASE, len(data)), out=self._sums[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = _power_table(_INVERSE, len(self._sums))
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITESPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, the row it stands in, and each row's first word."""
    data = lower_ascii(data)
    inside = ~separators[data]
    row_start = np.zeros(len(data) + 1, bool)
    row_start[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | row_start))
    ends = np.flatnonzero(before & (~after | row_start))
    first = np.searchsorted(starts, offsets)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return PrefixHash(data).slices(starts, ends), rows, first


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows of ``width`` words per row, as sorted hashes, and each row's first one.

    A row with fewer words, but not none, has its whole sequence as one window.
    """
    n = np.diff(first)
    windows = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    rows = np.repeat(np.arange(len(n)), windows)
    starts = np.arange(len(rows)) - np.repeat(np.cumsum(windows) - windows, windows) + first[:-1][rows]
    lengths = np.minimum(n, width)[rows]
    value = lengths.astype(np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for i in range(width):
        value = np.where(i < lengths, mix(value * np.uint64(_BASE) + padded[starts + i]), value)
    order = np.lexsort((value, rows))
    value, rows = value[order], rows[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (rows[1:] != rows[:-1])
    value, rows = value[fresh], rows[fresh]
    return value, np.searchsorted(rows, np.arange(len(n) + 1))
