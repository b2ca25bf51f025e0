"""Word hashes of Arrow text columns, computed on the raw UTF-8 bytes.

A word is a run of bytes other than space and the control characters 9 to 13,
with A-Z in lower case.  Its hash is a polynomial over random values of its
bytes, taken from prefix sums modulo 2**64, so a whole column is hashed with a
few array operations and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` or more powers of the hash base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        steps = [np.full(size, b, np.uint64) for b in (_BASE, _BASE_INVERSE)]
        for step in steps:
            step[0] = 1
        _powers = tuple(np.cumprod(step) for step in steps)
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (one to one)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the ``n + 1`` offsets of its texts; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def bounded_slices(batches: Iterable[pa.RecordBatch], column: int | str, size: int) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``size`` text bytes, or one longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        total = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = total[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(total, before + size, "right")))
            yield batch.slice(first, last - first)
            first = last


class Words(NamedTuple):
    """Words of a column: hash, first byte and end of each, and ``n + 1`` word offsets of texts."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split and hash the words of every text; words never span two texts."""
    parts = []
    at = 0
    while at < len(data):
        end = _cut(data, at, min(len(data), at + SEGMENT))
        parts.append(_segment(data[at:end], at, offsets))
        at = end
    if not parts:
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data - np.uint8(9)) < 5)


def _cut(data: np.ndarray, at: int, end: int) -> int:
    """A position near ``end`` that no word spans."""
    if end == len(data):
        return end
    spaces = np.flatnonzero(_is_space(data[at:end]))
    if len(spaces):
        return at + int(spaces[-1]) + 1
    while end < len(data):
        spaces = np.flatnonzero(_is_space(data[end : end + SEGMENT]))
        if len(spaces):
            return end + int(spaces[0]) + 1
        end += SEGMENT
    return len(data)


def word_bounds(data: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words; ``inner`` are offsets (1 to n - 1) where texts meet."""
    word = ~_is_space(data)
    before = np.empty(len(data), bool)
    before[0], before[1:] = False, word[:-1]
    after = np.empty(len(data), bool)
    after[-1], after[:-1] = False, word[1:]
    before[inner] = False
    after[inner - 1] = False
    return np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of values times powers of the hash base, from an empty prefix on."""
    up, _ = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans; equal for equal bytes wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * _powers[1][starts])


def _segment(data: np.ndarray, at: int, offsets: np.ndarray):
    inner = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, at + len(data))]
    starts, ends = word_bounds(data, inner - at)
    return span_hashes(prefix_sums(_BYTE[data]), starts, ends), starts + at, ends + at
