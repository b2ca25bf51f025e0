"""CRC-32 of many byte spans at once, from a table of byte positions.

CRC-32 is linear over XOR, apart from a constant for the length.  So the checksum
of a span is the XOR of what each byte contributes at its distance from the
span's end, and of that constant.  The contributions stand in a table for
distances below 64; one ``bitwise_xor.reduceat`` then sums up all spans.  Longer
spans are cut into blocks of 64 bytes from their end, and neighbouring blocks are
folded pairwise: the left one is moved on over the zeros of the right one.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np

REACH = 64


def _position_table() -> np.ndarray:
    """``[distance, byte]``: checksum of the byte and ``distance`` zeros, less that of zeros alone."""
    table = np.empty((REACH, 256), np.uint32)
    table[0] = [zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)]
    for distance in range(1, REACH):
        before = table[distance - 1]
        table[distance] = table[0][before & 0xFF] ^ (before >> 8)
    return table


_TABLE = _position_table()
_CONSTANTS = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)
# What a checksum becomes after 64 more zeros, by its byte; the next tables double the zeros.
_moves = [_TABLE[REACH - 1 : REACH - 5 : -1]]


@lru_cache(1 << 16)
def _constant(length: int) -> int:
    value = 0
    for at in range(0, length, 1 << 20):
        value = zlib.crc32(bytes(min(1 << 20, length - at)), value)
    return value


def _moved(values: np.ndarray, doubling: int) -> np.ndarray:
    """Checksums (without constants) after ``64 * 2**doubling`` zeros."""
    while len(_moves) <= doubling:
        _moves.append(np.stack([_moved(part, len(_moves) - 1) for part in _moves[-1]]))
    parts = _moves[doubling]
    return (
        parts[0][values & 0xFF]
        ^ parts[1][(values >> 8) & 0xFF]
        ^ parts[2][(values >> 16) & 0xFF]
        ^ parts[3][values >> 24]
    )


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of every span ``data[start:end]``; spans may overlap and be empty."""
    lengths = ends - starts
    out = np.zeros(len(starts), np.uint32)
    some = np.flatnonzero(lengths)
    if not len(some):
        return out
    starts, ends, lengths = starts[some], ends[some], lengths[some]
    total = np.cumsum(lengths)
    distance = np.repeat(total, lengths) - 1 - np.arange(total[-1])
    each = _TABLE[distance & (REACH - 1), data[np.repeat(ends, lengths) - 1 - distance]]

    blocks = -(-lengths // REACH)
    last = np.cumsum(blocks)
    span = np.repeat(np.arange(len(blocks)), blocks)
    number = last[span] - 1 - np.arange(last[-1])
    first = np.maximum(total[span] - REACH * (number + 1), (total - lengths)[span])
    sums = np.bitwise_xor.reduceat(each, first)
    doubling = 0
    while len(sums) > len(blocks):
        left = np.flatnonzero(number & 1)
        sums[left] = _moved(sums[left], doubling)
        number = number >> 1
        begins = np.flatnonzero(np.append(True, (number[1:] != number[:-1]) | (span[1:] != span[:-1])))
        sums, number, span = np.bitwise_xor.reduceat(sums, begins), number[begins], span[begins]
        doubling += 1

    constants = _CONSTANTS[np.minimum(lengths, REACH)]
    for i in np.flatnonzero(lengths > REACH):
        constants[i] = _constant(int(lengths[i]))
    out[some] = sums ^ constants
    return out
