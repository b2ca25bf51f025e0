"""Finding stretches of text that repeat one phrase over and over, by block convolution.

A *run* is a stretch of consecutive words in which words one period apart are
equal, at least four periods long and as long as it can be.

For the periods of a scale, those from ``B`` up to ``2 * B``, the words are cut into
blocks of ``B``.  Every run of such a period holds a whole block that stands again
one period later.  Words become small numbers, and the sum of squared differences
between a block and each place of the window after it comes from one convolution,
computed exactly with a number-theoretic transform.  A sum of zero is an occurrence;
its distance is a candidate period, which is then extended word by word to both
sides.  Scales double, so all periods together take a few transforms for each word
at most.  The sums for the shortest periods are taken directly.

Two proofs keep the work small and lose no run:

* a block can stand again only if each of its words recurs within the window;
* a block inside a run of a much shorter period stands again at many distances, but
  only the distance between the ends of the two runs around the block and its
  repetition can be the period of a longer run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_LENGTH = 6
LEAST_PERIODS = 4
_DIRECT = 16
_GROUP = 1 << 20
_CELLS = 1 << 20
# A prime of the form 3 * 2**30 + 1; 5 generates its units.  Products fit 64 bits.
_PRIME = 3 * (1 << 30) + 1
_P = np.uint64(_PRIME)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a primitive root of unity of order ``size``."""
    root = pow(5, (_PRIME - 1) // size, _PRIME)
    if inverse:
        root = pow(root, -1, _PRIME)
    powers = np.ones(max(1, size // 2), np.uint64)
    n = 1
    while n < len(powers):
        powers[n : 2 * n] = powers[:n] * np.uint64(pow(root, n, _PRIME)) % _P
        n *= 2
    return powers


def correlations(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Cyclic correlation of each row of ``blocks`` with its row of ``windows``.

    ``out[k, t]`` is the sum of ``blocks[k, i] * windows[k, i + t]``, exact while it
    stays below 3 * 2**30.  The row length is a power of two.  The forward transform
    leaves its values in an order that the inverse takes, so nothing is permuted.
    """
    rows, size = windows.shape

    def forward(values: np.ndarray, inverse: bool) -> np.ndarray:
        roots = _roots(size, inverse)
        values = values.astype(np.uint64)
        half = size // 2
        while half:
            pairs = values.reshape(rows, -1, 2, half)
            a, b = pairs[:, :, 0], pairs[:, :, 1]
            total = (a + b) % _P
            pairs[:, :, 1] = (a + (_P - b)) % _P * roots[:: size // 2 // half] % _P
            pairs[:, :, 0] = total
            half //= 2
        return values

    # The inverse root turns the block around, as a correlation needs.
    product = forward(blocks, True) * forward(windows, False) % _P
    # Both spectra stand in bit-reversed order; undo the steps in reverse.
    roots = _roots(size, True)
    half = 1
    while half < size:
        pairs = product.reshape(rows, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * roots[:: size // 2 // half] % _P
        total = (a + b) % _P
        pairs[:, :, 1] = (a + (_P - b)) % _P
        pairs[:, :, 0] = total
        half *= 2
    return product * np.uint64(pow(size, -1, _PRIME)) % _P


class _Runs:
    """Runs found so far in a sequence, by their bounds."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.found: dict[tuple[int, int], int] = {}

    def add(self, start: int, end: int, period: int) -> None:
        """Keep a stretch if it is long enough and has no shorter period."""
        if end - start >= max(LEAST_LENGTH, LEAST_PERIODS * period):
            self.found.setdefault((start, end), period)

    def direct(self, period: int) -> None:
        """All runs of one short period, from its differences at all places."""
        differs = np.flatnonzero(self.words[period:] != self.words[:-period])
        before = np.concatenate([[-1], differs])
        after = np.concatenate([differs, [len(self.words) - period]])
        least = max(LEAST_LENGTH, LEAST_PERIODS * period) - period
        for i in np.flatnonzero(after - before > least):
            self.add(int(before[i]) + 1, int(after[i]) + period, period)

    def extend(self, at: int, size: int, period: int) -> int:
        """Add the longest stretch of ``period`` around a block at ``at``.

        Returns the first place from ``at`` on whose word differs from that one period later.
        """
        words = self.words
        start, step = at, 64
        while start > 0:
            low = max(0, start - step)
            differs = np.flatnonzero(words[low:start] != words[low + period : start + period])
            if len(differs):
                start = low + int(differs[-1]) + 1
                break
            start, step = low, 2 * step
        end, step = at, 64 + size
        last = len(words) - period
        while end < last:
            high = min(last, end + step)
            differs = np.flatnonzero(words[end:high] != words[end + period : high + period])
            if len(differs):
                end += int(differs[0])
                break
            end, step = high, 2 * step
        if end - at >= size:
            self.add(start, end + period, period)
        return end

    def around(self, at: np.ndarray, size: int) -> np.ndarray:
        """End of the run of period ``size / 4`` or less that holds each block at ``at``; -1 if none."""
        known = sorted(b for b, period in self.found.items() if 4 * period <= size <= b[1] - b[0])
        if not known:
            return np.full(len(at), -1)
        starts, ends = np.array(known).T
        near = np.searchsorted(starts, at, "right") - 1
        return np.where((near >= 0) & (ends[near] >= at + size), ends[near], -1)


def _recurrence(words: np.ndarray) -> np.ndarray:
    """Distance to the next equal word; the length of the sequence if there is none."""
    order = np.argsort(words, kind="stable")
    again = words[order[1:]] == words[order[:-1]]
    out = np.full(len(words), len(words))
    out[order[:-1][again]] = (order[1:] - order[:-1])[again]
    return out


def find_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of all runs of a sequence of word numbers, in order.

    ``longest`` is the length that no run exceeds, if known.
    """
    runs = _Runs(words)
    longest = len(words) if longest is None else longest
    for period in range(1, min(_DIRECT - 1, longest // LEAST_PERIODS) + 1):
        runs.direct(period)
    size = _DIRECT
    recurrence = _recurrence(words) if LEAST_PERIODS * size <= longest else words
    while LEAST_PERIODS * size <= longest:
        blocks = len(words) // size
        far = recurrence[: blocks * size].reshape(blocks, size).max(1)
        at = np.flatnonzero(far < 2 * size) * size
        # Inside one run of a short period nothing else can begin.
        at = at[runs.around(at, size) < at + 3 * size]
        rows = max(1, _CELLS // (2 * size))
        for first in range(0, len(at), rows):
            _match(runs, at[first : first + rows], size)
        size *= 2
    return sorted((a, b, period) for (a, b), period in runs.found.items())


def _match(runs: _Runs, at: np.ndarray, size: int) -> None:
    """Extend the places where blocks of ``size`` words stand again ``size`` to ``2 * size - 1`` later."""
    # Codes are so small that no sum of squares reaches the prime.
    limit = int((_PRIME / (2 * size)) ** 0.5)
    codes = ((runs.words.astype(np.uint64) * _MIX) >> np.uint64(33)) % np.uint64(limit)
    blocks = np.zeros((len(at), 2 * size), np.uint64)
    blocks[:, :size] = codes[at[:, None] + np.arange(size)]
    places = at[:, None] + size + np.arange(2 * size)
    # Beyond the end stands a number that no word has.
    windows = np.where(places < len(codes), codes[np.minimum(places, len(codes) - 1)], np.uint64(limit))
    squares = np.zeros((len(at), 2 * size + 1), np.int64)
    np.cumsum(windows.astype(np.int64) ** 2, axis=1, out=squares[:, 1:])
    own = (blocks.astype(np.int64) ** 2).sum(1, keepdims=True)
    both = correlations(blocks, windows)[:, :size].astype(np.int64)
    differences = own + squares[:, size : 2 * size] - squares[:, :size] - 2 * both
    row, shift = np.nonzero(differences == 0)
    start, period = at[row], shift + size
    mine, other = runs.around(start, size), runs.around(start + period, size)
    keep = (mine < 0) | (other < 0) | (other - mine == period)
    covered: dict[int, int] = {}
    for a, p in zip(start[keep].tolist(), period[keep].tolist(), strict=True):
        if covered.get(p, 0) <= a:
            covered[p] = runs.extend(a, size, p)


def _groups(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of a text column of about 1 MB, or one longer text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + _GROUP, "right")))
        yield texts.slice(first, last - first)
        first = last


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a text column, and the ``n + 1`` offsets of its texts among them.

    Words are separated by spaces and the control characters 9 to 13; null texts have none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words, offsets = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    real = pc.not_equal(pc.binary_length(words), 0)
    counts = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return words.filter(real), counts[offsets]


def _phrases(texts: pa.Array) -> tuple[list[list[dict]], pa.Array]:
    """Runs of every text, and the texts without the repetitions."""
    words, offsets = split_words(texts)
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    # A number of its own between neighbouring texts, so that no run spans two.
    n = len(texts)
    text = np.repeat(np.arange(n), np.diff(offsets))
    joined = np.empty(len(numbers) + n, np.int64)
    joined[np.arange(len(numbers)) + text] = numbers
    joined[offsets[1:] + np.arange(n)] = -1 - np.arange(n)
    runs: list[list[dict]] = [[] for _ in range(n)]
    change = np.zeros(len(numbers) + 1, np.int64)
    heads = offsets[:-1] + np.arange(n)
    for start, end, period in find_runs(joined, int(np.diff(offsets).max(initial=0))):
        i = int(np.searchsorted(heads, start, "right")) - 1
        runs[i].append({"start": start - int(heads[i]), "length": end - start, "period": period})
        change[start + period - i] += 1
        change[end - i] -= 1
    keep = np.cumsum(change)[:-1] == 0
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
    lists = pa.LargeListArray.from_arrays(pa.array(kept, pa.int64()), words.filter(pa.array(keep)))
    return runs, pc.binary_join(lists, pa.scalar(" ", pa.large_string()))


def without_repetition(text: Column | str) -> Column:
    """Struct ``(runs, collapsed)`` of a text column.

    ``runs`` lists the runs by start, then period: number of the first word,
    length in words and period.  ``collapsed`` holds the words that no run
    repeats, so each repeated phrase is left once, joined by one space.  Null and
    wordless texts have no runs and an empty ``collapsed``.
    """
    kind = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [_phrases(group) for group in _groups(texts)]
            runs = pa.array([r for group, _ in found for r in group], run)
            left = pa.chunked_array([c for _, c in found], pa.large_string()).cast(pa.string()).combine_chunks()
            yield pa.StructArray.from_arrays([runs, left], ["runs", "collapsed"])

    collapse.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(collapse, kind)(text)
