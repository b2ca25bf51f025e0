"""Packing token sequences: dominance reduction, then best fit.

Texts over the capacity are cut into full pieces and one shorter first piece.
Which pieces share a sequence depends on their lengths only, so the packing is
planned on the counts of each length: at most ``capacity`` numbers, whatever the
size of the input.

The plan first fixes sets that dominate all alternatives (Martello and Toth): a
full piece alone, and two pieces that fill a sequence exactly.  Whatever else an
optimal packing puts beside the first of them fits in the second's place, so no
packing needs fewer sequences.  The same holds for the longest piece and its
largest partner when no two pieces fit beside it.  Best fit, longest pieces
first, places what remains.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.llm.tables import table
from keyline.llm.token_counts import default_tokenizer, encoder

CAPACITY = 1024
SEPARATOR = 2
_GROUP_ROWS = 100_000
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Run(NamedTuple):
    """Pieces ``rank .. rank + count - 1`` of a length go to as many consecutive sequences."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Place all pieces, given how many there are of each length from 1 to ``capacity``."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used = np.zeros(capacity + 1, np.int64)
    runs: list[Run] = []
    sequences = 0

    def place(length: int, n: int, sequence: int, offset: int) -> None:
        runs.append(Run(length, int(used[length]), int(n), int(sequence), int(offset)))
        used[length] += n
        left[length] -= n

    # Exact fits.
    for long in range(capacity, (capacity - 1) // 2, -1):
        short = capacity - long
        n = left[long] if not short else left[long] // 2 if short == long else min(left[long], left[short])
        if n:
            place(long, n, sequences, 0)
            if short:
                place(short, n, sequences, long)
            sequences += int(n)

    # The longest piece where at most one other fits beside it.
    while (some := np.flatnonzero(left)).size:
        longest, smallest = int(some[-1]), int(some[0])
        second = smallest if left[smallest] > 1 else int(some[1]) if some.size > 1 else capacity
        room = capacity - longest
        if smallest + second <= room:
            break
        partners = some[some <= room]
        if not partners.size:
            place(longest, n := left[longest], sequences, 0)
        else:
            partner = int(partners[-1])
            n = left[longest] // 2 if partner == longest else min(left[longest], left[partner])
            if not n:  # a single piece is its own partner
                place(longest, n := 1, sequences, 0)
            else:
                place(longest, n, sequences, 0)
                place(partner, n, sequences, longest)
        sequences += int(n)

    # Best fit decreasing; sequences with equal room are filled together.
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for length in np.flatnonzero(left)[::-1].tolist():
        while n := int(left[length]):
            room = min((r for r, open_ in rooms.items() if r >= length and open_), default=0)
            if room:
                first, size = rooms[room].pop()
            else:
                room, first = capacity, sequences
                size = -(-n // (capacity // length))
                sequences += size
            each = min(room // length, n)
            full = min(size, n // each)
            for i in range(each):
                place(length, full, first, capacity - room + i * length)
            rooms[room - each * length].append((first, full))
            if full < size:
                rooms[room].append((first + full, size - full))
    return runs


def token_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, separator: int = SEPARATOR
) -> DataFrame:
    """Pieces of all texts: ids of the whole text and ``separator``, cut where over ``capacity``.

    Null texts count as empty.  The first piece takes what does not fill a
    sequence.  ``ids_crc32`` is the checksum of the ids as little-endian
    unsigned 32-bit numbers.  Ids of documents may be null or repeat.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at = [], 0
            keys = batch.column(0).to_pylist()
            for ids, counts in encoder(tokenizer_path).encode(batch.column(1)):
                end = 0
                for n in counts.tolist():
                    text = ids[end : end + n].tobytes() + separator.to_bytes(4, "little")
                    end += n
                    first = (n + 1) % capacity or capacity
                    bounds = [0, *range(first, n + 2, capacity)]
                    for piece, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                        rows.append((keys[at], piece, a, b - a, zlib.crc32(text[4 * a : 4 * b])))
                    at += 1
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces of one length are numbered in groups of about 100,000 rows, so a
    length that many share is spread over many tasks.  ``pieces`` is written to
    the checkpoint folder first and not computed again.
    """
    pieces = pieces.checkpoint()
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = sorted(plan(counts, capacity))
    lengths, ranks, _, sequences, offsets = (
        np.array(x, np.int64) for x in (zip(*runs, strict=True) if runs else [[]] * 5)
    )
    width = max(1, sum(counts.values()))
    starts = lengths * width + ranks
    groups = max(1, -(-max(counts.values(), default=1) // _GROUP_ROWS))

    def look_up(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        run = np.searchsorted(starts, length * width + rank, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(sequences[run] + rank - ranks[run]), pa.array(offsets[run])],
            ["sequence_id", "offset"],
        )

    look_up.__annotations__ = {"length": pa.Array, "rank": pa.Array, "return": pa.Array}
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("_group")
    grouped = pieces.select("*", group)
    sizes = {(r.length, r._group): r["count"] for r in grouped.groupBy("length", "_group").count().collect()} if groups > 1 else {}
    before, seen = [], defaultdict(int)
    for (length, g), n in sorted(sizes.items()):
        before.append((length, g, seen[length]))
        seen[length] += n
    in_group = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "start")
    ranked = grouped.withColumn("_rank", F.row_number().over(in_group).cast("long") - 1)
    if before:
        table_of = pieces.sparkSession.createDataFrame(before, "length long, _group long, _before long")
        ranked = ranked.join(table_of, ["length", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    placed = ranked.withColumn("_at", F.arrow_udf(look_up, "sequence_id long, offset long")("length", "_rank"))
    return placed.select(*pieces.columns, "_at.sequence_id", "_at.offset")


def packing_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens; one row for each piece."""
    return pack(token_pieces(table(spark, folder, "documents"), default_tokenizer()))
