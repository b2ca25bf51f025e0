"""Near-duplicate texts by a locality-sensitive hashing forest.

Texts are sets of word shingles.  Texts with equal sets are grouped first.  One
text of each group gets min-hashes, arranged as several *trees*.

1. Texts that share the first min-hash of a tree are a *region*.  All texts of a
   region are compared by their min-hashes.  A crowded region is dealt out by the
   min-hashes further down the tree, so texts that are close to each other mostly
   meet in one branch, and any two branches are compared as well.
2. Texts that look alike, directly or through others, are a *cluster*.  The full
   sets of a cluster are brought together and compared; large clusters in parts,
   any two of which meet.  These links are closed to components.

Within a group, a text that has been reached is not compared again, as only
components matter.  So many copies of one text cost little more than one comparison
each, and no text has a limit of partners.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.graph import connected_components
from keyline.llm.tables import table
from keyline.llm.words import mixed, text_bytes, words

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
TREES = 12
DEPTH = 5
_ALIKE = 28  # of 60 min-hashes; texts at 0.75 share 45 on average
_APART = 22  # of their 60 lowest bits may differ; at 0.75, 7.5 do on average
_NEAR = 8  # regions of up to so many texts and one are compared all at once
_CROWD = 1 << 14  # texts of a region that are compared in one go
_SHINGLES = 1 << 22  # and shingles of a cluster, 32 MB
_FEW = 1 << 20  # ids that may be sent to all executors, 8 MB
_GROUP = 1 << 20
_RNG = np.random.default_rng(17)
_PLACE = _RNG.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MINHASH = _RNG.integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the distinct shingles of each text, sorted, and ``n + 1`` offsets, in groups.

    A text of fewer words than a shingle has its whole sequence as the only one.
    """
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _GROUP, "right")) - 1)
        found = words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        counts = np.diff(found.offsets)
        h = found.hashes
        rolling = np.zeros(len(h), np.uint64)
        for i, place in enumerate(_PLACE):
            rolling[: len(h) - i] += h[i:] * place
        rolling = mixed(rolling)
        sets = []
        for at, n in zip(found.offsets[:-1].tolist(), counts.tolist(), strict=True):
            if n >= SHINGLE_WORDS:
                own = np.sort(rolling[at : at + n - SHINGLE_WORDS + 1])
                sets.append(own[np.append(True, own[1:] != own[:-1])])
            elif n:
                own = (h[at : at + n] * _PLACE[:n]).sum(dtype=np.uint64) + np.uint64(n)
                sets.append(mixed(np.array([own])))
            else:
                sets.append(h[:0])
        yield np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])
        first = last


def _minhashes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Min-hashes of sets, a row for each; those of an empty set are 0."""
    some = np.flatnonzero(np.diff(offsets))
    least = np.zeros((len(offsets) - 1, TREES * DEPTH), ">u4")
    if len(some):
        for i, factor in enumerate(_MINHASH):
            least[some, i] = np.minimum.reduceat(values * factor, offsets[:-1][some]) >> np.uint64(32)
    return least


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Also what earlier tasks of this worker process have left.
        pa.default_memory_pool().release_unused()
        at = 0
        for values, offsets in shingles(batch.column(1)):
            n = len(offsets) - 1
            some = np.flatnonzero(np.diff(offsets))
            sums = np.zeros((2, n), np.uint64)
            least = _minhashes(values, offsets)
            if len(some):
                sums[0, some] = np.add.reduceat(values, offsets[:-1][some])
                sums[1, some] = np.add.reduceat(mixed(values ^ np.uint64(0x5BD1E995)), offsets[:-1][some])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(at, n),
                    pa.array(np.diff(offsets).astype(np.int64)),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    _binary(least),
                    _binary(least.astype(np.uint8)),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "minhashes", "marks"],
            )
            at += n


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full set of each text, with the last byte of each min-hash."""
    for batch in batches:
        at = 0
        for values, offsets in shingles(batch.column("text")):
            n = len(offsets) - 1
            sets = [values[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            own = batch.slice(at, n)
            yield pa.RecordBatch.from_arrays(
                [
                    own.column("region"),
                    own.column("doc_id"),
                    _binary(_minhashes(values, offsets).astype(np.uint8)),
                    pa.array(sets, pa.binary()),
                ],
                ["region", "doc_id", "marks", "hashes"],
            )
            at += n


def _dealt(rows: DataFrame, group: list[str], size: Column, most: int, by: Column) -> DataFrame:
    """The rows with a ``region`` that no more than about ``most`` share by the sum of ``size``.

    A larger group is dealt out to parts, and each two parts share a region: any two rows
    of the group still meet.
    """
    crowded = rows.groupBy(*group).agg(F.sum(size).alias("_size")).where(F.col("_size") > most)
    crowded = crowded.select(*group, F.ceil(2 * F.col("_size") / most).cast("int").alias("_parts"))
    dealt = rows.join(F.broadcast(crowded), group, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    dealt = dealt.withColumn("_own", F.pmod(F.xxhash64(by), "_parts").cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    dealt = dealt.where("_parts = 1 or _own <> _other")
    region = F.xxhash64(*group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return dealt.withColumn("region", region).drop("_parts", "_own", "_other")


def _together(rows: DataFrame) -> DataFrame:
    return rows.repartition("region").sortWithinPartitions("region")


def _whole_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows, sorted by ``region``, in tables that hold whole regions."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        region = batch.column("region").to_numpy()
        last = int(np.searchsorted(region, region[-1]))
        if last or (held and held[-1].column("region")[-1].as_py() != region[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _reached(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member of the component of each of ``n`` texts.

    ``linked(i, others)`` tells which of the others text ``i`` has a link with.
    """
    first, open_ = np.arange(n), np.arange(n)
    while len(open_):
        start, open_ = int(open_[0]), open_[1:]
        queue = [start]
        while queue and len(open_):
            hit = linked(queue.pop(), open_)
            if hit.any():
                first[open_[hit]] = start
                queue += open_[hit].tolist()
                open_ = open_[~hit]
    return first


def _alike(marks: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    """Which texts share enough min-hashes; their lowest bits rule out most others."""
    bits = np.zeros((len(marks), 8), np.uint8)
    bits[:, : -(-marks.shape[1] // 8)] = np.packbits(marks & 1, axis=1)
    bits = bits.view(np.uint64)[:, 0]

    def alike(i: int, others: np.ndarray) -> np.ndarray:
        hit = np.bitwise_count(bits[others] ^ bits[i]) <= _APART
        near = np.flatnonzero(hit)
        hit[near] = (marks[others[near]] == marks[i]).sum(1) >= _ALIKE
        return hit

    return alike


def _similar(marks: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    """Which texts have similar full sets, given one after the other in ``values``."""
    alike = _alike(marks)
    distinct, places = np.unique(values, return_inverse=True)
    ends = np.cumsum(sizes)
    present = np.zeros(len(distinct), bool)

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        hit = alike(i, others)
        near = np.flatnonzero(hit)
        own = places[ends[i] - sizes[i] : ends[i]]
        present[own] = True
        # As many texts at a time as make a block.
        for some in np.array_split(near, 1 + int(sizes[others[near]].sum()) // _GROUP):
            if len(some):
                length = sizes[others[some]]
                starts = np.cumsum(length) - length
                at = np.repeat(ends[others[some]] - length - starts, length) + np.arange(length.sum())
                shared = np.add.reduceat(present[places[at]].astype(np.int64), starts)
                hit[some] = 100 * shared >= SIMILARITY_PERCENT * (length + sizes[i] - shared)
        present[own] = False
        return hit

    return similar


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _marks(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["marks"].to_pylist()), np.uint8).reshape(len(rows), -1)


def _spans(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """First row and number of rows of each region."""
    region = rows["region"].to_numpy()
    starts = np.flatnonzero(np.append(True, region[1:] != region[:-1]))[: len(region)]
    return starts, np.diff(np.append(starts, len(region)))


def _alike_in_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that connect all texts of a region that look alike."""
    for rows in _whole_regions(batches):
        starts, sizes = _spans(rows)
        rows = rows.filter(pa.array(np.repeat(sizes > 1, sizes)))
        if not len(rows):
            continue
        starts, sizes = _spans(rows)
        ids, marks = rows["doc_id"].to_numpy(), _marks(rows)
        after = np.repeat(starts + sizes, sizes) - np.arange(len(ids))
        small = np.repeat(sizes <= _NEAR + 1, sizes)
        for step in range(1, _NEAR + 1):
            near = np.flatnonzero(small & (after > step))
            near = near[(marks[near] == marks[near + step]).sum(1) >= _ALIKE]
            yield _pairs(ids[near], ids[near + step])
        for at, n in zip(starts.tolist(), sizes.tolist(), strict=True):
            if n > _NEAR + 1:
                own = ids[at : at + n]
                yield _pairs(own[_reached(n, _alike(marks[at : at + n]))], own)


def _similar_in_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that connect all texts of a region that are linked by their full sets."""
    for rows in _whole_regions(batches):
        ids, marks = rows["doc_id"].to_numpy(), _marks(rows)
        sets = rows["hashes"].to_pylist()
        first = np.arange(len(ids))
        for at, n in zip(*(x.tolist() for x in _spans(rows)), strict=True):
            own = sets[at : at + n]
            values = np.frombuffer(b"".join(own), np.uint64)
            lengths = np.array([len(x) // 8 for x in own])
            first[at : at + n] = at + _reached(n, _similar(marks[at : at + n], values, lengths))
        yield _pairs(ids[first], ids)


def _links(texts: DataFrame, documents: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` that connect what similar full sets connect.

    ``texts`` has ``doc_id``, ``n_shingles``, ``minhashes`` and ``marks``.
    """
    part = lambda t: F.substring("minhashes", 4 * DEPTH * t + 1, 4 * DEPTH)
    trees = texts.select("doc_id", "marks", F.posexplode(F.array(*(part(t) for t in range(TREES)))).alias("tree", "prefix"))
    trees = trees.select("doc_id", "marks", "tree", F.substring("prefix", 1, 4).alias("head"), F.substring("prefix", 5, 4 * DEPTH).alias("branch"))
    regions = _dealt(trees, ["tree", "head"], F.lit(1), _CROWD, F.col("branch")).select("region", "doc_id", "marks")
    clusters = connected_components(_together(regions).mapInArrow(_alike_in_regions, "a long, b long"))
    members = clusters.join(texts.select(F.col("doc_id").alias("id"), "n_shingles"), "id")
    members = _dealt(members, ["component"], F.col("n_shingles"), _SHINGLES, F.col("id")).select("region", "id").checkpoint()
    if members.count() <= _FEW:
        # The texts then stay where they are read.
        members = F.broadcast(members)
    sets = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .join(members, F.col("doc_id") == F.col("id"))
        .select("region", "doc_id", "text")
        .mapInArrow(_sets, "region long, doc_id long, marks binary, hashes binary")
    )
    return _together(sets).mapInArrow(_similar_in_regions, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Near-duplicate component of every document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Columns: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable
    by links), ``kept`` (whether that is the document itself).  Null and
    wordless texts link with nothing, and neither do rows with a null id: they
    are kept and have a null component.  Rows that repeat an id are one document.
    """
    sketches = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(
            _sketches, "doc_id long, n_shingles long, set_a long, set_b long, minhashes binary, marks binary"
        )
        .checkpoint()
    )
    same = ["n_shingles", "set_a", "set_b"]
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    groups = filled.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    firsts = filled.join(groups, same).where("doc_id = first_id").dropDuplicates(["doc_id"]).checkpoint()
    components = connected_components(_links(firsts, documents))
    joined = groups.join(components, groups.first_id == components.id, "left").select(
        *same, F.coalesce("component", "first_id").alias("component_id")
    )
    return (
        sketches.join(joined, same, "left")
        .withColumn(
            "component_id",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")),
        )
        .select(
            "doc_id",
            "n_shingles",
            "component_id",
            F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents: five-word shingles, similarity from 0.75."""
    return near_duplicates(table(spark, folder, "documents"))
