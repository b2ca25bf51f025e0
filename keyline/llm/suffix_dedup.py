"""Removing passages that another document has too, by a hash-compared suffix sort.

A byte goes when a string of 50 bytes that covers it also starts in a document
with a smaller id.  Prefix sums of a polynomial hash give the hash of any
substring, so two suffixes are compared by a binary search for their common
extension and one byte after it.

Suffixes are sorted only where texts may match.  Every string of 50 bytes has
an *anchor*, its 20-byte substring of least hash, and strings next to each other
mostly share it; together they are the anchor's *span*.

1. Anchors meet by hash.  A span that a smaller document has as a whole is
   removed.  Anchors that only one document has are done with.
2. What is left are anchors with different spans, where copies begin, end or
   were edited.  One text of each different span is fetched, the suffixes of the
   spans are merge-sorted, and equal neighbours are verified byte by byte.  An
   anchor with very many spans is *crowded*: its suffixes are sorted where the
   texts are read, and those not settled there are dealt out by their bytes.
3. The removed stretches of each document are put together and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.tables import table
from keyline.llm.words import bounded_slices, mixed, powers, prefix_sums, span_hashes, text_bytes

LENGTH = 50
_ANCHOR = 20
_GRAMS = LENGTH - _ANCHOR + 1
_SEGMENT = 1 << 18
_BUCKET_BYTES = 16 << 20
_SLICE = 4 << 20
_CROWD = 1 << 16  # different spans of an anchor that are sorted in one go
_SORTED = 1 << 14
_VALUE = np.random.default_rng(31).integers(1, 1 << 63, 256, dtype=np.uint64)
_ANCHORS = "bucket int, docs binary, keys binary, spans binary, starts binary, sizes binary, whole boolean"
_FOUND = "part int, whole boolean, docs binary, keys binary, starts binary, sizes binary"
_OF_DOCUMENT = "doc_id long, keys binary, starts binary, sizes binary"
_KINDS = {"docs": np.int64, "keys": np.uint64, "spans": np.uint32, "starts": np.uint32, "sizes": np.uint8}


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(start, size, key, span)`` of all anchors' spans in joined texts.

    The upper 40 bits of ``key`` are the anchor's hash, all others the span's.
    """
    found = []
    for at in range(0, max(0, len(data) - LENGTH + 1), _SEGMENT):
        part = data[at : at + _SEGMENT + LENGTH - 1]
        windows = len(part) - LENGTH + 1
        sums = prefix_sums(_VALUE[part])
        down = powers(len(part) + 1)[1]
        grams = len(part) - _ANCHOR + 1
        hashes = (sums[_ANCHOR:] - sums[:grams]) * down[:grams]
        hashes = mixed(hashes)
        least = (hashes & ~np.uint64(0xFFFFFF)) | np.arange(grams, dtype=np.uint64)
        width = 1
        while 2 * width <= _GRAMS:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:windows], least[_GRAMS - width : _GRAMS - width + windows])
        place = (least & np.uint64(0xFFFFFF)).astype(np.int32)
        for end in offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, at + len(part))] - at:
            place[max(0, end - LENGTH + 1) : end] = -1
        change = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        ends = np.append(change[1:], windows)
        real = place[change] >= 0
        starts, ends = change[real], ends[real] + LENGTH - 1
        span = span_hashes(sums, starts, ends)
        key = (hashes[place[starts]] & ~np.uint64(0xFFFFFF)) | (span >> np.uint64(40))
        found.append((starts + at, (ends - starts).astype(np.uint8), key, span.astype(np.uint32)))
    if not found:
        return tuple(np.empty(0, k) for k in (np.int64, np.uint8, np.uint64, np.uint32))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it; the first row does."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return new


def _firsts(docs: np.ndarray, keys: np.ndarray, spans: np.ndarray):
    """Order by anchor, span and document; whether each row has its span's smallest document."""
    order = np.lexsort((docs, spans, keys))
    docs, keys, spans = docs[order], keys[order], spans[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (spans[1:] != spans[:-1]))[: len(keys)]
    least = docs[np.flatnonzero(new)][np.cumsum(new) - 1]
    return order, docs == least, new


def _rows(groups: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[dict]:
    """One row of packed columns for each run of equal ``groups``."""
    cuts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))[: len(groups)]
    for a, b in pairwise([*cuts.tolist(), len(groups)]):
        yield {"group": int(groups[a]), **{k: v[a:b].tobytes() for k, v in columns.items()}}


def _unpacked(rows: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name].to_pylist()), _KINDS[name])


def _part(docs: np.ndarray, parts: int) -> np.ndarray:
    return mixed(docs.astype(np.int64).view(np.uint64)) % np.uint64(parts)


def _scan(buckets: int):
    """All anchors by bucket; spans that a smaller document of the slice has are settled here."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, 1, _SLICE):
            # Also what earlier tasks of this worker process have left.
            pa.default_memory_pool().release_unused()
            data, offsets = text_bytes(batch.column(1))
            starts, sizes, keys, spans = anchors(data, offsets)
            text = np.searchsorted(offsets, starts, "right") - 1
            docs = batch.column(0).to_numpy()[text]
            starts = (starts - offsets[text]).astype(np.uint32)
            repeated = np.sort(keys)
            repeated = np.unique(repeated[1:][repeated[1:] == repeated[:-1]])
            whole = np.zeros(len(keys), bool)
            if len(repeated):
                some = np.flatnonzero(repeated[np.searchsorted(repeated, keys).clip(max=len(repeated) - 1)] == keys)
                order, first, _ = _firsts(docs[some], keys[some], spans[some])
                whole[some[order[~first]]] = True
            # Settled spans meet no others; they go by document, so that no bucket gets them all.
            bucket = np.where(whole, _part(docs, buckets), (keys >> np.uint64(24)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket * 2 + whole, kind="stable")
            columns = {"docs": docs, "keys": keys, "spans": spans, "starts": starts, "sizes": sizes}
            rows = [
                {"bucket": r["group"] // 2, "whole": bool(r["group"] % 2), **{k: r[k] for k in columns}}
                for r in _rows((bucket * 2 + whole)[order], {k: v[order] for k, v in columns.items()})
            ]
            for row in rows:
                if row["whole"]:
                    row["keys"] = row["spans"] = b""
            names = ["bucket", *columns, "whole"]
            kinds = [pa.int32(), *[pa.binary()] * 5, pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds, strict=True)], names
            )

    return scan


def _packed(parts: int, docs, whole, keys, starts, sizes) -> pa.Table:
    """Rows of ``_FOUND``: one for each part of the documents and kind."""
    part = _part(docs, parts).astype(np.int64) * 2 + whole
    order = np.argsort(part, kind="stable")
    columns = {"docs": docs.astype(np.int64), "keys": keys.astype(np.uint64), "starts": starts.astype(np.uint32), "sizes": sizes.astype(np.uint8)}
    rows = list(_rows(part[order], {k: v[order] for k, v in columns.items()}))
    return pa.table(
        [
            pa.array([r["group"] // 2 for r in rows], pa.int32()),
            pa.array([r["group"] % 2 == 1 for r in rows], pa.bool_()),
            *(pa.array([r[k] for r in rows], pa.binary()) for k in columns),
        ],
        ["part", "whole", *columns],
    )


def _by_document(rows: pa.Table) -> pa.Table:
    """One row for each document of a part."""
    docs, keys, starts, sizes = (_unpacked(rows, n) for n in ("docs", "keys", "starts", "sizes"))
    order = np.lexsort((starts, docs))
    columns = {"keys": keys[order], "starts": starts[order], "sizes": sizes[order]}
    found = list(_rows(docs[order], columns))
    return pa.table(
        [pa.array([r["group"] for r in found], pa.int64()), *(pa.array([r[k] for r in found], pa.binary()) for k in columns)],
        ["doc_id", *columns],
    )


def _meet(rows: pa.Table, parts: int, crowd: int) -> pa.Table:
    """Settle whole spans of a bucket; pass on one row per different span of other shared anchors.

    The keys passed on hold the anchor in their lower 40 bits and, for one with more than
    ``crowd`` spans, the number of parts for its suffixes above.
    """
    done = rows.filter(rows["whole"])
    rows = rows.filter(pc.invert(rows["whole"]))
    docs, keys, spans, starts, sizes = (_unpacked(rows, n) for n in _KINDS)
    anchor = keys >> np.uint64(24)
    ordered = np.sort(anchor)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    some = np.empty(0, np.int64)
    if len(shared):
        some = np.flatnonzero(shared[np.searchsorted(shared, anchor).clip(max=len(shared) - 1)] == anchor)
    docs, keys, spans, starts, sizes = (x[some] for x in (docs, keys, spans, starts, sizes))
    order, first, new = _firsts(docs, keys, spans)
    docs, keys, starts, sizes = (x[order] for x in (docs, keys, starts, sizes))
    anchor = keys >> np.uint64(24)
    begins = np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)]
    kinds = np.add.reduceat(new.astype(np.int64), np.flatnonzero(begins)) if len(anchor) else np.empty(0, int)
    kinds = kinds[np.cumsum(begins) - 1]
    keep = ~first | (kinds > 1)
    dealt = np.where(kinds > crowd, np.minimum(1 + _GRAMS * kinds // crowd, (1 << 24) - 1), 0)
    anchor |= dealt.astype(np.uint64) << np.uint64(40)
    old = [_unpacked(done, n) for n in ("docs", "starts", "sizes")]
    return _packed(
        parts,
        np.concatenate([docs[keep], old[0]]),
        np.concatenate([~first[keep], np.ones(len(old[0]), bool)]),
        np.concatenate([anchor[keep], np.zeros(len(old[0]), np.uint64)]),
        np.concatenate([starts[keep], old[1]]),
        np.concatenate([sizes[keep], old[2]]),
    )


def sort_suffixes(data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge-sort suffixes, cut at 50 bytes, within groups.

    ``groups`` must be sorted.  Returns the sorted order and, for each place,
    whether its suffix equals the one before it in its group (verified on bytes).
    Copies are sorted as one, and the merge starts from an order by the first bytes.
    """
    sums = prefix_sums(_VALUE[data])
    down = powers(len(data) + 1)[1]
    value = span_hashes(sums, suffixes, suffixes + LENGTH)
    copies = np.lexsort((value, groups))
    new = _changes(groups[copies], value[copies])
    first = np.flatnonzero(new)
    at, group = suffixes[copies[first]], groups[copies[first]]
    heads = [np.zeros(len(at), np.uint64) for _ in range(3)]
    for i in range(8 * len(heads)):
        heads[i // 8] = (heads[i // 8] << np.uint64(8)) | data[at + i]
    order = np.lexsort((*heads[::-1], group))
    tied = np.cumsum(_changes(group[order], *(h[order] for h in heads)))

    def precedes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which of two suffixes comes first: a binary search over substring hashes for where they part."""
        x, y = at[a], at[b]
        size = np.zeros(len(a), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            u, v = x + size, y + size
            longer = np.where(size + step < LENGTH, step, 0)
            size += longer * ((sums[u + longer] - sums[u]) * down[u] == (sums[v + longer] - sums[v]) * down[v])
        return data[x + size] < data[y + size]

    begin = np.searchsorted(tied, tied)
    end = np.searchsorted(tied, tied, "right")
    local = np.arange(len(order)) - begin
    width, longest = 1, int((end - begin).max(initial=0))
    while width < longest:
        # Smaller groups are sorted already.
        own = np.flatnonzero(end - begin > width)
        run, start, stop = local[own] // width, begin[own], end[own]
        # Each element's rank among the neighbouring run, by binary search.
        other = np.minimum(start + (run ^ 1) * width, stop)
        low, high = other.copy(), np.minimum(other + width, stop)
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            before = precedes(order[middle], order[own[open_]])
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        place = start + (run & ~1) * width + local[own] % width + (low - other)
        order[place], width = order[own], 2 * width
    count = np.diff(np.append(first, len(copies)))[order]
    begins = np.cumsum(count) - count
    order = copies[np.repeat(first[order] - begins, count) + np.arange(len(copies))]
    same = np.ones(len(order), bool)
    same[begins] = False
    near = np.flatnonzero(same)
    reach = np.arange(LENGTH)
    for k in range(0, len(near), 1 << 16):
        x = near[k : k + (1 << 16)]
        same[x] = (data[suffixes[order[x]][:, None] + reach] == data[suffixes[order[x - 1]][:, None] + reach]).all(1)
    return order, same


def _bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Stretches of the data, one after the other."""
    return data[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


def _fetch(buckets: int):
    """Texts of spans, by bucket of their anchor; what is settled here has no bytes."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text", _SLICE):
            pa.default_memory_pool().release_unused()
            rows = {n: [] for n in ("bucket", "docs", "keys", "starts", "sizes", "bytes")}
            batch = batch.filter(pc.is_valid(batch.column("keys")))
            data, offsets = text_bytes(batch.column("text"))
            texts = np.arange(batch.num_rows)
            keys, starts, sizes = (
                [np.frombuffer(x, _KINDS[n]) for x in batch.column(n).to_pylist()] for n in ("keys", "starts", "sizes")
            )
            text = np.repeat(texts, [len(k) for k in keys])
            keys, starts, sizes = (np.concatenate([np.empty(0, _KINDS[n]), *x]) for n, x in (("keys", keys), ("starts", starts), ("sizes", sizes)))
            docs = batch.column("doc_id").cast(pa.int64()).to_numpy()[text]
            from_ = offsets[text]
            parts = keys >> np.uint64(40)
            if parts.any():
                own = np.argsort(keys, kind="stable")[np.count_nonzero(parts == 0) :]
                length = sizes[own].astype(np.int64)
                span, inside, value, hit = _suffixes(docs[own], keys[own], length, _bytes(data, from_[own] + starts[own], length))
                if hit.any():
                    done, at, size = _stretches(docs[own], starts[own], span, inside, hit)
                    values = (int(done[0] % buckets), done, keys[:0], at.astype(np.uint32), size, data[:0])
                    for n, v in zip(rows, values, strict=True):
                        rows[n].append(v if n == "bucket" else v.tobytes())
                # Every other suffix becomes a span of its own.
                rest, left = np.flatnonzero(parts == 0), own[span[~hit]]
                dealt = mixed(keys[left] ^ (value[~hit] % parts[left]))
                keys = np.concatenate([keys[rest], dealt])
                starts = np.concatenate([starts[rest], (starts[left] + inside[~hit]).astype(np.uint32)])
                sizes = np.concatenate([sizes[rest], np.full(len(left), LENGTH, np.uint8)])
                docs, from_ = (np.concatenate([x[rest], x[left]]) for x in (docs, from_))
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(cuts)):
                own = order[cuts[b] : cuts[b + 1]]
                text_ = _bytes(data, from_[own] + starts[own], sizes[own].astype(np.int64))
                values = (int(b), docs[own], keys[own], starts[own], sizes[own], text_)
                for n, v in zip(rows, values, strict=True):
                    rows[n].append(v if n == "bucket" else v.tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, pa.int32() if n == "bucket" else pa.binary()) for n, v in rows.items()], list(rows)
            )

    return fetch


def _compare(rows: pa.Table, parts: int) -> pa.Table:
    """Stretches of spans that a smaller document has, from the sorted suffixes of each anchor."""
    open_ = pc.greater(pc.binary_length(rows["bytes"]), 0)
    done = rows.filter(pc.invert(open_))
    found = [tuple(_unpacked(done, n) for n in ("docs", "starts", "sizes"))]
    rows = rows.filter(open_)
    docs, keys, starts, sizes = (_unpacked(rows, n) for n in ("docs", "keys", "starts", "sizes"))
    data = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8)
    at = np.cumsum(sizes, dtype=np.int64) - sizes
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    begin = 0
    while begin < len(order):
        # Whole anchors, as many as make a block of suffixes.
        end = int(np.searchsorted(ordered, ordered[min(begin + _SORTED, len(order)) - 1], "right"))
        own = order[begin:end]
        length = sizes[own].astype(np.int64)
        span, inside, _, hit = _suffixes(docs[own], keys[own], length, _bytes(data, at[own], length))
        found.append(_stretches(docs[own], starts[own], span, inside, hit))
        begin = end
    docs, starts, sizes = (np.concatenate(x) for x in zip(*found, strict=True))
    return _packed(parts, docs, np.ones(len(docs), bool), np.zeros(len(docs), np.uint64), starts, sizes)


def _repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(values)
    same = np.flatnonzero(values[order[1:]] == values[order[:-1]])
    found = np.zeros(len(values), bool)
    found[order[same]] = found[order[same + 1]] = True
    return found


def _suffixes(docs, keys, sizes, data) -> tuple[np.ndarray, ...]:
    """``(span, inside, value, hit)`` of all suffixes of spans in order of their keys.

    ``value`` is the hash of the suffix's 50 bytes, ``hit`` whether a smaller document
    has them.  Suffixes whose hash no other has are left out of the sort.
    """
    counts = sizes - LENGTH + 1
    span = np.repeat(np.arange(len(keys)), counts)
    inside = np.arange(len(span)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(sizes) - sizes)[span] + inside
    value = span_hashes(prefix_sums(_VALUE[data]), at, at + LENGTH)
    hit = np.zeros(len(span), bool)
    some = np.flatnonzero(_repeated(value))
    if len(some):
        ranked, same = sort_suffixes(data, at[some], keys[span[some]])
        owner = docs[span[some[ranked]]]
        smallest = np.minimum.reduceat(owner, np.flatnonzero(~same))
        hit[some[ranked]] = owner > smallest[np.cumsum(~same) - 1]
    return span, inside, value, hit


def _stretches(docs, starts, span, inside, hit) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(doc, start, size)`` of what smaller documents have; neighbouring hits of a span are one stretch."""
    hits = np.flatnonzero(hit)
    new = np.append(True, (np.diff(hits) > 1) | (np.diff(span[hits]) != 0))[: len(hits)]
    first = hits[new]
    last = hits[np.append(np.flatnonzero(new)[1:], len(hits))[: len(first)] - 1]
    size = (inside[last] - inside[first] + LENGTH).astype(np.uint8)
    return docs[span[first]], starts[span[first]] + inside[first], size


def _cut(text: bytes, starts: np.ndarray, sizes: np.ndarray) -> tuple[bytes, int]:
    """The text without all stretches, and how many runs these form."""
    edge = np.zeros(len(text) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + sizes, -1)
    gone = np.cumsum(edge[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())


def removed_stretches(documents: DataFrame) -> DataFrame:
    """``(doc_id, starts, sizes)``: packed stretches to remove, for documents that have any."""
    texts = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4, -(-size // _BUCKET_BYTES))
    met = (
        texts.mapInArrow(_scan(buckets), _ANCHORS)
        .groupBy("bucket")
        .applyInArrow(lambda rows: _meet(rows, buckets, _CROWD), _FOUND)
        .checkpoint()
    )
    open_ = met.where(~F.col("whole")).groupBy("part").applyInArrow(_by_document, _OF_DOCUMENT)
    # All columns and a left join, as in the join that cuts the texts: Spark then
    # shuffles the texts once for both.
    compared = (
        documents.join(open_.withColumnRenamed("doc_id", "_id"), F.col("doc_id") == F.col("_id"), "left")
        .mapInArrow(_fetch(buckets), "bucket int, docs binary, keys binary, starts binary, sizes binary, bytes binary")
        .groupBy("bucket")
        .applyInArrow(lambda rows: _compare(rows, buckets), _FOUND)
    )
    stretches = met.where("whole").unionByName(compared)
    return stretches.groupBy("part").applyInArrow(_by_document, _OF_DOCUMENT).drop("keys")


def _remaining(documents: DataFrame, kind: str) -> DataFrame:
    """``without_repeats`` with ``kept`` as ``binary``, or as ``string`` of whole characters.

    Only texts that lose something are sent to Python, once.
    """

    def cut(text: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
        rows = []
        for t, a, b in zip(text, starts, sizes, strict=True):
            if not a.is_valid:
                rows.append(None)
                continue
            raw = (t.as_py() or "").encode("utf-8", "surrogatepass")
            kept, runs = raw, 0
            if len(raw) >= LENGTH:
                a, b = (np.frombuffer(x.as_py(), k).astype(np.int64) for x, k in ((a, np.uint32), (b, np.uint8)))
                inside = a + b <= len(raw)
                kept, runs = _cut(raw, a[inside], b[inside])
            n_removed = len(raw) - len(kept)
            if kind == "string":
                kept = kept.decode("utf-8", "ignore")
            rows.append({"kept": kept if t.is_valid else None, "n_removed": n_removed, "n_spans": runs})
        kept_type = pa.string() if kind == "string" else pa.binary()
        return pa.array(rows, pa.struct([("kept", kept_type), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    cut.__annotations__ = dict.fromkeys(("text", "starts", "sizes", "return"), pa.Array)
    stretches = removed_stretches(documents).withColumnsRenamed({"doc_id": "_id", "starts": "_starts", "sizes": "_sizes"})
    joined = documents.join(stretches, documents.doc_id == stretches._id, "left")
    whole = F.col("_starts").isNull()
    found = F.arrow_udf(cut, f"kept {kind}, n_removed long, n_spans long")(F.when(~whole, F.col("text")), "_starts", "_sizes")
    return joined.withColumn("_cut", found).select(
        *(documents[c] for c in documents.columns),
        F.when(whole, F.col("text").cast(kind)).otherwise(F.col("_cut.kept")).alias("kept"),
        *(F.coalesce(f"_cut.{c}", F.lit(0).cast("long")).alias(c) for c in ("n_removed", "n_spans")),
    )


def without_repeats(documents: DataFrame) -> DataFrame:
    """Every document's text without what a document with a smaller id has too.

    ``documents`` needs ``doc_id`` and ``text``; other columns stay as they are.
    Texts count as UTF-8 bytes.  Added columns: ``kept`` (remaining bytes; null
    for a null text), ``n_removed`` (bytes) and ``n_spans`` (removed runs).  Rows
    with a null id neither lose nor give anything; rows that repeat an id count
    as one document, of which nothing is removed for another's sake.
    """
    return _remaining(documents, "binary")


def suffix_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return without_repeats(documents).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"),
    )


def cleaned(documents: DataFrame) -> DataFrame:
    """The documents with their remaining text; ``n_chars``, where there is one, follows it.

    A character of which a byte was removed goes as a whole.  All other columns
    stay as they are, whatever their names.
    """

    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    packed = documents.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("row"))
    found = _remaining(packed, "string").withColumn("text", F.col("kept"))
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*(new.get(c, F.col("row")[c]).alias(c) for c in documents.columns))
