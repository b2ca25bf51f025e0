"""Exact top-k search by inner product over an impact-ordered index.

Components are quantised to integers, their *impacts*.  The index of a block of
vectors holds posting segments, strongest impacts first.  A search adds up
scores segment by segment.  What is left of a vector bounds what it can still
gain (Cauchy-Schwarz); when the bounds prove that only a few vectors can be
among the best, the search stops and scores those exactly.  Otherwise it goes on
to the last segment, after which all scores are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.llm.tables import table
from keyline.llm.vectors import matrix, usable

QUANTUM = 64
TOP = 20
QUERY_STEP = 20
_SEGMENTS = 4
_FEW = 0.02
_INDEX_ROWS = 8192
_QUERY_ROWS = 2048
_STRIP = 256


def build_segments(impacts: np.ndarray) -> list[np.ndarray]:
    """Split a matrix of impacts by strength; the segments add up to it."""
    strength = np.abs(impacts)
    levels = np.unique(np.quantile(strength, np.linspace(0, 1, _SEGMENTS + 1)[1:-1])) if impacts.size else []
    edges = [np.inf, *sorted(levels, reverse=True), -1]
    return [
        np.where((strength <= high) & (strength > low), impacts, 0)
        for high, low in zip(edges[:-1], edges[1:], strict=True)
    ]


def search(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, impacts: np.ndarray, top: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query_id, vec_id, score)`` of each query's best vectors; ties to the smaller id.

    A vector with the query's own id is not a candidate.
    """
    order = np.argsort(ids, kind="stable")
    ids, impacts = ids[order], impacts[order]
    largest = float(np.abs(queries).max(initial=0) * np.abs(impacts).max(initial=0) * max(1, queries.shape[1]))
    # Sums below 2**24 and 2**53 are exact in floats, which multiply much faster.
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    segments = [s.astype(kind).T for s in build_segments(impacts)]
    rest = [np.zeros(len(ids))]
    for s in segments[:0:-1]:
        rest.append(np.sqrt(rest[-1] ** 2 + (s.astype(np.float64) ** 2).sum(0)))
    rest.reverse()
    top = min(top, len(ids))
    found = []
    for at in range(0, len(queries), _STRIP):
        strip, own = queries[at : at + _STRIP].astype(kind), query_ids[at : at + _STRIP]
        norms = np.sqrt((strip.astype(np.float64) ** 2).sum(1))[:, None]
        mine = own[:, None] == ids[None, :]
        scores = np.zeros((len(strip), len(ids)), kind)
        for segment, left in zip(segments, rest, strict=True):
            scores += strip @ segment
            if not left.any() or top >= len(ids):
                continue
            slack = norms * left * (1 + 1e-9) + 1e-6
            low = np.where(mine, -np.inf, scores - slack)
            proven = -np.partition(-low, top - 1, axis=1)[:, top - 1 : top]
            possible = scores + slack >= proven
            if possible.mean() <= _FEW:
                q, v = np.nonzero(possible)
                exact = np.einsum("ij,ij->i", strip[q], impacts[v].astype(kind))
                scores = np.full(scores.shape, -(2.0**60))
                scores[q, v] = exact
                break
        keys = scores.astype(np.int64)
        hidden = mine | (keys <= -(2**59))
        # One number orders by score, then by smaller id.
        ranked = np.where(hidden, -np.iinfo(np.int64).max, keys * len(ids) + np.arange(len(ids))[::-1])
        best = np.argpartition(-ranked, top - 1, axis=1)[:, :top] if top else np.empty((len(strip), 0), int)
        q = np.repeat(np.arange(len(strip)), top)
        v = best.ravel()
        keep = ~hidden[q, v]
        found.append((own[q[keep]], ids[v[keep]], keys[q, v][keep]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def top_matches(
    vectors: DataFrame, is_query: Column, *, top: int = TOP, quantum: int = QUANTUM
) -> DataFrame:
    """The ``top`` other vectors with the greatest inner product for each query.

    ``vectors`` needs ``vec_id`` and ``embedding``.  Components count as
    ``floor(quantum * x)``.  Vectors that are null or hold null or non-finite
    components, and rows without an id, take no part; shorter vectors count as
    ending in zeros.  All rows of one id are the same query.  Queries meet all
    vectors in blocks of a few thousand rows, whatever their number.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable("embedding")).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * quantum).cast("double")).alias("impacts"),
    )
    queries = rows.where(is_query).dropDuplicates(["vec_id"])
    index_blocks = max(1, -(-rows.count() // _INDEX_ROWS))
    query_blocks = max(1, -(-queries.count() // _QUERY_ROWS))
    of = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("*", of(query_blocks).alias("q"), each(index_blocks).alias("i"))
    right = rows.select("*", of(index_blocks).alias("i"), each(query_blocks).alias("q"))

    def match(asked: pa.Table, indexed: pa.Table) -> pa.Table:
        if not asked.num_rows or not indexed.num_rows:
            found = [np.empty(0, np.int64)] * 3
        else:
            q, v = matrix(asked["impacts"]), matrix(indexed["impacts"])
            width = min(q.shape[1], v.shape[1])
            found = search(
                asked["vec_id"].to_numpy(), q[:, :width], indexed["vec_id"].to_numpy(), v[:, :width], top
            )
        return pa.table([pa.array(x, pa.int64()) for x in found], ["query_id", "vec_id", "score"])

    near = left.groupBy("q", "i").cogroup(right.groupBy("q", "i"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        near.applyInArrow(match, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("query_id", "rank", "vec_id", "score")
    )


def search_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all ``embeddings``."""
    return top_matches(table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
