"""Near-duplicate embeddings by sorted orders and components.

Vectors are sorted in random orders that put similar ones close together.  Each
vector is compared with the nearest ones of other components, links join their
components, and the next orders start from these.  So a group of copies, however
large, takes one place in what a vector is compared with and hides no neighbour.

The chance that an order brings two linked vectors together falls slowly as the
table grows.  It is known for links at the threshold, the hardest to find, and
sets how many orders are needed; more follow while they still find links, or
while a comparison of some vectors with all others shows that links are missing.

Links are counted within components in tiles, so that a group of any size is
neither listed pair by pair nor held by one task.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.graph import connected_components
from keyline.llm.tables import table
from keyline.llm.vectors import matrix, usable

THRESHOLD = 0.93
_ORDERS = 2  # sorted at a time, which bounds the disk they take
_DIGITS = 8  # of a sort key; each is the largest of some random projections, with its sign
_PROJECTIONS = 16
_REACH = 16  # other components looked at
_MISSED = 0.01  # chance that all planned orders miss a link at the threshold
_NEW = 0.001  # share of the linked vectors that the last orders may still have joined
_AUDITED = 256
_RECALL = 0.99
_TILE = 1024


def _units(column) -> np.ndarray:
    """Unit vectors, in double precision, with components scaled first so that none overflows."""
    x = matrix(column)
    x /= np.maximum(np.abs(x).max(1, keepdims=True, initial=0), np.finfo(float).tiny)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), np.finfo(float).tiny)


def _digits(projected: np.ndarray) -> np.ndarray:
    """The place of the largest absolute value along the last axis, doubled, plus one if positive."""
    place = np.abs(projected).argmax(-1)
    largest = np.take_along_axis(projected, place[..., None], -1)[..., 0]
    return (2 * place + (largest > 0)).astype(np.uint8)


def planned_orders(n: int, threshold: float) -> int:
    """Orders after which a link at the threshold among ``n`` vectors is missed with a chance of ``_MISSED``."""
    x, y = np.random.default_rng(29).normal(size=(2, 20_000, _PROJECTIONS))
    y = threshold * x + math.sqrt(max(0.0, 1 - threshold**2)) * y
    same = min(float((_digits(x) == _digits(y)).mean()), 1 - 1e-9)
    # So many equal digits leave no more than _REACH vectors between two.
    needed = math.log(max(2.0, n / _REACH)) / math.log(2 * _PROJECTIONS)
    return math.ceil(math.log(_MISSED) / math.log1p(-(same**needed)))


def _forest(pairs: np.ndarray) -> np.ndarray:
    """Those of the pairs that join something not yet joined by the ones before."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = root.get(up, up)
            x = up
        return x

    kept = []
    for a, b in pairs.tolist():
        x, y = find(a), find(b)
        if x != y:
            root[x] = y
            kept.append((a, b))
    return np.array(kept, np.int64).reshape(-1, 2)


def _joined(vectors: DataFrame, first: int, threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` of components with a link between them, found in the orders from ``first``."""

    def keys(embedding: pa.Array) -> pa.Array:
        units = _units(embedding)
        found = []
        for order in range(first, first + _ORDERS):
            planes = np.random.default_rng([23, order]).normal(size=(units.shape[1], _DIGITS * _PROJECTIONS))
            found.append(_digits((units @ planes).reshape(len(units), _DIGITS, _PROJECTIONS)))
        return pa.array([row.tobytes() for row in np.concatenate(found, axis=1)], pa.binary())

    keys.__annotations__ = {"embedding": pa.Array, "return": pa.Array}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            block = pa.Table.from_batches([batch])
            fresh = 0
            if last is not None:
                fresh = last.num_rows
                block = pa.concat_tables([last, block])
            places = list(zip(block["order"].to_pylist(), block["space"].to_pylist(), strict=True))
            components = block["component_id"].to_numpy()
            recent: dict[int, int] = {}  # the last row of each of the latest components
            seen, place = [], None
            for row, (here, component) in enumerate(zip(places, components.tolist(), strict=True)):
                if here != place:
                    recent, place = {}, here
                recent.pop(component, None)
                seen.append(tuple(recent.values()) if row >= fresh else ())
                recent[component] = row
                if len(recent) > _REACH:
                    del recent[next(iter(recent))]
            right = np.repeat(np.arange(len(seen)), [len(x) for x in seen])
            left = np.fromiter(itertools.chain.from_iterable(seen), np.int64, len(right))
            units = _units(block["embedding"])
            near = [
                np.einsum("ij,ij->i", units[left[at : at + 16384]], units[right[at : at + 16384]]) >= threshold
                for at in range(0, len(left), 16384)
            ]
            near = np.concatenate([np.empty(0, bool), *near])
            pairs = _forest(np.stack([components[left[near]], components[right[near]]], axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
            last = block.take(pa.array(list(recent.values()), pa.int64()))

    part = [F.substring("keys", _DIGITS * i + 1, _DIGITS) for i in range(_ORDERS)]
    return (
        vectors.withColumn("keys", F.arrow_udf(keys, "binary")("embedding"))
        .select("*", F.posexplode(F.array(*part)).alias("order", "key"))
        .select("order", "space", "key", "vec_id", "component_id", "embedding")
        .repartitionByRange("order", "space", "key", "vec_id")
        .sortWithinPartitions("order", "space", "key", "vec_id")
        .select("order", "space", "component_id", "embedding")
        .mapInArrow(compare, "a long, b long")
    )


def _with_components(vectors: DataFrame, components: DataFrame) -> DataFrame:
    """``vectors`` with ``component_id``, the own id where nothing is linked."""
    return vectors.join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
        *vectors.columns, F.coalesce("component", "vec_id").alias("component_id")
    )


def _recall(vectors: DataFrame, threshold: float) -> float:
    """Share of a vector's links that lie in its component, on average over a bounded sample."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(_AUDITED).toArrow()
    ids, components = sample["vec_id"].to_numpy(), sample["component_id"].to_numpy()
    spaces, units = np.array(sample["space"].to_pylist(), object), _units(sample["embedding"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _units(batch.column(3))
            width = min(x.shape[1], units.shape[1])
            near = x[:, :width] @ units[:, :width].T >= threshold
            near &= np.array(batch.column(2).to_pylist(), object)[:, None] == spaces[None, :]
            near &= batch.column(0).to_numpy()[:, None] != ids[None, :]
            inside = near & (batch.column(1).to_numpy()[:, None] == components[None, :])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(near.sum(0)), pa.array(inside.sum(0))], ["vec_id", "n", "found"]
            )

    return (
        vectors.select("vec_id", "component_id", "space", "embedding")
        .mapInArrow(compare, "vec_id long, n long, found long")
        .groupBy("vec_id")
        .agg((F.sum("found") / F.nullif(F.sum("n"), F.lit(0))).alias("share"))
        .agg(F.coalesce(F.avg("share"), F.lit(1.0)))
        .first()[0]
    )


def _components(vectors: DataFrame, threshold: float) -> DataFrame:
    """``(id, component)`` of all linked vectors."""
    largest = vectors.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    planned = planned_orders(largest, threshold)
    components = vectors.sparkSession.createDataFrame([], "id long, component long")
    linked = order = 0
    while largest > 1:
        joined = _joined(_with_components(vectors, components), order, threshold).checkpoint()
        order += _ORDERS
        new = joined.distinct().count()
        if new:
            components = connected_components(components.toDF("a", "b").union(joined)).checkpoint()
            linked = components.count()
        # Shuffle files are deleted once the driver's JVM has collected what refers to them.
        vectors.sparkSession.sparkContext._jvm.System.gc()
        if (
            order >= planned
            and new <= _NEW * linked
            and _recall(_with_components(vectors, components), threshold) >= _RECALL
        ):
            break
    return components


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """``(vec_id, n_links)`` within components, compared in tiles of about a thousand vectors."""
    sizes = members.groupBy("component_id").agg(F.count("*").alias("n"))
    tiles = F.ceil(F.col("n") / _TILE).cast("int")
    placed = members.join(sizes, "component_id").withColumn("tiles", tiles)
    # Small components share a group of their own number range.
    shared = F.when(F.col("tiles") > 1, F.col("component_id")).otherwise(
        -1 - F.pmod(F.xxhash64("component_id"), F.lit(256))
    )
    placed = placed.select(
        "component_id", "vec_id", "embedding", "tiles", shared.alias("space"),
        F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int").alias("own"),
    )
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    left = placed.select("*", F.col("own").alias("i"), other.alias("j"))
    again = placed.toDF(*placed.columns)
    right = again.select("*", other.alias("i"), F.col("own").alias("j"))

    def count(a: pa.Table, b: pa.Table) -> pa.Table:
        ids, found = [], []
        if a.num_rows and b.num_rows:
            of_a, of_b = a["component_id"].to_numpy(), b["component_id"].to_numpy()
            id_a, id_b = a["vec_id"].to_numpy(), b["vec_id"].to_numpy()
            x, y = _units(a["embedding"]), _units(b["embedding"])
            order_a, order_b = np.argsort(of_a, kind="stable"), np.argsort(of_b, kind="stable")
            for component in np.unique(of_a):
                p = order_a[slice(*np.searchsorted(of_a[order_a], [component, component + 1]))]
                q = order_b[slice(*np.searchsorted(of_b[order_b], [component, component + 1]))]
                near = (x[p] @ y[q].T >= threshold) & (id_a[p][:, None] != id_b[q][None, :])
                ids.append(id_a[p])
                found.append(near.sum(1))
        ids, found = (np.concatenate([np.empty(0, np.int64), *x]) for x in (ids, found))
        return pa.table([pa.array(ids), pa.array(found)], ["vec_id", "n_links"])

    return (
        left.groupBy("space", "i", "j")
        .cogroup(right.groupBy("space", "i", "j"))
        .applyInArrow(count, "vec_id long, n_links long")
        .groupBy("vec_id")
        .agg(F.sum("n_links").alias("n_links"))
    )


def near_duplicate_vectors(embeddings: DataFrame, *, threshold: float = THRESHOLD) -> DataFrame:
    """Links and component of every vector.

    ``embeddings`` needs ``vec_id``, ``embedding`` and ``label``; other columns
    are ignored.  Vectors link when their labels are equal and not null, their
    lengths are equal, and their cosine is at least ``threshold``.  Vectors that
    are null, zero or hold null or non-finite components link with nothing, and
    neither do rows with a null id.  Rows that repeat an id are one vector.

    Columns: ``vec_id``, ``n_links``, ``component_id`` (smallest id reachable by
    links), ``kept`` (whether that is the vector itself; true for a null id).
    """
    embeddings = embeddings.withColumn("vec_id", F.col("vec_id").cast("long"))
    zero = F.forall("embedding", lambda x: x == 0)
    vectors = (
        embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding") & ~zero)
        .select("vec_id", F.concat_ws(" ", F.size("embedding"), "label").alias("space"), "embedding")
        .dropDuplicates(["vec_id"])
        .checkpoint()
    )
    components = _components(vectors, threshold).withColumnRenamed("component", "component_id")
    members = vectors.join(components, vectors.vec_id == components.id).drop("id", "space")
    counts = _count_links(members, threshold)
    found = components.select(F.col("id").alias("vec_id"), "component_id").join(counts, "vec_id")
    component = F.coalesce("component_id", "vec_id")
    return embeddings.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def near_duplicate_vectors_query(spark: SparkSession, folder: str) -> DataFrame:
    """Links of all ``embeddings`` with equal labels and a cosine of 0.93 or more."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
