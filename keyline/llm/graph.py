"""Connected components of an edge table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.tables import parts_for


def _smallest(edges: DataFrame) -> DataFrame:
    """Add ``m``, the smallest neighbour of ``u`` and ``u`` itself."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u").withColumn("m", F.least("u", "m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of all nodes of ``edges(a, b)``; a component is its smallest id.

    Every round hangs the larger neighbours of each node, then the smaller ones
    and the node itself, on the smallest of them, until all edges are stars.
    Rounds grow with the logarithm of a component's size.  Each is written to the
    checkpoint folder, so a lost executor costs one round at most; smallest
    neighbours are aggregated before the shuffle and joined back, which lets
    adaptive execution split the edges of a hub.  Loops and repeated edges are
    ignored, and so are edges with a null end.
    """
    edges = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    before = None
    rows = edges.count()
    while True:
        parts = parts_for(edges.sparkSession, 2 * rows)
        both = edges.union(edges.select("v", "u")).coalesce(parts)
        large = (
            _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .coalesce(parts).distinct().coalesce(parts)
        )
        small = _smallest(large).coalesce(parts)
        edges = (
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(small.select("u", "m"))
            .where("u <> v")
            .distinct()
            .coalesce(parts)
            .checkpoint()
        )
        after = edges.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if after == before:
            break
        before = after
        rows = after[0]
    stars = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return stars.union(edges.select("v", "v").distinct())
