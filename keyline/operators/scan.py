"""Running (prefix) aggregates in a total order, without a single-partition window.

A running total over a whole table, or over one very large key, cannot be a
plain ``Window.orderBy`` without sending every row to one task.  Instead the
ordering column is cut into buckets of consecutive positions:

1. every row gets the number of its bucket; buckets are narrow where rows are
   dense and wide where they are sparse;
2. one window per ``(keys, bucket)`` computes the running values inside the
   bucket;
3. a grouped aggregate gives each bucket's totals (one row per bucket, a
   small table, combined map-side before its shuffle), and an exclusive
   running aggregate over the buckets of each key turns them into offsets;
4. those offsets are joined back on ``(keys, bucket)`` and combined with the
   in-bucket values.

The ordering column is unique within a key, so a bucket never holds more rows
than its width: a hot key is spread over many tasks and no group grows with the
table.  The input is shuffled once, by ``(keys, bucket)``, for the window; the
offsets are joined to the window output on the same columns, so that side is
not shuffled again (and is broadcast when Spark finds it small).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
_KEY = "_key"
_INTERVALS = 64
_SIMILAR = 1.5

_KINDS = ("sum", "max", "min", "count", "first")


@dataclass(frozen=True)
class Running:
    """One running value to compute.

    ``kind`` is ``sum``, ``max``, ``min``, ``count`` (rows; ``expr`` unused) or
    ``first`` (``expr`` at the lowest position of the key).  ``inclusive``
    says whether the current row counts; an exclusive ``max`` of the first
    row is null, an exclusive ``sum`` or ``count`` of it is 0.
    """

    name: str
    kind: str
    expr: Column | str | None = None
    inclusive: bool = True

    def column(self) -> Column:
        if self.expr is None:
            return F.lit(1)
        return F.col(self.expr) if isinstance(self.expr, str) else self.expr


@dataclass(frozen=True)
class Stretch:
    """Positions from ``start`` on, up to the next stretch, in buckets of ``width``.

    ``first`` is the number of the bucket that begins at ``start``.
    """

    start: int
    width: int
    first: int = 0


def bucket_layout(
    df: DataFrame,
    order_col: str,
    *,
    target_rows: int = 1 << 20,
    min_buckets: int | None = None,
) -> list[Stretch]:
    """Cut ``order_col`` into buckets of about equal row counts, from one pass over it.

    Aims at ``target_rows`` rows per bucket and at least ``min_buckets``
    buckets (default: the session's shuffle partition count) so the in-bucket
    windows run in parallel.  Quantiles split the positions into intervals that
    hold equally many rows, and each gets the bucket width its own density
    asks for.  An interval that is much sparser than both of its neighbours
    mostly holds a gap with rows at its ends, so it takes the wider of their
    widths.  Neighbouring intervals of similar density form one stretch.  Run it
    on the cheapest table that carries the ordering column, e.g. the raw log
    rather than its decoded form.
    """
    if min_buckets is None:
        min_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    c = F.col(order_col)
    shares = [i / _INTERVALS for i in range(_INTERVALS + 1)]
    n, quantiles = df.agg(F.count(c), F.percentile_approx(c, shares, 10000)).first()
    if not n:
        return [Stretch(0, 1)]
    each = max(min_buckets, math.ceil(n / target_rows)) / _INTERVALS
    bounds = sorted({int(q) for q in quantiles})
    if len(bounds) == 1:
        return [Stretch(bounds[0], 1)]
    own = [max(1, math.ceil((b - a) / each)) for a, b in pairwise(bounds)]
    stretches: list[Stretch] = []
    for i, start in enumerate(bounds[:-1]):
        width = min(own[i], max(own[max(0, i - 1) : i] + own[i + 1 : i + 2], default=own[i]))
        if not stretches:
            stretches.append(Stretch(start, width))
            continue
        last = stretches[-1]
        if not last.width / _SIMILAR <= width <= last.width * _SIMILAR:
            before = math.ceil((start - last.start) / last.width)
            stretches.append(Stretch(start, width, last.first + before))
    return stretches


def with_bucket(df: DataFrame, order_col: str, width: int | list[Stretch]) -> DataFrame:
    """Add the bucket column used by :func:`running`.

    ``width`` is one width for all positions or a :func:`bucket_layout`.
    The bucket is never null (a null position falls into bucket 0), so joins
    on it need no inferred null filter and keep the window's partitioning.
    """
    layout = [Stretch(0, int(width))] if isinstance(width, int) else width
    position = F.col(order_col)

    def number(s: Stretch) -> Column:
        # In double precision, which keeps the order and cannot overflow.
        return F.floor((position.cast("double") - s.start) / s.width).cast("long") + s.first

    bucket = number(layout[0])
    if len(layout) > 1:
        bucket = F.when(position >= layout[-1].start, number(layout[-1]))
        for s in reversed(layout[1:-1]):
            bucket = bucket.when(position >= s.start, number(s))
        bucket = bucket.otherwise(number(layout[0]))
    return df.withColumn(BUCKET, F.coalesce(bucket, F.lit(0)).cast("long"))


def running(
    df: DataFrame,
    order_col: str,
    specs: list[Running],
    *,
    keys: list[str] | tuple[str, ...] = (),
    width: int | list[Stretch] | None = None,
) -> DataFrame:
    """Add one column per spec holding its running value in ``order_col`` order.

    ``order_col`` must be unique within each key.  Null keys form one group.
    When ``df`` already has the bucket column (see :func:`with_bucket`), it is
    used as is; a caller that has repartitioned by that column (for example
    to de-duplicate) then shares its shuffle with both the in-bucket window and
    the bucket totals.  Otherwise ``width`` is required.  The bucket column is
    not part of the result.
    """
    for s in specs:
        if s.kind not in _KINDS:
            raise ValueError(f"unknown running kind {s.kind!r}")
    keys = list(keys)
    out_cols = [c for c in df.columns if c != BUCKET]
    if BUCKET not in df.columns:
        if width is None:
            raise ValueError("width is required when the input has no bucket column")
        df = with_bucket(df, order_col, width)
    part = [BUCKET]
    if keys:
        # One struct column: never null, and null fields compare equal, so
        # null keys form one group and the join below is a plain equi-join.
        df = df.withColumn(_KEY, F.struct(*keys))
        part = [_KEY, BUCKET]

    # Running values inside each bucket.
    in_bucket = Window.partitionBy(*part).orderBy(order_col)
    upto_row = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_row = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    local_cols = []
    for i, s in enumerate(specs):
        frame = upto_row if s.inclusive else before_row
        c = s.column()
        if s.kind == "sum":
            local_cols.append(F.sum(c).over(frame).alias(f"_l{i}"))
        elif s.kind == "count":
            local_cols.append(F.count(F.lit(1)).over(frame).alias(f"_l{i}"))
        elif s.kind == "max":
            local_cols.append(F.max(c).over(frame).alias(f"_l{i}"))
        elif s.kind == "min":
            local_cols.append(F.min(c).over(frame).alias(f"_l{i}"))
    windowed = df.select("*", *local_cols)

    # Totals per bucket: one row per (key, bucket), aggregated map-side first.
    total_cols = []
    for i, s in enumerate(specs):
        c = s.column()
        if s.kind == "sum":
            total_cols.append(F.sum(c).alias(f"_t{i}"))
        elif s.kind == "count":
            total_cols.append(F.count(F.lit(1)).alias(f"_t{i}"))
        elif s.kind == "max":
            total_cols.append(F.max(c).alias(f"_t{i}"))
        elif s.kind == "min":
            total_cols.append(F.min(c).alias(f"_t{i}"))
        else:
            total_cols.append(F.min_by(c, F.col(order_col)).alias(f"_t{i}"))
    # The row count stops Spark from leaving out a de-duplication of ``df`` that a
    # maximum does not need; both branches then read the same shuffled rows.
    rows = F.count(F.lit(1)).alias("_rows")
    totals = df.groupBy(*part).agg(*total_cols, rows).where("_rows > 0")

    # Offsets: what all earlier buckets of the same key contribute.
    over_buckets = Window.partitionBy(*part[:-1]).orderBy(BUCKET)
    earlier = over_buckets.rowsBetween(Window.unboundedPreceding, -1)
    from_start = over_buckets.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offset_cols = []
    for i, s in enumerate(specs):
        t = F.col(f"_t{i}")
        if s.kind in ("sum", "count"):
            offset_cols.append(F.coalesce(F.sum(t).over(earlier), F.lit(0)).alias(f"_o{i}"))
        elif s.kind == "max":
            offset_cols.append(F.max(t).over(earlier).alias(f"_o{i}"))
        elif s.kind == "min":
            offset_cols.append(F.min(t).over(earlier).alias(f"_o{i}"))
        else:
            offset_cols.append(F.first(t).over(from_start).alias(f"_o{i}"))
    offsets = totals.select(*part, *offset_cols)

    joined = windowed.join(offsets, on=part, how="inner")
    out = []
    for i, s in enumerate(specs):
        local, off = F.col(f"_l{i}"), F.col(f"_o{i}")
        if s.kind == "sum":
            value = off + F.coalesce(local, F.lit(0))
        elif s.kind == "count":
            value = (off + local).cast("long")
        elif s.kind == "max":
            value = F.greatest(off, local)
        elif s.kind == "min":
            value = F.least(off, local)
        else:
            value = off
        out.append(value.alias(s.name))
    return joined.select(*out_cols, *out)
