"""Keyed joins that stay balanced when one key is very large.

* :func:`left_join_balanced` is a left join written as an inner join plus the
  left rows whose key the right side lacks.  Adaptive execution can split a
  hot key on either side of an inner join, which it cannot do for the
  right side of a left outer join; the "lacks" part only needs the right
  side's distinct keys, which are aggregated map-side first.
* :func:`interval_join` matches rows with equal keys whose times lie within a
  band.  Both sides are cut into time buckets as wide as the band, so a key
  with many rows only pairs rows that are close in time rather than all
  pairs of the key, and the left join needs no second pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _null_columns(df: DataFrame, names: list[str]) -> list[Column]:
    types = dict(df.dtypes)
    return [F.lit(None).cast(types[n]).alias(n) for n in names]


def left_join_balanced(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left LEFT JOIN right USING (key)``; left and right share only ``key``."""
    right_cols = [c for c in right.columns if c != key]
    matched = left.join(right, on=key, how="inner")
    right_keys = right.select(key).distinct()
    unmatched = left.join(right_keys, on=key, how="left_anti").select(
        *left.columns, *_null_columns(right, right_cols)
    )
    return matched.select(*left.columns, *right_cols).unionByName(unmatched)


def _time_bucket(ms: Column, width: int) -> Column:
    """``floor(ms / width)`` in exact integer arithmetic."""
    decimal = ms.cast("decimal(20,0)")
    return F.floor((decimal - F.pmod(decimal, F.lit(width).cast("decimal(20,0)"))) / F.lit(width)).cast("long")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    lower_ms: int,
    upper_ms: int,
) -> DataFrame:
    """Left join on ``key`` where ``right_ts`` lies in ``[left_ts - lower_ms, left_ts + upper_ms]``.

    Left rows without a match in their interval appear once with null right
    columns.  The two sides share only ``key``.

    Time is cut into buckets of ``lower_ms + upper_ms + 1`` ms.  A left row
    goes to the one bucket where its interval starts; its interval ends in
    that bucket or the next.  A right row goes to its own bucket and the one
    before.  So every matching pair meets in exactly one bucket, and a plain
    left outer join on ``(key, bucket)`` with the band as join condition gives
    each left row its matches, or one row of nulls, without a second pass.
    """
    if lower_ms < 0 or upper_ms < 0:
        raise ValueError("interval bounds must be non-negative")
    width = int(lower_ms) + int(upper_ms) + 1
    # Bounds beyond the 64-bit range stop at its ends.
    least, most = F.lit(-(2**63)), F.lit(2**63 - 1)
    begin = F.coalesce(F.try_subtract(F.col(left_ts), F.lit(int(lower_ms)).cast("long")), least)
    end = F.coalesce(F.try_add(F.col(left_ts), F.lit(int(upper_ms)).cast("long")), most)
    right_cols = [c for c in right.columns if c != key]

    left_b = left.withColumn(
        "_tb", _time_bucket(begin, width)
    ).withColumns({"_begin": begin, "_end": end})
    own = _time_bucket(F.col(right_ts), width)
    right_b = right.select(
        F.col(key).alias("_rk"), *right_cols,
        F.explode(F.array(own, own - 1)).alias("_rb"),
    )
    cond = (
        (left_b[key] == right_b["_rk"])
        & (left_b["_tb"] == right_b["_rb"])
        & (right_b[right_ts] >= left_b["_begin"])
        & (right_b[right_ts] <= left_b["_end"])
    )
    joined = left_b.join(right_b, on=cond, how="left")
    return joined.select(*[left_b[c] for c in left.columns], *[right_b[c] for c in right_cols])


def rows_without_partner(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key appears nowhere in ``other``."""
    return df.join(other.select(key).distinct(), on=key, how="left_anti")


def key_counts(left: DataFrame, right: DataFrame, key: str, left_name: str, right_name: str) -> DataFrame:
    """Per key of ``left``: its row count there and in ``right`` (0 if none)."""
    lc = left.groupBy(key).agg(F.count(F.lit(1)).alias(left_name))
    rc = right.groupBy(key).agg(F.count(F.lit(1)).alias(right_name))
    return lc.join(rc, on=key, how="left").select(
        key, left_name, F.coalesce(F.col(right_name), F.lit(0)).cast("long").alias(right_name)
    )
