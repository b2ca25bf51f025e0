"""Folder sinks.

* :func:`write_text_lines` writes one text line per row.  With ``order_col``
  the lines are range-partitioned and sorted by that column, so reading the
  part files in name order gives the lines in order, the way a printed
  stream reads; no single task sorts everything.
* :func:`write_keyed_table` writes a Parquet table laid out by key: a
  rebalance on the key keeps each key's rows together while adaptive
  execution splits a partition that one hot key makes too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_text_lines(
    df: DataFrame,
    path: str,
    *,
    line_col: str = "line",
    order_col: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``line_col`` as text lines to the folder ``path``."""
    if order_col is not None:
        df = df.repartitionByRange(F.col(order_col)).sortWithinPartitions(order_col)
    df.select(F.col(line_col).alias("value")).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, *, mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet table."""
    df.write.mode(mode).parquet(path)


def write_keyed_table(df: DataFrame, path: str, *, key: str = "key", mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet table laid out by ``key``."""
    df.hint("rebalance", key).write.mode(mode).parquet(path)
