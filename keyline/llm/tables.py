"""Reading the text tables, folds of ids and bounded labelled samples."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 30
_ROWS_PER_PART = 1 << 18


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, a Parquet file or a folder of parts."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def parts_for(spark: SparkSession, rows: int) -> int:
    """Partitions for a table of so many narrow rows: one a core, and more as it grows.

    Each task of a shuffle leaves files of its own.  Jobs that shuffle a small table many
    times over ``coalesce`` it to this number, and it never gathers more in a task.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // _ROWS_PER_PART))


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id as text leaves ``fold`` modulo ``folds``; false for null ids."""
    return F.coalesce(
        F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False)
    )


def bounded_sample(df: DataFrame, id_col: str, class_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every class, or all rows of a smaller class.

    Rows are chosen by a hash of their id, so the choice is the same on every
    run and for any partitioning, and no row is shuffled.  Rows without a
    class are left out.  The number of classes must be small.
    """
    counts = df.where(F.col(class_col).isNotNull()).groupBy(class_col).count().collect()
    keep = F.lit(False)
    for value, n in counts:
        limit = min(_HASH_RANGE, int(_HASH_RANGE * per_class / n))
        keep = keep | (
            (F.col(class_col) == F.lit(value))
            & (F.pmod(F.xxhash64(F.col(id_col)), F.lit(_HASH_RANGE)) < limit)
        )
    return df.where(keep)
