"""Micro-batch bookkeeping for streams whose order spans the whole input.

A running total over all ticks, or the order numbers of a feed, depend on
everything that came before.  Such streams process each micro-batch with the
distributed batch plans and carry a one-row state (a total, a counter, a
greatest time) from one batch to the next.  That state is stored per batch
below the query's checkpoint, so a restart resumes where the last completed
batch ended.

Exactly-once output: Spark replays a batch with the same ``batch_id`` and the
same input when it did not record the batch as done.  Every attempt writes to a
new folder, ``batch_id=<n>/attempt=<id>``, where Spark's ``_SUCCESS`` file marks
it as complete.  A replay skips what is complete and writes the rest again;
readers take complete attempts only, so what a failed write left behind never
counts.  The state of batch ``n`` is written last, and a batch without the state
of the one before it fails.  Nothing is deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"
_ATTEMPT = "attempt"


def complete_batches(spark: SparkSession, root: str, batch_id: int | None = None) -> dict[int, str]:
    """Folder of the complete attempt of each batch below ``root``, or of one batch."""
    which = "*" if batch_id is None else int(batch_id)
    done = os.path.join(root, f"{BATCH_COLUMN}={which}", f"{_ATTEMPT}=*", "_SUCCESS")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(done)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    folders = sorted((os.path.dirname(f.getPath().toString()) for f in files or []), reverse=True)
    return {int(os.path.basename(os.path.dirname(f)).partition("=")[2]): f for f in folders}


def write_batch_once(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one batch's rows below ``root``, unless a complete attempt is there."""
    if not complete_batches(df.sparkSession, root, batch_id):
        folder = os.path.join(root, f"{BATCH_COLUMN}={int(batch_id)}", f"{_ATTEMPT}={uuid.uuid4().hex}")
        df.write.format(fmt).save(folder)


def read_batch(spark: SparkSession, root: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The rows of one complete batch; an error if there is none."""
    folder = complete_batches(spark, root, batch_id).get(int(batch_id))
    if folder is None:
        raise FileNotFoundError(f"no complete batch {batch_id} in {root}")
    return spark.read.schema(schema).parquet(folder)


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`write_batch_once` below ``root``.

    Has a ``batch_id`` column besides ``schema``'s; empty if nothing was
    written yet.
    """
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    folders = complete_batches(spark, root)
    if not folders:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(*folders.values()).select(*full.names)


class CarriedState:
    """A one-row state carried between micro-batches, kept per batch."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, initial: dict):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.initial = dict(initial)

    def before(self, batch_id: int) -> dict:
        """The state after ``batch_id - 1``, or the initial one for the first batch."""
        if batch_id == 0:
            return dict(self.initial)
        row = read_batch(self.spark, self.root, batch_id - 1, self.schema).first()
        return {f.name: row[f.name] for f in self.schema.fields}

    def save(self, batch_id: int, values: dict) -> None:
        """Record the state after ``batch_id``."""
        row = self.spark.createDataFrame([tuple(values[f.name] for f in self.schema.fields)], self.schema)
        write_batch_once(row.coalesce(1), self.root, batch_id)


class KeyedTable:
    """A table with one current row for each key, kept by a stream.

    A step writes the rows it changed.  Every ``merge_every`` steps it also writes
    the whole table as a snapshot, so reading the table takes one snapshot and the
    few changes since, however long the stream has run.  A key's row is replaced as
    a whole; one whose ``gone`` column (if there is one) is true is left out.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str], merge_every: int = 8):
        self.spark = spark
        self.changes = os.path.join(root, "changes")
        self.snapshots = os.path.join(root, "snapshots")
        self.schema = schema
        self.keys = keys
        self.merge_every = merge_every

    def before(self, step: int) -> DataFrame:
        """The table as the steps before ``step`` left it."""
        merged = step // self.merge_every * self.merge_every
        rows = None
        if merged:
            rows = read_batch(self.spark, self.snapshots, merged - 1, self.schema).withColumn(BATCH_COLUMN, F.lit(merged - 1))
        for number in range(merged, step):
            changed = read_batch(self.spark, self.changes, number, self.schema).withColumn(BATCH_COLUMN, F.lit(number))
            rows = changed if rows is None else rows.unionByName(changed)
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        values = [c for c in self.schema.names if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("row"))
        table = newest.select(*self.keys, "row.*").select(*self.schema.names)
        return table.where(~F.col("gone")) if "gone" in values else table

    def save(self, step: int, changed: DataFrame) -> None:
        """Record the rows that ``step`` changed."""
        write_batch_once(changed.select(*self.schema.names), self.changes, step)
        if (step + 1) % self.merge_every == 0:
            write_batch_once(self._with_step(step), self.snapshots, step)

    def _with_step(self, step: int) -> DataFrame:
        """The table after ``step``, from the last snapshot before it."""
        own = read_batch(self.spark, self.changes, step, self.schema)
        keys = own.select(*(F.col(k).alias(f"_{k}") for k in self.keys))
        same = F.lit(True)
        for k in self.keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
        table = self.before(step).join(keys, same, "left_anti").unionByName(own)
        return table.where(~F.col("gone")) if "gone" in self.schema.names else table

    def current(self) -> DataFrame:
        """The table after the last complete step."""
        done = complete_batches(self.spark, self.changes)
        return self.before(max(done) + 1) if done else self.before(0)


class SeenIds:
    """The ids that a stream has taken, to tell late first deliveries from repeats."""

    def __init__(self, spark: SparkSession, root: str, column: str = "msg_id"):
        self.spark = spark
        self.root = root
        self.schema = T.StructType([T.StructField(column, T.LongType())])
        self.column = column

    def unseen(self, rows: DataFrame, step: int, highest: int | None) -> DataFrame:
        """``rows`` without those that an earlier step had; ``highest`` is the greatest id so far.

        Only ids up to ``highest`` can be repeats.  Mostly there are few, close to
        each other, and only the stored ids between them are read.
        """
        if highest is None:
            return rows
        column = F.col(self.column)
        low, high = rows.where(column <= highest).agg(F.min(column), F.max(column)).first()
        if low is None:
            return rows
        seen = read_batches(self.spark, self.root, self.schema)
        seen = seen.where((F.col(BATCH_COLUMN) < step) & column.between(low, high)).select(self.column)
        return rows.join(seen, self.column, "left_anti").select(*rows.columns)

    def save(self, step: int, rows: DataFrame) -> None:
        """Record the ids of ``step``."""
        write_batch_once(rows.select(self.column).distinct(), self.root, step)
