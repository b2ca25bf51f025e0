"""Streams that take a table's rows in the order of their ids, whatever the times of its files.

Files written in parallel do not end in the order of their rows, and a file stream
orders them by the time they ended.  The streams here therefore follow the files'
*names*.  A micro-batch may name any number of new files.  It is cut into steps by
ids, each with about as many rows as ``files_per_step`` files hold, and the steps are
processed in order, each as a plain DataFrame.

The cuts of a micro-batch are written below the checkpoint before its first step
runs, so a batch that is repeated after a failure is cut the same way.  Steps are
numbered on through all batches; the number takes the place of Spark's batch id in
everything that is stored per step (:mod:`keyline.streaming.batches`).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyline.schemas import TABLE_SCHEMAS
from keyline.sources.tables import FILES_PER_BATCH, stream_file_names
from keyline.streaming.batches import read_batch, write_batch_once

CHECKPOINT_INTERVAL = "5 seconds"
# The column whose order is the order of arrival, of each table.
ORDER_COLUMNS = {"ticks": "seq", "order_messages": "msg_id", "item_messages": "msg_id", "feed_draws": "draw_id"}
_PLAN = T.StructType([
    T.StructField("first_step", T.LongType()),
    T.StructField("steps", T.LongType()),
    T.StructField("cuts", T.MapType(T.StringType(), T.ArrayType(T.LongType()))),
])


def start_query(writer, checkpoint: str, *, name: str | None, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=CHECKPOINT_INTERVAL)
    return writer.start()


def _cuts(rows: DataFrame, column: str, steps: int) -> list[int]:
    """Ids at which the second and later steps begin, for steps of equally many rows."""
    if steps < 2:
        return []
    shares = [i / steps for i in range(1, steps)]
    found = rows.agg(F.percentile_approx(column, shares, 10000)).first()[0]
    # A step ends with the id at its quantile.
    return sorted({int(i) + 1 for i in found or []})


def _step(rows: DataFrame, column: str, cuts: list[int], number: int) -> DataFrame:
    """The rows between two cuts; null ids belong to the first step."""
    if number > len(cuts):
        return rows.limit(0)
    if number < len(cuts):
        before = F.col(column) < cuts[number]
        rows = rows.where(before if number else before | F.col(column).isNull())
    return rows.where(F.col(column) >= cuts[number - 1]) if number else rows


def start_ordered_stream(
    spark: SparkSession,
    source: str,
    tables: list[str],
    each_step: Callable[[dict[str, DataFrame], int], None],
    checkpoint: str,
    *,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Call ``each_step`` with the new rows of each table, in the order of their ids.

    ``each_step`` receives one DataFrame for each table and the number of the step.
    It may be called again for a step that did not end, with the same rows.  A step
    takes about as many rows as ``max_files_per_trigger`` files hold (default: 64).
    Files that overlap are each read by all steps that they have rows for.
    """
    files_per_step = int(max_files_per_trigger or FILES_PER_BATCH)
    plans = os.path.join(checkpoint, "steps")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        paths: dict[str, list[str]] = {t: [] for t in tables}
        for table, path in batch.select("table", "path").collect():
            paths[table].append(path)
        rows = {
            t: spark.read.schema(TABLE_SCHEMAS[t]).parquet(*sorted(p)) if p else spark.createDataFrame([], TABLE_SCHEMAS[t])
            for t, p in paths.items()
        }
        cuts = {t: _cuts(rows[t], ORDER_COLUMNS[t], -(-len(paths[t]) // files_per_step)) for t in tables}
        first = 0
        if batch_id:
            before = read_batch(spark, plans, batch_id - 1, _PLAN).first()
            first = before.first_step + before.steps
        plan = (first, 1 + max(map(len, cuts.values())), cuts)
        write_batch_once(spark.createDataFrame([plan], _PLAN).coalesce(1), plans, batch_id)
        # Where the batch is repeated, the first attempt's cuts hold.
        plan = read_batch(spark, plans, batch_id, _PLAN).first()
        for number in range(plan.steps):
            step = {t: _step(rows[t], ORDER_COLUMNS[t], plan.cuts[t], number) for t in tables}
            each_step(step, plan.first_step + number)

    names = None
    for table in tables:
        own = stream_file_names(spark, source, table).select(F.lit(table).alias("table"), "path")
        names = own if names is None else names.unionByName(own)
    return start_query(names.writeStream.foreachBatch(each_batch), os.path.join(checkpoint, "query"),
                       name=name, available_now=available_now)
