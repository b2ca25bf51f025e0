"""Checkpointed streaming jobs over the tick stream, the message logs and the feed.

Every job takes its table's rows in the order of their ids
(:mod:`keyline.streaming.ordered`), checkpoints to a caller-given folder (kept when the
query stops, so a restart on the same folder resumes with nothing lost or repeated),
and writes to a folder sink.  The default trigger looks for new files every 5 seconds;
``available_now`` processes what is there and stops.

Each step runs through the same distributed plans as the batch jobs, so a key with a
third of all rows is spread over many tasks here too.  What a step needs of the earlier
ones is carried on: one row for jobs over the whole input (a total, a counter, a
greatest time), and one row for each key in a :class:`~keyline.streaming.batches.KeyedTable`
for jobs by key.  :func:`checkpointed_run` runs any other streaming pipeline.

The ``*_stream_query`` functions run a job to completion over a folder of
tables in a new folder below ``spark.checkpoint.dir`` and return what the sink
holds.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyline.functions.json_codec import Record
from keyline.plans import feed as feed_plans
from keyline.plans import messages as message_plans
from keyline.plans import ticks as tick_plans
from keyline.session import new_run_folder, use_rocksdb_state
from keyline.streaming.batches import CarriedState, KeyedTable, SeenIds, read_batch, read_batches, write_batch_once
from keyline.streaming.ordered import start_ordered_stream, start_query

QUERY_NAME = "job"

RUNNING_TOTAL_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("total", T.LongType()),
    T.StructField("first_ts_ms", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
])
TICK_OUT_OF_ORDER_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("max_seen_ms", T.LongType()),
    T.StructField("watermark_ms", T.LongType()),
    T.StructField("out_of_order", T.BooleanType()),
])
ACCUMULATOR_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("total", T.LongType()),
    T.StructField("last_ts_ms", T.LongType()),
])
KEYED_TOTAL_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("total", T.LongType()),
    T.StructField("first_ts_ms", T.LongType()),
])
KEYED_TIME_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("max_ts_ms", T.LongType()),
])
OUT_OF_ORDER_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("max_seen_ms", T.LongType()),
    T.StructField("out_of_order", T.BooleanType()),
])
SESSION_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("ticks", T.LongType()),
    T.StructField("total", T.LongType()),
])
REJECT_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("error", T.StringType()),
])
ORDER_FEED_SCHEMA = T.StructType([
    T.StructField("draw_id", T.LongType()),
    T.StructField("order_no", T.StringType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("value", T.StringType()),
])
ITEM_FEED_SCHEMA = T.StructType([
    T.StructField("draw_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("order_no", T.StringType()),
    T.StructField("item_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("value", T.StringType()),
])


def _ingest_schema(record: Record) -> T.StructType:
    kinds = {"order_no": T.StringType(), "store_code": T.StringType(), "item_code": T.StringType(),
             "name": T.StringType(), "price": T.DoubleType(), "ts_ms": T.LongType()}
    return T.StructType([
        T.StructField("msg_id", T.LongType()),
        T.StructField("key", T.StringType()),
        *[T.StructField(c, kinds[c]) for c in record.columns],
        T.StructField("event_time", T.TimestampType()),
        T.StructField("out_of_order", T.BooleanType()),
    ])


def checkpointed_run(
    spark: SparkSession,
    pipeline: Callable[[SparkSession], DataFrame],
    sink: str,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    output_mode: str = "append",
    name: str | None = QUERY_NAME,
    available_now: bool = False,
    state_in_rocksdb: bool = True,
) -> StreamingQuery:
    """Run a user's streaming pipeline into a folder sink, checkpointed.

    ``pipeline`` builds the streaming DataFrame from the session.  State
    lives in RocksDB with changelog checkpointing (unless turned off), the
    checkpoint is kept when the query stops so that a restart on it resumes
    exactly where it ended, and the file sink commits each micro-batch once.
    """
    if state_in_rocksdb:
        use_rocksdb_state(spark)
    stream = pipeline(spark)
    writer = stream.writeStream.outputMode(output_mode).format(fmt).option("path", sink)
    return start_query(writer, checkpoint, name=name, available_now=available_now)


# --- Tick streams -------------------------------------------------------------

def start_running_total_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, *,
    available_now: bool = False, max_files_per_trigger: int | None = None, name: str = QUERY_NAME,
    lines_sink: str | None = None,
) -> StreamingQuery:
    """The flagship running total as a stream: one row per tick into ``sink``.

    With ``lines_sink``, each step also prints its ticks' lines
    ``(rs,<total>,<first time>)`` as text, in ``seq`` order, into its own
    folder there.  The carried state is the total so far and the
    first tick's time.
    """
    state = CarriedState(
        spark, os.path.join(checkpoint, "carried"),
        T.StructType([T.StructField("total", T.LongType()), T.StructField("first_ts_ms", T.LongType())]),
        {"total": 0, "first_ts_ms": None},
    )

    def each_step(new: dict[str, DataFrame], step: int) -> None:
        ticks = new["ticks"].persist()
        try:
            before = state.before(step)
            out = tick_plans.running_total(
                ticks, prior_total=before["total"], prior_first_ts_ms=before["first_ts_ms"]
            )
            write_batch_once(out, sink, step)
            if lines_sink is not None:
                lines = tick_plans.running_total_lines(read_batch(spark, sink, step, RUNNING_TOTAL_SCHEMA))
                lines = lines.repartitionByRange("seq").sortWithinPartitions("seq")
                write_batch_once(lines.select(F.col("line").alias("value")), lines_sink, step, fmt="text")
            total, first = ticks.agg(F.sum("value"), F.min_by("ts_ms", "seq")).first()
        finally:
            ticks.unpersist()
        state.save(step, {
            "total": int(before["total"]) + int(total or 0),
            "first_ts_ms": before["first_ts_ms"] if before["first_ts_ms"] is not None else first,
        })

    return start_ordered_stream(spark, source, ["ticks"], each_step, checkpoint, name=name,
                                available_now=available_now, max_files_per_trigger=max_files_per_trigger)


def start_tick_out_of_order_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, *,
    available_now: bool = False, max_files_per_trigger: int | None = None, name: str | None = None,
) -> StreamingQuery:
    """The ascending-time check as a stream; the greatest time seen carries over."""
    state = CarriedState(
        spark, os.path.join(checkpoint, "carried"),
        T.StructType([T.StructField("max_ts_ms", T.LongType())]), {"max_ts_ms": None},
    )

    def each_step(new: dict[str, DataFrame], step: int) -> None:
        ticks = new["ticks"].select("seq", "ts_ms").persist()
        try:
            before = state.before(step)
            out = tick_plans.tick_out_of_order(ticks, prior_max_ms=before["max_ts_ms"])
            write_batch_once(out, sink, step)
            (batch_max,) = ticks.agg(F.max("ts_ms")).first()
        finally:
            ticks.unpersist()
        values = [v for v in (before["max_ts_ms"], batch_max) if v is not None]
        state.save(step, {"max_ts_ms": max(values) if values else None})

    return start_ordered_stream(spark, source, ["ticks"], each_step, checkpoint, name=name,
                                available_now=available_now, max_files_per_trigger=max_files_per_trigger)


def _of_touched_keys(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The stored rows of keys that ``rows`` have; null keys are one key."""
    touched = rows.select(F.col("key").alias("_key")).distinct()
    return stored.join(touched, F.col("key").eqNullSafe(F.col("_key")), "left_semi")


def accumulator_table(spark: SparkSession, sink: str) -> KeyedTable:
    """The table that :func:`start_keyed_accumulator_stream` keeps."""
    return KeyedTable(spark, sink, ACCUMULATOR_SCHEMA, ["key"])


def start_keyed_accumulator_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, *,
    available_now: bool = False, max_files_per_trigger: int | None = None, name: str | None = None,
) -> StreamingQuery:
    """Per-key accumulator state, writing only the keys that a step changed.

    Read the current table with ``accumulator_table(spark, sink).current()``.
    """
    table = accumulator_table(spark, sink)

    def each_step(new: dict[str, DataFrame], step: int) -> None:
        changed = tick_plans.keyed_accumulator(new["ticks"]).persist()
        try:
            before = _of_touched_keys(table.before(step), changed).withColumn("age", F.lit(1))
            both = before.unionByName(changed.withColumn("age", F.lit(0)))
            table.save(step, both.groupBy("key").agg(
                F.sum("total").alias("total"), F.min_by("last_ts_ms", "age").alias("last_ts_ms")
            ))
        finally:
            changed.unpersist()

    return start_ordered_stream(spark, source, ["ticks"], each_step, checkpoint, name=name,
                                available_now=available_now, max_files_per_trigger=max_files_per_trigger)


def start_keyed_rolling_sum_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, *,
    available_now: bool = False, max_files_per_trigger: int | None = None, name: str | None = None,
) -> StreamingQuery:
    """Per-key running sums as a stream, one row per tick; each key's total carries over."""
    totals = KeyedTable(spark, os.path.join(checkpoint, "totals"), KEYED_TOTAL_SCHEMA, ["key"])

    def each_step(new: dict[str, DataFrame], step: int) -> None:
        ticks = new["ticks"].persist()
        try:
            before = _of_touched_keys(totals.before(step), ticks).persist()
            write_batch_once(tick_plans.keyed_rolling_sum(ticks, earlier=before), sink, step)
            own = ticks.groupBy("key").agg(F.sum("value").alias("total"), F.min_by("ts_ms", "seq").alias("first_ts_ms"))
            both = before.withColumn("age", F.lit(0)).unionByName(own.withColumn("age", F.lit(1)))
            totals.save(step, both.groupBy("key").agg(
                F.sum("total").alias("total"), F.min_by("first_ts_ms", "age").alias("first_ts_ms")
            ))
            before.unpersist()
        finally:
            ticks.unpersist()

    return start_ordered_stream(spark, source, ["ticks"], each_step, checkpoint, name=name,
                                available_now=available_now, max_files_per_trigger=max_files_per_trigger)


def start_keyed_out_of_order_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, *,
    available_now: bool = False, max_files_per_trigger: int | None = None, name: str | None = None,
) -> StreamingQuery:
    """The per-key ascending-time check as a stream; each key's greatest time carries over."""
    times = KeyedTable(spark, os.path.join(checkpoint, "times"), KEYED_TIME_SCHEMA, ["key"])

    def each_step(new: dict[str, DataFrame], step: int) -> None:
        ticks = new["ticks"].select("seq", "key", "ts_ms").persist()
        try:
            before = _of_touched_keys(times.before(step), ticks).persist()
            write_batch_once(tick_plans.keyed_out_of_order(ticks, earlier=before), sink, step)
            both = before.unionByName(ticks.select("key", F.col("ts_ms").alias("max_ts_ms")))
            times.save(step, both.groupBy("key").agg(F.max("max_ts_ms").alias("max_ts_ms")))
            before.unpersist()
        finally:
            ticks.unpersist()

    return start_ordered_stream(spark, source, ["ticks"], each_step, checkpoint, name=name,
                                available_now=available_now, max_files_per_trigger=max_files_per_trigger)


def sessions_table(spark: SparkSession, sink: str) -> KeyedTable:
    """The table that :func:`start_tick_sessions_stream` keeps; merged sessions are ``gone``."""
    schema = T.StructType([*SESSION_SCHEMA.fields, T.StructField("gone", T.BooleanType())])
    return KeyedTable(spark, sink, schema, ["key", "start_ms"])


def start_tick_sessions_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, *, gap_ms: int = tick_plans.SESSION_GAP_MS,
    available_now: bool = False, max_files_per_trigger: int | None = None, name: str | None = None,
) -> StreamingQuery:
    """Keep each key's sessions, split where it falls silent for more than ``gap_ms``.

    A late tick may extend a session or merge two.  A step reads the stored
    sessions of its keys that its ticks could touch, and writes what became of
    them.  Read the current table with :func:`read_tick_sessions`.
    """
    table = sessions_table(spark, sink)

    def each_step(new: dict[str, DataFrame], step: int) -> None:
        pieces = tick_plans.tick_sessions(new["ticks"], gap_ms).persist()
        reach = pieces.groupBy(F.col("key").alias("_key")).agg(
            (F.min("start_ms") - gap_ms).alias("low"), (F.max("end_ms") + gap_ms).alias("high")
        )
        near = F.col("key").eqNullSafe(F.col("_key")) & (F.col("end_ms") >= F.col("low")) & (F.col("start_ms") <= F.col("high"))
        before = table.before(step).drop("gone").join(reach, near, "left_semi").persist()
        try:
            merged = tick_plans.merged_sessions(before.unionByName(pieces), gap_ms).withColumn("gone", F.lit(False))
            old = before.withColumn("gone", F.lit(True))
            # One row for each start: the merged session where there is one.
            rows = merged.unionByName(old).groupBy("key", "start_ms").agg(
                F.min_by(F.struct("end_ms", "ticks", "total", "gone"), "gone").alias("row")
            )
            table.save(step, rows.select("key", "start_ms", "row.*"))
        finally:
            before.unpersist()
            pieces.unpersist()

    return start_ordered_stream(spark, source, ["ticks"], each_step, checkpoint, name=name,
                                available_now=available_now, max_files_per_trigger=max_files_per_trigger)


def read_tick_sessions(spark: SparkSession, sink: str) -> DataFrame:
    """The sessions after the last complete step."""
    return sessions_table(spark, sink).current().select(*SESSION_SCHEMA.names)


# --- Message ingest streams ----------------------------------------------------

def start_ingest_stream(
    spark: SparkSession, log: str, source: str, sink: str, quarantine: str, checkpoint: str, *,
    available_now: bool = False, max_files_per_trigger: int | None = None, name: str | None = None,
) -> StreamingQuery:
    """Ingest of ``order_messages`` or ``item_messages`` as a stream with quarantine.

    Repeated deliveries are dropped, while a first delivery that comes late is
    kept: the ids taken so far are stored below the checkpoint.  Carried on are the
    greatest id and the greatest kept event time.
    """
    record = message_plans.RECORDS[log]
    state = CarriedState(
        spark, os.path.join(checkpoint, "carried"),
        T.StructType([T.StructField("max_msg_id", T.LongType()), T.StructField("max_ts_ms", T.LongType())]),
        {"max_msg_id": None, "max_ts_ms": None},
    )
    seen = SeenIds(spark, os.path.join(checkpoint, "seen"))

    def each_step(new: dict[str, DataFrame], step: int) -> None:
        before = state.before(step)
        fresh = seen.unseen(new[log].select("msg_id", "value"), step, before["max_msg_id"])
        # Decode the step once; the keyed rows, the quarantine and what is
        # carried on are all read from it.
        decoded = message_plans.decoded_messages(fresh, record).persist()
        try:
            kept = message_plans.ingest_decoded(decoded, record, prior_max_ts_ms=before["max_ts_ms"])
            write_batch_once(kept, sink, step)
            rejected = decoded.where(F.col("error").isNotNull()).select("msg_id", "value", "error")
            write_batch_once(rejected, quarantine, step)
            seen.save(step, decoded)
            max_id, max_ts = decoded.agg(
                F.max("msg_id"), F.max(F.when(message_plans.kept_condition(), F.col("ts_ms")))
            ).first()
        finally:
            decoded.unpersist()
        ids = [v for v in (before["max_msg_id"], max_id) if v is not None]
        times = [v for v in (before["max_ts_ms"], max_ts) if v is not None]
        state.save(step, {"max_msg_id": max(ids, default=None), "max_ts_ms": max(times, default=None)})

    return start_ordered_stream(spark, source, [log], each_step, checkpoint, name=name,
                                available_now=available_now, max_files_per_trigger=max_files_per_trigger)


# --- Feed publishing streams ---------------------------------------------------

def start_feed_publish_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, *, items: bool,
    available_now: bool = False, max_files_per_trigger: int | None = None, name: str | None = None,
) -> StreamingQuery:
    """Publish the order feed (or, with ``items=True``, the item feed) as a stream.

    Each step writes its rows to ``<sink>/rows`` and its messages as JSON
    text lines to ``<sink>/messages``.  The order and item counters carry
    over batches and restarts.
    """
    state = CarriedState(
        spark, os.path.join(checkpoint, "carried"),
        T.StructType([T.StructField("orders", T.LongType()), T.StructField("items", T.LongType())]),
        {"orders": 0, "items": 0},
    )

    def each_step(new: dict[str, DataFrame], step: int) -> None:
        draws = new["feed_draws"]
        before = state.before(step)
        numbered = feed_plans.numbered_draws(
            draws, order_offset=before["orders"], item_offset=before["items"]
        )
        if items:
            rows = feed_plans.items_from_numbered(numbered)
        else:
            rows = feed_plans.orders_from_numbered(numbered)
        rows = rows.persist()
        try:
            write_batch_once(rows, os.path.join(sink, "rows"), step)
            write_batch_once(rows.select("value"), os.path.join(sink, "messages"), step, fmt="text")
        finally:
            rows.unpersist()
        n, k = draws.agg(F.count(F.lit(1)), F.sum(F.greatest(F.col("item_count"), F.lit(0)))).first()
        state.save(step, {
            "orders": int(before["orders"]) + int(n or 0),
            "items": int(before["items"]) + int(k or 0),
        })

    return start_ordered_stream(spark, source, ["feed_draws"], each_step, checkpoint, name=name,
                                available_now=available_now, max_files_per_trigger=max_files_per_trigger)


# --- Run to completion and read the sink ----------------------------------------

def _run(spark: SparkSession, job: str):
    run = new_run_folder(spark, job)
    return os.path.join(run, "sink"), os.path.join(run, "checkpoint"), run


def _rows(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    return read_batches(spark, sink, schema).select(*schema.names)


def running_total_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    sink, ckpt, _ = _run(spark, "running_total_stream")
    start_running_total_stream(spark, folder, sink, ckpt, available_now=True).awaitTermination()
    return _rows(spark, sink, RUNNING_TOTAL_SCHEMA)


def tick_out_of_order_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    sink, ckpt, _ = _run(spark, "tick_out_of_order_stream")
    start_tick_out_of_order_stream(spark, folder, sink, ckpt, available_now=True).awaitTermination()
    return _rows(spark, sink, TICK_OUT_OF_ORDER_SCHEMA)


def keyed_accumulator_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    sink, ckpt, _ = _run(spark, "keyed_accumulator_stream")
    start_keyed_accumulator_stream(spark, folder, sink, ckpt, available_now=True).awaitTermination()
    return accumulator_table(spark, sink).current()


def tick_sessions_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    sink, ckpt, _ = _run(spark, "tick_sessions_stream")
    start_tick_sessions_stream(spark, folder, sink, ckpt, available_now=True).awaitTermination()
    return read_tick_sessions(spark, sink)


def keyed_rolling_sum_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    sink, ckpt, _ = _run(spark, "keyed_rolling_sum_stream")
    start_keyed_rolling_sum_stream(spark, folder, sink, ckpt, available_now=True).awaitTermination()
    return _rows(spark, sink, RUNNING_TOTAL_SCHEMA)


def keyed_out_of_order_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    sink, ckpt, _ = _run(spark, "keyed_out_of_order_stream")
    start_keyed_out_of_order_stream(spark, folder, sink, ckpt, available_now=True).awaitTermination()
    return _rows(spark, sink, OUT_OF_ORDER_SCHEMA)


def _ingest_stream_query(spark: SparkSession, folder: str, log: str) -> DataFrame:
    sink, ckpt, run = _run(spark, f"{log}_ingest_stream")
    quarantine = os.path.join(run, "quarantine")
    start_ingest_stream(spark, log, folder, sink, quarantine, ckpt, available_now=True).awaitTermination()
    return _rows(spark, sink, _ingest_schema(message_plans.RECORDS[log]))


def order_ingest_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_stream_query(spark, folder, message_plans.ORDER_LOG)


def item_ingest_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_stream_query(spark, folder, message_plans.ITEM_LOG)


def order_feed_publish_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    sink, ckpt, _ = _run(spark, "order_feed_publish_stream")
    start_feed_publish_stream(spark, folder, sink, ckpt, items=False, available_now=True).awaitTermination()
    return _rows(spark, os.path.join(sink, "rows"), ORDER_FEED_SCHEMA)


def item_feed_publish_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    sink, ckpt, _ = _run(spark, "item_feed_publish_stream")
    start_feed_publish_stream(spark, folder, sink, ckpt, items=True, available_now=True).awaitTermination()
    return _rows(spark, os.path.join(sink, "rows"), ITEM_FEED_SCHEMA)


