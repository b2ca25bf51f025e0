"""Checkpointed streams over decoded orders: revenue per window, and orders with their items.

Both take the logs in ``msg_id`` order, decode each step once, put rejected messages in
quarantine and drop repeated deliveries.  Late rows are never dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyline.operators.joins import interval_join
from keyline.plans.messages import ITEM_LOG, ORDER_LOG, RECORDS, decoded_messages, kept_condition
from keyline.plans.order_items import JOIN_COLUMNS, item_side, order_side
from keyline.session import new_run_folder
from keyline.streaming import batches
from keyline.streaming.ordered import start_ordered_stream

WINDOW_MS = 3_600_000


def _schema(**columns: str) -> T.StructType:
    return T.StructType([T.StructType().add(name, kind)[0] for name, kind in columns.items()])


REVENUE_SCHEMA = _schema(window_start_ms="long", orders="long", revenue="double")
_ORDERS = _schema(order_msg_id="long", key="string", price="double", order_ts_ms="long")
_ITEMS = _schema(item_msg_id="long", key="string", item_code="string", name="string", item_ts_ms="long")
_PAIRS = T.StructType([{f.name: f for f in [*_ORDERS, *_ITEMS]}[c] for c in JOIN_COLUMNS])
_WATERMARK = _schema(watermark_ms="long")


def _rejected(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNotNull()).select("msg_id", "value", "error")


def _later(*values: int | None) -> int | None:
    return max((v for v in values if v is not None), default=None)


# --- Revenue per window ---------------------------------------------------------

def revenue_per_window(orders: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Orders and their revenue by the window that holds their ``ts_ms``."""
    start = F.try_subtract("ts_ms", F.pmod("ts_ms", F.lit(int(window_ms)).cast("long")))
    return orders.groupBy(start.alias("window_start_ms")).agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue")
    )


def start_order_revenue_stream(
    spark: SparkSession, source: str, sink: str, quarantine: str, checkpoint: str, *,
    window_ms: int = WINDOW_MS, available_now: bool = False, max_files_per_trigger: int | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Keep order count and revenue per event-time window current.

    A step writes the windows that its orders changed; :func:`read_order_revenue`
    reads the current table.
    """
    state = batches.CarriedState(
        spark, os.path.join(checkpoint, "carried"), _schema(max_msg_id="long"), {"max_msg_id": None}
    )
    seen = batches.SeenIds(spark, os.path.join(checkpoint, "seen"))
    table = revenue_table(spark, sink)

    def each_step(new: dict[str, DataFrame], step: int) -> None:
        last = state.before(step)["max_msg_id"]
        fresh = seen.unseen(new[ORDER_LOG].select("msg_id", "value"), step, last)
        decoded = decoded_messages(fresh, RECORDS[ORDER_LOG]).persist()
        try:
            own = revenue_per_window(decoded.where(kept_condition()), window_ms)
            before = table.before(step).join(own.select("window_start_ms"), "window_start_ms", "left_semi")
            both = own.unionByName(before).groupBy("window_start_ms")
            table.save(step, both.agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")))
            batches.write_batch_once(_rejected(decoded), quarantine, step)
            seen.save(step, decoded)
            newest = decoded.agg(F.max("msg_id")).first()[0]
        finally:
            decoded.unpersist()
        state.save(step, {"max_msg_id": _later(last, newest)})

    return start_ordered_stream(spark, source, [ORDER_LOG], each_step, checkpoint, name=name,
                                available_now=available_now, max_files_per_trigger=max_files_per_trigger)


def revenue_table(spark: SparkSession, sink: str) -> batches.KeyedTable:
    """The table that :func:`start_order_revenue_stream` keeps."""
    return batches.KeyedTable(spark, sink, REVENUE_SCHEMA, ["window_start_ms"])


def read_order_revenue(spark: SparkSession, sink: str) -> DataFrame:
    """The current row of every window."""
    return revenue_table(spark, sink).current()


# --- Orders with their items ------------------------------------------------------

def start_order_item_join_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, *,
    lower_ms: int = 0, upper_ms: int = 5000, available_now: bool = False,
    max_files_per_trigger: int | None = None, name: str | None = None,
) -> StreamingQuery:
    """Join orders and items whose times lie within an interval, however late they come.

    ``sink`` receives ``orders``, ``items``, the matching ``pairs``, the
    ``watermark`` and, for each log, ``rejected_<log>``.  A step joins its
    orders with all items so far, and its items with all earlier orders; of the
    stored rows it needs only those whose times are near its own, which Parquet
    statistics select.  Read the result with :func:`read_order_item_join`.
    """
    names = {ORDER_LOG: "order", ITEM_LOG: "item"}
    fields = [f"{n}_{what}" for n in names.values() for what in ("id", "ts")]
    state = batches.CarriedState(
        spark, os.path.join(checkpoint, "carried"), _schema(**dict.fromkeys(fields, "long")), dict.fromkeys(fields)
    )

    def stored(table: str, schema: T.StructType, before: int) -> DataFrame:
        rows = batches.read_batches(spark, os.path.join(sink, table), schema)
        return rows.where(F.col(batches.BATCH_COLUMN) < before).select(*schema.names)

    def near(rows: DataFrame, column: str, times: tuple, below: int, above: int) -> DataFrame:
        if times[0] is None:
            return rows.limit(0)
        least, most = max(times[0] - below, -(2**63)), min(times[1] + above, 2**63 - 1)
        return rows.where(F.col(column).between(least, most))

    seen = {log: batches.SeenIds(spark, os.path.join(checkpoint, f"seen_{log}")) for log in names}

    def each_step(given: dict[str, DataFrame], step: int) -> None:
        now = state.before(step)
        new, times = {}, {}
        for log, side, kind in ((ORDER_LOG, order_side, "order"), (ITEM_LOG, item_side, "item")):
            own = seen[log].unseen(given[log].select("msg_id", "value"), step, now[f"{kind}_id"])
            decoded = decoded_messages(own, RECORDS[log]).persist()
            try:
                kept = side(decoded.where(kept_condition()).withColumn("key", F.col("order_no")))
                batches.write_batch_once(kept, os.path.join(sink, f"{kind}s"), step)
                batches.write_batch_once(_rejected(decoded), os.path.join(sink, f"rejected_{log}"), step)
                seen[log].save(step, decoded)
                ts = F.when(kept_condition(), F.col("ts_ms"))
                newest, *times[kind] = decoded.agg(F.max("msg_id"), F.min(ts), F.max(ts)).first()
            finally:
                decoded.unpersist()
            now[f"{kind}_id"] = _later(now[f"{kind}_id"], newest)
            now[f"{kind}_ts"] = _later(now[f"{kind}_ts"], times[kind][1])
            schema = _ORDERS if kind == "order" else _ITEMS
            new[kind] = batches.read_batch(spark, os.path.join(sink, f"{kind}s"), step, schema)
        items = near(stored("items", _ITEMS, step + 1), "item_ts_ms", times["order"], lower_ms, upper_ms)
        orders = near(stored("orders", _ORDERS, step), "order_ts_ms", times["item"], upper_ms, lower_ms)
        pairs = [
            interval_join(o, i, "key", "order_ts_ms", "item_ts_ms", lower_ms, upper_ms)
            .where(F.col("item_msg_id").isNotNull()).select(*JOIN_COLUMNS)
            for o, i in ((new["order"], items), (orders, new["item"]))
        ]
        batches.write_batch_once(pairs[0].unionByName(pairs[1]), os.path.join(sink, "pairs"), step)
        reached = None if None in (now["order_ts"], now["item_ts"]) else min(now["order_ts"], now["item_ts"])
        watermark = spark.createDataFrame([(reached,)], _WATERMARK).coalesce(1)
        batches.write_batch_once(watermark, os.path.join(sink, "watermark"), step)
        state.save(step, now)

    return start_ordered_stream(spark, source, list(names), each_step, checkpoint, name=name,
                                available_now=available_now, max_files_per_trigger=max_files_per_trigger)


def read_order_item_join(spark: SparkSession, sink: str, upper_ms: int = 5000, *, finished: bool = False) -> DataFrame:
    """All pairs, and orders without one, with null item columns.

    An order appears without items once the watermark (the time both logs have
    reached) passes its interval, or at once where the input is ``finished``.  A
    pair found later takes that row's place.
    """
    pairs = batches.read_batches(spark, os.path.join(sink, "pairs"), _PAIRS).select(*JOIN_COLUMNS)
    orders = batches.read_batches(spark, os.path.join(sink, "orders"), _ORDERS)
    if not finished:
        reached = batches.read_batches(spark, os.path.join(sink, "watermark"), _WATERMARK).agg(F.max("watermark_ms")).first()[0]
        passed = F.lit(False) if reached is None else F.col("order_ts_ms") < max(reached - upper_ms, -(2**63))
        orders = orders.where(passed)
    alone = orders.join(pairs.select("order_msg_id").distinct(), "order_msg_id", "left_anti")
    return pairs.unionByName(alone.select(*_ORDERS.names), allowMissingColumns=True)


# --- Run to completion and read the sink --------------------------------------------

def order_revenue_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "order_revenue_stream")
    sink, quarantine, checkpoint = (os.path.join(run, n) for n in ("sink", "quarantine", "checkpoint"))
    start_order_revenue_stream(spark, folder, sink, quarantine, checkpoint, available_now=True).awaitTermination()
    return read_order_revenue(spark, sink)


def order_item_join_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "order_item_join_stream")
    sink, checkpoint = os.path.join(run, "sink"), os.path.join(run, "checkpoint")
    start_order_item_join_stream(spark, folder, sink, checkpoint, available_now=True).awaitTermination()
    return read_order_item_join(spark, sink, finished=True)
