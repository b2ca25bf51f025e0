"""What both message logs say together: whole orders, and what was lost on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.codes import ITEM_PREFIX, ORDER_PREFIX
from keyline.functions.json_codec import ITEM, ORDER, Record, decode
from keyline.operators.scan import Running, running
from keyline.plans.messages import ITEM_LOG, ORDER_LOG, kept_condition
from keyline.sources.tables import read_table

NUMBERS_PER_BUCKET = 1 << 20


def _decoded(log: DataFrame, record: Record) -> DataFrame:
    """All deliveries; callers group by what repeated ones have in common."""
    return decode(log.select("msg_id", "value"), record)


def orders_assembled(order_log: DataFrame, item_log: DataFrame) -> DataFrame:
    """One row per order number: its latest order, with all its different items nested.

    The order with the highest ``msg_id`` counts.  Items that are equal in all
    fields are resends and appear once, in order of their first ``msg_id``; an
    order without items has an empty list.  Both logs are reduced before they
    are joined, so resends never multiply.
    """
    latest = (
        _decoded(order_log, ORDER)
        .where(kept_condition())
        .groupBy(F.col("order_no").alias("key"))
        .agg(F.max_by(F.struct("store_code", "price", "ts_ms"), "msg_id").alias("latest"))
    )
    items = (
        _decoded(item_log, ITEM)
        .where(kept_condition())
        .groupBy(F.col("order_no").alias("key"), "item_code", "name", "ts_ms")
        .agg(F.min("msg_id").alias("first_id"))
        .groupBy("key")
        .agg(F.array_sort(F.collect_list(F.struct("first_id", "item_code", "name", "ts_ms"))).alias("items"))
    )
    nested = F.transform("items", lambda i: F.struct(*(i[c].alias(c) for c in ("item_code", "name", "ts_ms"))))
    rows = latest.join(items, "key", "left").select("key", "latest.*", F.coalesce(nested, F.array()).alias("items"))
    return rows.select("key", "store_code", "price", "ts_ms", F.size("items").cast("long").alias("item_count"), "items")


def _arrived(log: DataFrame, record: Record, code: str, prefix: str, feed: str) -> DataFrame:
    """Distinct numbers of a feed's exact codes among accepted messages."""
    digits = F.regexp_extract(code, rf"^{prefix}(0|[1-9][0-9]{{0,17}})\z", 1)
    return (
        _decoded(log, record)
        .where(F.col("error").isNull())
        .select(F.lit(feed).alias("feed"), digits.try_cast("long").alias("n"))
        .where(F.col("n").isNotNull())
        .distinct()
    )


def feed_number_gaps(order_log: DataFrame, item_log: DataFrame) -> DataFrame:
    """Runs of order and item numbers that never arrived, below each feed's highest.

    Producers number orders and items from 0 without gaps, so a hole means lost
    messages.  Numbers are unique and dense, which makes buckets of a fixed width
    even.
    """
    numbers = _arrived(order_log, ORDER, "order_no", ORDER_PREFIX, "order").unionByName(
        _arrived(item_log, ITEM, "item_code", ITEM_PREFIX, "item")
    )
    before = [Running("previous", "max", "n", inclusive=False)]
    seen = running(numbers, "n", before, keys=["feed"], width=NUMBERS_PER_BUCKET)
    first = F.coalesce(F.col("previous"), F.lit(-1)) + 1
    return seen.where(F.col("n") > first).select(
        "feed", first.alias("first_n"), (F.col("n") - 1).alias("last_n"), (F.col("n") - first).alias("missing")
    )


# --- (spark, folder) entry points -------------------------------------------

def orders_assembled_query(spark: SparkSession, folder: str) -> DataFrame:
    return orders_assembled(read_table(spark, folder, ORDER_LOG), read_table(spark, folder, ITEM_LOG))


def feed_number_gaps_query(spark: SparkSession, folder: str) -> DataFrame:
    return feed_number_gaps(read_table(spark, folder, ORDER_LOG), read_table(spark, folder, ITEM_LOG))
