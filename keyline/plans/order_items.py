"""Orders and their line items, matched by order number.

Both sides are the ingested logs (one row per distinct ``msg_id``, keyed by
order number, compared exactly).  Resent orders or items pair again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.json_codec import ITEM, ORDER
from keyline.operators.joins import interval_join, key_counts, left_join_balanced, rows_without_partner
from keyline.plans.messages import ITEM_LOG, ORDER_LOG, ingested
from keyline.sources.tables import read_table

JOIN_COLUMNS = [
    "order_msg_id", "item_msg_id", "key", "price", "order_ts_ms", "item_code", "name", "item_ts_ms",
]


def order_side(orders: DataFrame) -> DataFrame:
    return orders.select(
        F.col("msg_id").alias("order_msg_id"), "key", "price", F.col("ts_ms").alias("order_ts_ms")
    )


def item_side(items: DataFrame) -> DataFrame:
    return items.select(
        F.col("msg_id").alias("item_msg_id"), "key", "item_code", "name", F.col("ts_ms").alias("item_ts_ms")
    )


def order_item_join(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every order with each of its items; orders without items once, with nulls."""
    return left_join_balanced(order_side(orders), item_side(items), "key").select(*JOIN_COLUMNS)


def order_item_interval_join(
    orders: DataFrame, items: DataFrame, lower_ms: int = 0, upper_ms: int = 5000
) -> DataFrame:
    """As :func:`order_item_join`, counting only items within the time band."""
    return interval_join(
        order_side(orders), item_side(items), "key",
        "order_ts_ms", "item_ts_ms", lower_ms, upper_ms,
    ).select(*JOIN_COLUMNS)


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order rows whose order number no item carries."""
    return rows_without_partner(orders, items, "key").select("msg_id", "key", "price", "ts_ms")


def items_without_order(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Item rows whose order number no ingested order carries."""
    return rows_without_partner(items, orders, "key").select("msg_id", "key", "item_code", "ts_ms")


def items_per_order(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order number: order rows and item rows carrying it."""
    return key_counts(orders, items, "key", "order_rows", "item_rows")


# --- (spark, folder) entry points -------------------------------------------

def _sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    orders = ingested(read_table(spark, folder, ORDER_LOG), ORDER)
    items = ingested(read_table(spark, folder, ITEM_LOG), ITEM)
    return orders, items


def order_item_join_query(spark: SparkSession, folder: str) -> DataFrame:
    return order_item_join(*_sides(spark, folder))


def order_item_interval_join_query(spark: SparkSession, folder: str) -> DataFrame:
    return order_item_interval_join(*_sides(spark, folder), lower_ms=0, upper_ms=5000)


def orders_without_items_query(spark: SparkSession, folder: str) -> DataFrame:
    return orders_without_items(*_sides(spark, folder))


def items_without_order_query(spark: SparkSession, folder: str) -> DataFrame:
    return items_without_order(*_sides(spark, folder))


def items_per_order_query(spark: SparkSession, folder: str) -> DataFrame:
    return items_per_order(*_sides(spark, folder))
