"""The building blocks of the ingest and running-total pipelines, one job each.

These expose single steps for inspection and reuse: the sources as read, the
constant key and the relabel, dropping null order numbers, pairing records
with their order number, and laying keyed records out by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.json_codec import ITEM, ORDER, Record
from keyline.plans.messages import ITEM_LOG, ORDER_LOG, co_locate_by_key, decoded
from keyline.plans.ticks import relabel, tag_constant_key
from keyline.sources.tables import read_table


def drop_null_keys(records: DataFrame) -> DataFrame:
    """Keep accepted records whose order number is not null (empty is kept)."""
    return records.where(F.col("error").isNull() & F.col("order_no").isNotNull())


def key_records(records: DataFrame, record: Record) -> DataFrame:
    """Pair each record with its order number: ``(msg_id, key, record)``.

    ``record`` holds the fields under their wire names.
    """
    fields = [F.col(f.column).alias(f.json_name) for f in record.fields]
    return records.select("msg_id", F.col("order_no").alias("key"), F.struct(*fields).alias("record"))


# --- (spark, folder) entry points -------------------------------------------

def tick_source_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks as the running total reads them: position, value and time."""
    return read_table(spark, folder, "ticks").select("seq", "value", "ts_ms")


def order_source_query(spark: SparkSession, folder: str) -> DataFrame:
    """The order log as received, repeated deliveries included."""
    return read_table(spark, folder, ORDER_LOG).select("msg_id", "value")


def item_source_query(spark: SparkSession, folder: str) -> DataFrame:
    """The item log as received, repeated deliveries included."""
    return read_table(spark, folder, ITEM_LOG).select("msg_id", "value")


def constant_key_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every tick tagged with the key ``'1'``."""
    return tag_constant_key(read_table(spark, folder, "ticks"))


def relabel_passthrough_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks passed through with every key replaced by ``'rs'``."""
    return relabel(tag_constant_key(read_table(spark, folder, "ticks")))


def drop_null_keys_query(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted orders and items with a non-null order number."""
    orders = drop_null_keys(decoded(read_table(spark, folder, ORDER_LOG), ORDER))
    items = drop_null_keys(decoded(read_table(spark, folder, ITEM_LOG), ITEM))
    return orders.select(F.lit("order").alias("kind"), "msg_id", "order_no").unionByName(
        items.select(F.lit("item").alias("kind"), "msg_id", "order_no")
    )


def key_records_query(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted orders with a non-null order number, as ``(key, record)``."""
    orders = drop_null_keys(decoded(read_table(spark, folder, ORDER_LOG), ORDER))
    return key_records(orders, ORDER)


def partition_by_key_query(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed orders laid out by key; rows are unchanged."""
    return co_locate_by_key(key_records_query(spark, folder))
