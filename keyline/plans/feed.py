"""Publishing the order and item feeds from random feed draws.

A draw ``(draw_id, drawn_at_ms, price, delay_ms, item_count)`` becomes one
order; its ``item_count`` becomes that many line items.  Order numbers count
draws from 0 in ``draw_id`` order (``s000``, ``s001``, ... unpadded) and item
codes count items across all orders (``i000``, ...).  The order's event time
is back-dated by the drawn delay; items carry the draw time.

Both counters are running counts over the whole table, computed with the
bucketed scan, so no step numbers rows on a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.codes import ITEM_PREFIX, ORDER_PREFIX, sequence_code
from keyline.functions.json_codec import ITEM, ORDER, encode
from keyline.operators.scan import Running, Stretch, bucket_layout, running
from keyline.sources.tables import read_table

# Name every published item carries.
ITEM_NAME = "banana"


def shift_event_time(ts: str, delay: str) -> F.Column:
    """Back-date a time by a delay, both in milliseconds."""
    return F.col(ts) - F.col(delay)


def fan_out(df: DataFrame, count_col: str = "item_count", position_col: str = "position") -> DataFrame:
    """One row per position ``0 .. count-1``; a count of 0 or less gives none.

    The guard matters: ``sequence(0, -1)`` would be ``[0, -1]``.
    """
    positions = F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))
    return df.where(F.col(count_col) > 0).select("*", positions.alias(position_col))


def numbered_draws(
    draws: DataFrame, width: int | list[Stretch] | None = None, *, order_offset: int = 0, item_offset: int = 0
) -> DataFrame:
    """Draws with ``n`` (rank by ``draw_id``) and ``first_item`` (items before it).

    The offsets continue counters from earlier input, as a stream does
    across micro-batches.
    """
    if width is None:
        width = bucket_layout(draws, "draw_id")
    out = running(
        draws,
        "draw_id",
        [
            Running("_n", "count", inclusive=False),
            Running("_items_before", "sum", F.greatest(F.col("item_count"), F.lit(0)), inclusive=False),
        ],
        width=width,
    )
    return out.withColumn("n", (F.col("_n") + F.lit(order_offset)).cast("long")).withColumn(
        "first_item", (F.col("_items_before") + F.lit(item_offset)).cast("long")
    ).drop("_n", "_items_before")


def orders_from_numbered(numbered: DataFrame) -> DataFrame:
    """The order feed rows of numbered draws."""
    order_no = sequence_code(ORDER_PREFIX, "n")
    rows = numbered.select(
        "draw_id",
        order_no.alias("order_no"),
        order_no.alias("store_code"),
        F.col("price").cast("double").alias("price"),
        shift_event_time("drawn_at_ms", "delay_ms").cast("long").alias("ts_ms"),
    )
    return rows.withColumn("value", encode(ORDER))


def items_from_numbered(numbered: DataFrame) -> DataFrame:
    """The item feed rows of numbered draws."""
    fanned = fan_out(numbered.select("draw_id", "drawn_at_ms", "item_count", "n", "first_item"))
    rows = fanned.select(
        "draw_id",
        F.col("position").cast("int").alias("position"),
        sequence_code(ORDER_PREFIX, "n").alias("order_no"),
        sequence_code(ITEM_PREFIX, F.col("first_item") + F.col("position")).alias("item_code"),
        F.lit(ITEM_NAME).alias("name"),
        F.col("drawn_at_ms").alias("ts_ms"),
    )
    return rows.withColumn("value", encode(ITEM))


def order_feed(draws: DataFrame, width: int | list[Stretch] | None = None) -> DataFrame:
    """Order feed: numbered, back-dated and encoded orders, one per draw."""
    return orders_from_numbered(numbered_draws(draws, width))


def item_feed(draws: DataFrame, width: int | list[Stretch] | None = None) -> DataFrame:
    """Item feed: each order fanned out into its items, numbered and encoded."""
    return items_from_numbered(numbered_draws(draws, width))


def item_fanout(draws: DataFrame) -> DataFrame:
    """``(draw_id, position)`` for every item a draw asks for."""
    return fan_out(draws.select("draw_id", "item_count")).select(
        "draw_id", F.col("position").cast("int").alias("position")
    )


# --- (spark, folder) entry points -------------------------------------------

def order_feed_publish_query(spark: SparkSession, folder: str) -> DataFrame:
    return order_feed(read_table(spark, folder, "feed_draws"))


def item_feed_publish_query(spark: SparkSession, folder: str) -> DataFrame:
    return item_feed(read_table(spark, folder, "feed_draws"))


def item_fanout_query(spark: SparkSession, folder: str) -> DataFrame:
    return item_fanout(read_table(spark, folder, "feed_draws"))


# --- Oracle SQL (DuckDB) over a view named ``feed_draws`` -------------------

ITEM_FANOUT_SQL = """
SELECT draw_id, CAST(p AS INTEGER) AS position
FROM feed_draws, range(0, CAST(GREATEST(item_count, 0) AS BIGINT)) t(p)
"""

ORDER_FEED_PUBLISH_SQL = """
SELECT draw_id, order_no, order_no AS store_code, price, ts_ms,
       '{"orderNo":"' || order_no || '","storeCode":"' || order_no || '","price":' ||
       CAST(price AS VARCHAR) || ',"timeStamp":' || CAST(ts_ms AS VARCHAR) || '}' AS value
FROM (
  SELECT draw_id,
         's00' || CAST(ROW_NUMBER() OVER (ORDER BY draw_id) - 1 AS VARCHAR) AS order_no,
         CAST(price AS DOUBLE) AS price,
         drawn_at_ms - delay_ms AS ts_ms
  FROM feed_draws
) t
"""

ITEM_FEED_PUBLISH_SQL = """
SELECT draw_id, position, order_no, item_code, 'banana' AS name, ts_ms,
       '{"orderNo":"' || order_no || '","itemCode":"' || item_code || '","name":"banana","timeStamp":' ||
       CAST(ts_ms AS VARCHAR) || '}' AS value
FROM (
  SELECT f.draw_id, CAST(p AS INTEGER) AS position,
         's00' || CAST(n AS VARCHAR) AS order_no,
         'i00' || CAST(ROW_NUMBER() OVER (ORDER BY f.draw_id, p) - 1 AS VARCHAR) AS item_code,
         drawn_at_ms AS ts_ms
  FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY draw_id) - 1 AS n FROM feed_draws) f,
       range(0, CAST(GREATEST(item_count, 0) AS BIGINT)) t(p)
) t
"""
