"""Fixed schemas of the input tables and of the records derived from them.

Inputs are always read with these schemas, never inferred, so a stream and a
batch over the same folder see the same columns and types.
"""

from pyspark.sql import types as T

TICKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("ts_ms", T.LongType()),
])

MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

FEED_DRAWS = T.StructType([
    T.StructField("draw_id", T.LongType()),
    T.StructField("drawn_at_ms", T.LongType()),
    T.StructField("price", T.IntegerType()),
    T.StructField("delay_ms", T.IntegerType()),
    T.StructField("item_count", T.IntegerType()),
])

TABLE_SCHEMAS = {
    "ticks": TICKS,
    "order_messages": MESSAGES,
    "item_messages": MESSAGES,
    "feed_draws": FEED_DRAWS,
}
