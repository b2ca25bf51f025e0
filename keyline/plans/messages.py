"""Jobs over the order and item message logs.

A log row is ``(msg_id, received_at, value)``.  A row may be delivered twice
with the same ``msg_id`` (the copies are identical), so every job counts one
row per ``msg_id``; a resend under a new ``msg_id`` is a separate message.

* decode: every distinct message, typed fields or the reason it was rejected;
* rejects: the quarantine of rejected messages, with their original text;
* ingest: accepted messages with a non-null order number, keyed by it, with
  event time and an out-of-order flag judged in ``msg_id`` order;
* strict ingest: ingest that fails the job on any rejected message;
* encode / render: the wire form and the display form of the records;
* order revenue: running total of order prices in log order.

Orders and items share every function and differ only by their
:class:`~keyline.functions.json_codec.Record`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.functions.event_time import with_ascending_event_time
from keyline.functions.json_codec import ITEM, ORDER, Record, decode, encode
from keyline.operators.scan import BUCKET, Running, Stretch, bucket_layout, running, with_bucket
from keyline.sinks.files import write_keyed_table, write_table, write_text_lines
from keyline.sources.tables import read_table

ORDER_LOG = "order_messages"
ITEM_LOG = "item_messages"

RECORDS = {ORDER_LOG: ORDER, ITEM_LOG: ITEM}

# Display forms of decoded records: an order shows only its number, an item
# all four fields (strings as decoded, null as "null").
ORDER_DISPLAY_PREFIX = "order -> order No is: "
ITEM_DISPLAY_FORMAT = "Item(orderNo=%s, itemCode=%s, name=%s, timeStamp=%d)"


def decoded_messages(log: DataFrame, record: Record) -> DataFrame:
    """Distinct messages with their typed fields, ``error`` and rejected text.

    Messages are decoded where they are read, before any shuffle.  The
    de-duplication by ``msg_id`` then shuffles the compact decoded columns;
    ``value`` keeps the original text only on rejected messages (the
    quarantine needs it) and is null otherwise.  Copies of one ``msg_id``
    decode identically, so a distinct over the row keeps exactly one, as a
    hash aggregate combined map-side.
    """
    dec = decode(log.select("msg_id", "value"), record)
    text = F.when(F.col("error").isNotNull(), F.col("value"))
    return dec.select("msg_id", text.alias("value"), *record.columns, "error").distinct()


def kept_condition() -> Column:
    """Accepted and with a non-null order number: the rows ingest keeps."""
    return F.col("error").isNull() & F.col("order_no").isNotNull()


def decoded(log: DataFrame, record: Record) -> DataFrame:
    """Every distinct message with its typed fields and ``error``."""
    return decoded_messages(log, record).select("msg_id", *record.columns, "error")


def rejects(log: DataFrame, record: Record) -> DataFrame:
    """The quarantine: rejected messages with their stored text and reason."""
    return (
        decoded_messages(log, record)
        .where(F.col("error").isNotNull())
        .select("msg_id", "value", "error")
    )


def _keyed(df: DataFrame, record: Record) -> DataFrame:
    """Key accepted records by order number; null order numbers drop out."""
    return df.where(kept_condition()).select(
        "msg_id", F.col("order_no").alias("key"), *record.columns
    )


def ingested(log: DataFrame, record: Record) -> DataFrame:
    """Accepted, keyed records, one per ``msg_id``, without the time check.

    The input to joins and counts, which do not need the out-of-order flag.
    """
    return _keyed(decoded(log, record), record)


def _kept_in_buckets(log: DataFrame, record: Record, width: int | list[Stretch], *, strict: bool) -> DataFrame:
    """Decoded, kept rows de-duplicated inside ``msg_id`` buckets.

    Decoding runs in the scan's tasks, before any shuffle, and only the kept
    decoded rows are shuffled.  The shuffle by bucket serves both the
    de-duplication and the in-bucket window of the running maximum, and the
    bucket totals are taken from the same shuffled rows, so every message is
    decoded once.
    """
    log = log.select("msg_id", "value")
    dec = decode(with_bucket(log, "msg_id", width), record)
    if strict:
        failure = F.raise_error(
            F.concat(
                F.lit(f"rejected {record.name} message msg_id="),
                F.col("msg_id").cast("string"),
                F.lit(": "),
                F.col("error"),
            )
        )
        keep = F.when(F.col("error").isNotNull(), failure.cast("boolean")).otherwise(
            F.col("order_no").isNotNull()
        )
    else:
        keep = kept_condition()
    kept = dec.where(keep).select(
        "msg_id", F.col("order_no").alias("key"), *record.columns, BUCKET
    )
    # Copies of a msg_id decode identically, so a distinct over the row is a
    # de-duplication by msg_id; after the repartition it needs no shuffle.
    return kept.repartition(BUCKET).distinct()


def ingest(
    log: DataFrame, record: Record, *, strict: bool = False, width: int | list[Stretch] | None = None
) -> DataFrame:
    """The ingest job: decode, drop null order numbers, key, event time.

    ``out_of_order`` is true when ``ts_ms`` is below the greatest ``ts_ms``
    of kept rows with a lower ``msg_id``; late rows are kept.  With
    ``strict=True`` any rejected message fails the job, naming its ``msg_id``.
    """
    if width is None:
        width = bucket_layout(log, "msg_id")
    kept = _kept_in_buckets(log, record, width, strict=strict)
    flagged = running(
        kept, "msg_id", [Running("prev_max_ms", "max", "ts_ms", inclusive=False)]
    )
    return _timed(flagged, record, None)


def _timed(flagged: DataFrame, record: Record, prior_max_ts_ms: int | None) -> DataFrame:
    prev = F.col("prev_max_ms")
    if prior_max_ts_ms is not None:
        prev = F.greatest(prev, F.lit(int(prior_max_ts_ms)).cast("long"))
    timed = with_ascending_event_time(flagged)
    return timed.select(
        "msg_id",
        "key",
        *record.columns,
        "event_time",
        F.coalesce(F.col("ts_ms") < prev, F.lit(False)).alias("out_of_order"),
    )


def ingest_decoded(
    decoded_rows: DataFrame,
    record: Record,
    *,
    width: int | list[Stretch] | None = None,
    prior_max_ts_ms: int | None = None,
) -> DataFrame:
    """Ingest rows from messages already decoded by :func:`decoded_messages`.

    For a caller that decodes once and uses the result several times, such
    as a micro-batch writing both the keyed rows and the quarantine.
    """
    if width is None:
        width = bucket_layout(decoded_rows, "msg_id")
    kept = decoded_rows.where(kept_condition()).select(
        "msg_id", F.col("order_no").alias("key"), *record.columns
    )
    flagged = running(
        kept, "msg_id", [Running("prev_max_ms", "max", "ts_ms", inclusive=False)], width=width
    )
    return _timed(flagged, record, prior_max_ts_ms)


def co_locate_by_key(df: DataFrame) -> DataFrame:
    """Lay rows out by key for a keyed table.

    A rebalance on ``key``: rows of one key land in the same partition, while
    adaptive execution splits a partition made large by a hot key and merges
    small ones, so no single task receives a hot key whole.
    """
    return df.hint("rebalance", "key")


def encoded(log: DataFrame, record: Record) -> DataFrame:
    """Ingested records published in the wire format, one message per row."""
    rows = ingested(log, record)
    return rows.select("msg_id", encode(record).alias("value"))


def rendered_orders(log: DataFrame) -> DataFrame:
    """Display line of every accepted order: only its order number."""
    rows = decoded(log, ORDER).where(F.col("error").isNull())
    line = F.concat(F.lit(ORDER_DISPLAY_PREFIX), F.coalesce("order_no", F.lit("null")))
    return rows.select("msg_id", line.alias("line"))


def rendered_items(log: DataFrame) -> DataFrame:
    """Display line of every accepted item, listing all four fields."""
    rows = decoded(log, ITEM).where(F.col("error").isNull())
    line = F.format_string(ITEM_DISPLAY_FORMAT, "order_no", "item_code", "name", "ts_ms")
    return rows.select("msg_id", line.alias("line"))


def order_revenue_running_total(log: DataFrame, width: int | list[Stretch] | None = None) -> DataFrame:
    """Running total of order prices over ingested orders in ``msg_id`` order."""
    if width is None:
        width = bucket_layout(log, "msg_id")
    kept = _kept_in_buckets(log, ORDER, width, strict=False)
    out = running(
        kept,
        "msg_id",
        [Running("total_price", "sum", "price"), Running("first_ts_ms", "first", "ts_ms")],
    )
    return out.select(
        "msg_id", F.col("total_price").cast("double").alias("total_price"), "first_ts_ms"
    )


def ingest_job(
    log: DataFrame,
    record: Record,
    table: str,
    quarantine: str,
    *,
    mode: str = "errorifexists",
) -> None:
    """The batch ingest job: keyed records to ``table``, rejects to ``quarantine``.

    Bad input never stops ingest; it lands in the quarantine with its reason.
    The log is decoded once, into the session's checkpoint folder, and both
    tables are written from there.
    """
    messages = decoded_messages(log, record).checkpoint()
    rejected = messages.where(F.col("error").isNotNull()).select("msg_id", "value", "error")
    write_table(rejected, quarantine, mode=mode)
    write_keyed_table(ingest_decoded(messages, record), table, mode=mode)


def publish_job(log: DataFrame, record: Record, folder: str, *, mode: str = "errorifexists") -> None:
    """Publish ingested records as JSON text lines to ``folder``, in log order."""
    write_text_lines(encoded(log, record), folder, line_col="value", order_col="msg_id", mode=mode)


def rejects_summary(order_log: DataFrame, item_log: DataFrame) -> DataFrame:
    """Quarantine monitoring: per log and reason, how many distinct messages
    were rejected and the first and last ``msg_id`` among them."""
    parts = [
        rejects(order_log, ORDER).withColumn("log", F.lit(ORDER_LOG)),
        rejects(item_log, ITEM).withColumn("log", F.lit(ITEM_LOG)),
    ]
    rows = parts[0].unionByName(parts[1])
    return rows.groupBy("log", "error").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_id").alias("first_msg_id"),
        F.max("msg_id").alias("last_msg_id"),
    )


HOUR_MS = 3_600_000


def arrival_delays(log: DataFrame, record: Record) -> DataFrame:
    """Per hour of arrival, how long kept messages took from their event time.

    Columns: ``hour_start_ms``, ``messages``, ``untimed`` (time 0, which has no delay),
    and of the delays the exact ``median_ms``, ``p99_ms`` and ``max_ms``.  Equal delays of an
    hour are counted together before they are ordered.
    """
    dec = decode(log.select("msg_id", "received_at", "value"), record).where(kept_condition())
    arrived = F.floor(F.unix_micros("received_at") / 1000)
    hour = arrived - F.pmod(arrived, F.lit(HOUR_MS))
    delay = F.when(F.col("ts_ms") != 0, arrived - F.col("ts_ms"))
    once = dec.select("msg_id", hour.alias("hour_start_ms"), delay.alias("delay")).distinct()
    counts = once.groupBy("hour_start_ms", "delay").agg(F.count("*").alias("n"))
    by_delay = Window.partitionBy("hour_start_ms").orderBy("delay")
    timed = F.when(F.col("delay").isNotNull(), F.col("n"))
    ranked = counts.withColumn("upto", F.sum(timed).over(by_delay)).withColumn(
        "timed", F.sum(timed).over(Window.partitionBy("hour_start_ms"))
    )
    reached = lambda percent: F.min(F.when(100 * F.col("upto") >= percent * F.col("timed"), F.col("delay")))
    return ranked.groupBy("hour_start_ms").agg(
        F.sum("n").alias("messages"),
        F.sum(F.when(F.col("delay").isNull(), F.col("n")).otherwise(0)).alias("untimed"),
        reached(50).alias("median_ms"),
        reached(99).alias("p99_ms"),
        F.max("delay").alias("max_ms"),
    )


# --- (spark, folder) entry points -------------------------------------------

def _log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def order_decode_query(spark: SparkSession, folder: str) -> DataFrame:
    return decoded(_log(spark, folder, ORDER_LOG), ORDER)


def item_decode_query(spark: SparkSession, folder: str) -> DataFrame:
    return decoded(_log(spark, folder, ITEM_LOG), ITEM)


def order_rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    return rejects(_log(spark, folder, ORDER_LOG), ORDER)


def item_rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    return rejects(_log(spark, folder, ITEM_LOG), ITEM)


def order_ingest_query(spark: SparkSession, folder: str) -> DataFrame:
    return co_locate_by_key(ingest(_log(spark, folder, ORDER_LOG), ORDER))


def item_ingest_query(spark: SparkSession, folder: str) -> DataFrame:
    return co_locate_by_key(ingest(_log(spark, folder, ITEM_LOG), ITEM))


def order_decode_strict_query(spark: SparkSession, folder: str) -> DataFrame:
    return ingest(_log(spark, folder, ORDER_LOG), ORDER, strict=True)


def item_decode_strict_query(spark: SparkSession, folder: str) -> DataFrame:
    return ingest(_log(spark, folder, ITEM_LOG), ITEM, strict=True)


def order_encode_query(spark: SparkSession, folder: str) -> DataFrame:
    return encoded(_log(spark, folder, ORDER_LOG), ORDER)


def item_encode_query(spark: SparkSession, folder: str) -> DataFrame:
    return encoded(_log(spark, folder, ITEM_LOG), ITEM)


def order_render_query(spark: SparkSession, folder: str) -> DataFrame:
    return rendered_orders(_log(spark, folder, ORDER_LOG))


def item_render_query(spark: SparkSession, folder: str) -> DataFrame:
    return rendered_items(_log(spark, folder, ITEM_LOG))


def order_revenue_running_total_query(spark: SparkSession, folder: str) -> DataFrame:
    return order_revenue_running_total(_log(spark, folder, ORDER_LOG))


def rejects_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    return rejects_summary(_log(spark, folder, ORDER_LOG), _log(spark, folder, ITEM_LOG))


def arrival_delay_query(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delays of both feeds, as ``feed`` ``order`` and ``item``."""
    feeds = [arrival_delays(_log(spark, folder, log), r).select(F.lit(r.name).alias("feed"), "*") for log, r in RECORDS.items()]
    return feeds[0].unionByName(feeds[1])
