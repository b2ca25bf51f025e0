"""Jobs over the tick stream: running totals, accumulators and time checks.

Ticks are ``(seq, key, value, ts_ms)``; ``seq`` is the arrival position and
defines the order of the stream.  The flagship job tags every tick with the
constant key ``'1'``, relabels it ``'rs'`` (which merges all groups) and prints
one running total per tick, carrying the first tick's time.  The same input
also feeds per-key variants and the per-key accumulator state.

Every function takes the ticks as a DataFrame and returns a DataFrame; the
``*_query`` functions take ``(spark, folder)`` and read ``ticks`` from there.
Global running values never use a single-partition window: they go through
:func:`keyline.operators.scan.running`, which splits the order into buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.functions.arith import wrap_int32
from keyline.functions.event_time import event_time, with_ascending_event_time
from keyline.operators.scan import Running, Stretch, bucket_layout, running
from keyline.sinks.files import write_text_lines
from keyline.sources.tables import read_table

# Key every tick is tagged with before the stateful step, and the label that
# step puts on everything it passes on.
SOURCE_KEY = "1"
RELABEL_KEY = "rs"

# A source that is silent for longer begins a new session.
SESSION_GAP_MS = 1_800_000
DOWNSAMPLE_MS = 3_600_000

# Printed line of the flagship job: (key,total,first time), no spaces.
PRINTED_LINE_FORMAT = "(%s,%d,%d)"


def tag_constant_key(ticks: DataFrame, key: str = SOURCE_KEY) -> DataFrame:
    """Replace each tick's key by one constant, forming one global group."""
    return ticks.withColumn("key", F.lit(key))


def relabel(df: DataFrame, key: str = RELABEL_KEY) -> DataFrame:
    """Pass rows through unchanged except for the key, which becomes ``key``."""
    return df.withColumn("key", F.lit(key))


def running_total(
    ticks: DataFrame,
    width: int | list[Stretch] | None = None,
    *,
    prior_total: int = 0,
    prior_first_ts_ms: int | None = None,
) -> DataFrame:
    """Global cumulative total of ``value``, one row per tick in ``seq`` order.

    ``total`` is the exact 64-bit sum up to and including the tick;
    ``first_ts_ms`` is the time of the lowest-``seq`` tick on every row.
    ``prior_total`` and ``prior_first_ts_ms`` continue a total over earlier
    input, as a stream does from one micro-batch to the next.
    """
    if width is None:
        width = bucket_layout(ticks, "seq")
    tagged = relabel(tag_constant_key(ticks.select("seq", "key", "value", "ts_ms")))
    timed = with_ascending_event_time(tagged)
    out = running(
        timed,
        "seq",
        [Running("total", "sum", "value"), Running("first_ts_ms", "first", "ts_ms")],
        width=width,
    )
    first = F.col("first_ts_ms")
    if prior_first_ts_ms is not None:
        first = F.lit(int(prior_first_ts_ms)).cast("long")
    return out.select(
        "seq",
        "key",
        (F.col("total") + F.lit(int(prior_total))).cast("long").alias("total"),
        first.alias("first_ts_ms"),
        "ts_ms",
    )


def running_total_lines(totals: DataFrame) -> DataFrame:
    """The printed form of :func:`running_total`: ``(rs,<total>,<first_ts_ms>)``."""
    line = F.format_string(PRINTED_LINE_FORMAT, F.col("key"), F.col("total"), F.col("first_ts_ms"))
    return totals.select("seq", line.alias("line"))


def print_running_total(ticks: DataFrame, folder: str, *, mode: str = "errorifexists") -> None:
    """The flagship job's printed output: one text line per tick, in ``seq`` order."""
    lines = running_total_lines(running_total(ticks))
    write_text_lines(lines, folder, order_col="seq", mode=mode)


def running_total_int32(totals: DataFrame) -> DataFrame:
    """:func:`running_total` with the total wrapped to a signed 32-bit integer."""
    return totals.select(
        "seq", wrap_int32("total").alias("total"), "first_ts_ms", "ts_ms"
    )


# Rows that stand for earlier input take a position this far below all others.
_EARLIER = 1 << 40


def _with_earlier(rows: DataFrame, earlier: DataFrame, layout: list[Stretch]) -> DataFrame:
    """``rows`` and, marked ``_earlier``, one row for each key that stands for what came before."""
    place = F.lit(layout[0].start - _EARLIER).cast("long")
    earlier = earlier.withColumn("seq", place).withColumn("_earlier", F.lit(True))
    return rows.withColumn("_earlier", F.lit(False)).unionByName(earlier)


def keyed_rolling_sum(
    ticks: DataFrame, width: int | list[Stretch] | None = None, *, earlier: DataFrame | None = None
) -> DataFrame:
    """Cumulative sum per key (exact key match, nulls one group), one row per tick.

    A hot key is cut into ``seq`` buckets like the global total, so no key
    is processed by a single task.  ``earlier`` holds ``(key, total, first_ts_ms)`` of
    ticks before these; their keys continue from there (leave out ``width`` then).
    """
    if width is None:
        width = bucket_layout(ticks, "seq")
    rows = ticks.select("seq", "key", F.col("value").cast("long").alias("value"), "ts_ms")
    if earlier is not None:
        totals = earlier.select("key", F.col("total").alias("value"), F.col("first_ts_ms").alias("ts_ms"))
        rows = _with_earlier(rows, totals, width)
    out = running(
        rows,
        "seq",
        [Running("total", "sum", "value"), Running("first_ts_ms", "first", "ts_ms")],
        keys=["key"],
        width=width,
    )
    if earlier is not None:
        out = out.where(~F.col("_earlier"))
    return out.select(
        "seq", "key", F.col("total").cast("long").alias("total"), "first_ts_ms", "ts_ms"
    )


def global_accumulator(ticks: DataFrame) -> DataFrame:
    """The stored state under the constant key: total and last-arrived time.

    One row when there is any tick, none otherwise.  ``last_ts_ms`` is the
    time of the highest-``seq`` tick, not the greatest time.
    """
    return keyed_accumulator(tag_constant_key(ticks))


def keyed_accumulator(ticks: DataFrame) -> DataFrame:
    """Per key: exact total of ``value`` and the time of the last-arrived tick."""
    return ticks.groupBy("key").agg(
        F.sum("value").cast("long").alias("total"),
        F.max_by("ts_ms", "seq").alias("last_ts_ms"),
    )


def out_of_order(
    df: DataFrame,
    order_col: str,
    *,
    keys: list[str] | tuple[str, ...] = (),
    ts_col: str = "ts_ms",
    width: int | list[Stretch] | None = None,
    prior_max_ms: int | None = None,
) -> DataFrame:
    """Ascending-time check: flag rows older than an earlier row, keep them all.

    Adds ``max_seen_ms`` (greatest time up to and including the row),
    ``prev_max_ms`` (greatest time strictly before it, null for the first)
    and ``out_of_order`` (time lower than ``prev_max_ms``; equal is fine).
    ``prior_max_ms`` is the greatest time of earlier input, if any.
    """
    out = running(
        df, order_col, [Running("prev_max_ms", "max", ts_col, inclusive=False)],
        keys=keys, width=width,
    )
    ts = F.col(ts_col)
    prev = F.col("prev_max_ms")
    if prior_max_ms is not None:
        prev = F.greatest(prev, F.lit(int(prior_max_ms)).cast("long"))
        out = out.withColumn("prev_max_ms", prev)
        prev = F.col("prev_max_ms")
    return out.withColumn("max_seen_ms", F.greatest(prev, ts)).withColumn(
        "out_of_order", F.coalesce(ts < prev, F.lit(False))
    )


def tick_out_of_order(
    ticks: DataFrame, width: int | list[Stretch] | None = None, *, prior_max_ms: int | None = None
) -> DataFrame:
    """Event time, running maximum, watermark and late flag over all ticks."""
    if width is None:
        width = bucket_layout(ticks, "seq")
    flagged = out_of_order(
        ticks.select("seq", "ts_ms"), "seq", width=width, prior_max_ms=prior_max_ms
    )
    return flagged.select(
        "seq",
        "ts_ms",
        event_time("ts_ms").alias("event_time"),
        "max_seen_ms",
        (F.col("max_seen_ms") - 1).alias("watermark_ms"),
        "out_of_order",
    )


def keyed_out_of_order(
    ticks: DataFrame, width: int | list[Stretch] | None = None, *, earlier: DataFrame | None = None
) -> DataFrame:
    """The ascending-time check within each key.

    ``earlier`` holds ``(key, max_ts_ms)`` of ticks before these (leave out ``width`` then).
    """
    if width is None:
        width = bucket_layout(ticks, "seq")
    rows = ticks.select("seq", "key", "ts_ms")
    if earlier is not None:
        rows = _with_earlier(rows, earlier.select("key", F.col("max_ts_ms").alias("ts_ms")), width)
    flagged = out_of_order(rows, "seq", keys=["key"], width=width)
    if earlier is not None:
        flagged = flagged.where(~F.col("_earlier"))
    return flagged.select("seq", "key", "ts_ms", "max_seen_ms", "out_of_order")


def late_tick_summary(ticks: DataFrame, width: int | list[Stretch] | None = None) -> DataFrame:
    """Per key: ticks, late ticks, largest lateness and greatest time."""
    if width is None:
        width = bucket_layout(ticks, "seq")
    flagged = out_of_order(
        ticks.select("seq", "key", "ts_ms"), "seq", keys=["key"], width=width
    )
    lag = F.when(F.col("out_of_order"), F.col("prev_max_ms") - F.col("ts_ms"))
    return flagged.groupBy("key").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(lag).alias("late_ticks"),
        F.coalesce(F.max(lag), F.lit(0)).cast("long").alias("max_lag_ms"),
        F.max("ts_ms").alias("max_ts_ms"),
    )


def merged_sessions(pieces: DataFrame, gap_ms: int) -> DataFrame:
    """Join stretches of activity of a key that are no more than ``gap_ms`` apart."""
    by_start = Window.partitionBy("key").orderBy("start_ms", "end_ms")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("start_ms") - F.max("end_ms").over(before) > gap_ms, F.lit(True))
    numbered = pieces.withColumn("_begins", begins).withColumn("_session", F.sum(F.col("_begins").cast("long")).over(by_start))
    return numbered.groupBy("key", "_session").agg(
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("ticks").alias("ticks"),
        F.sum("total").alias("total"),
    ).drop("_session")


def tick_sessions(ticks: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of each key: ticks in order of time, none more than ``gap_ms`` after the one before.

    Ticks in one stretch of ``gap_ms`` always share a session, so they are added up
    first.  What is ordered by key is one row for each such stretch, also for a key
    that has a large part of all ticks.  Null keys are one key.
    """
    cell = F.floor(F.col("ts_ms") / F.lit(int(gap_ms))) if gap_ms > 1 else F.col("ts_ms")
    cells = ticks.groupBy("key", cell.alias("_cell")).agg(
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"),
        F.count("*").alias("ticks"),
        F.sum("value").cast("long").alias("total"),
    )
    return merged_sessions(cells.drop("_cell"), gap_ms).select("key", "start_ms", "end_ms", "ticks", "total")


def tick_downsample(ticks: DataFrame, window_ms: int = DOWNSAMPLE_MS) -> DataFrame:
    """One summary row per key and time window: count, total, extremes, first and last value.

    First and last go by time, then by ``seq``.  A late tick counts in its own window.
    """
    start = F.col("ts_ms") - F.pmod("ts_ms", F.lit(int(window_ms)).cast("long"))
    place = F.struct("ts_ms", "seq")
    return ticks.groupBy("key", start.alias("window_start_ms")).agg(
        F.count("*").alias("ticks"),
        F.sum("value").cast("long").alias("total"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min_by("value", place).alias("first_value"),
        F.max_by("value", place).alias("last_value"),
    )


# --- (spark, folder) entry points -------------------------------------------

def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ticks")


def running_total_query(spark: SparkSession, folder: str) -> DataFrame:
    return running_total(_ticks(spark, folder))


def running_total_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    return running_total_lines(running_total(_ticks(spark, folder)))


def running_total_int32_query(spark: SparkSession, folder: str) -> DataFrame:
    return running_total_int32(running_total(_ticks(spark, folder)))


def global_accumulator_query(spark: SparkSession, folder: str) -> DataFrame:
    return global_accumulator(_ticks(spark, folder))


def keyed_accumulator_query(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_accumulator(_ticks(spark, folder))


def keyed_rolling_sum_query(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_rolling_sum(_ticks(spark, folder))


def tick_out_of_order_query(spark: SparkSession, folder: str) -> DataFrame:
    return tick_out_of_order(_ticks(spark, folder))


def keyed_out_of_order_query(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_out_of_order(_ticks(spark, folder))


def late_tick_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    return late_tick_summary(_ticks(spark, folder))


# --- Oracle SQL (DuckDB) over a view named ``ticks`` ----------------------
# Plain window functions state what the jobs return; they are used as test
# oracles, not as the way the jobs run.

RUNNING_TOTAL_SQL = """
SELECT seq, 'rs' AS key,
       CAST(SUM(value) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total,
       FIRST_VALUE(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_ts_ms,
       ts_ms
FROM ticks
"""

RUNNING_TOTAL_LINES_SQL = f"""
SELECT seq, '(' || key || ',' || CAST(total AS VARCHAR) || ',' || CAST(first_ts_ms AS VARCHAR) || ')' AS line
FROM ({RUNNING_TOTAL_SQL}) t
"""

RUNNING_TOTAL_INT32_SQL = f"""
SELECT seq,
       CAST(((CAST(total AS HUGEINT) + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER) AS total,
       first_ts_ms, ts_ms
FROM ({RUNNING_TOTAL_SQL}) t
"""

GLOBAL_ACCUMULATOR_SQL = """
SELECT '1' AS key, CAST(SUM(value) AS BIGINT) AS total, arg_max(ts_ms, seq) AS last_ts_ms
FROM ticks
HAVING COUNT(*) > 0
"""

KEYED_ACCUMULATOR_SQL = """
SELECT key, CAST(SUM(value) AS BIGINT) AS total, arg_max(ts_ms, seq) AS last_ts_ms
FROM ticks
GROUP BY key
"""

KEYED_ROLLING_SUM_SQL = """
SELECT seq, key,
       CAST(SUM(value) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total,
       FIRST_VALUE(ts_ms) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_ts_ms,
       ts_ms
FROM ticks
"""

TICK_OUT_OF_ORDER_SQL = """
SELECT seq, ts_ms, make_timestamp(ts_ms * 1000) AS event_time,
       GREATEST(ts_ms, COALESCE(prev, ts_ms)) AS max_seen_ms,
       GREATEST(ts_ms, COALESCE(prev, ts_ms)) - 1 AS watermark_ms,
       COALESCE(ts_ms < prev, FALSE) AS out_of_order
FROM (
  SELECT seq, ts_ms,
         MAX(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM ticks
) t
"""

KEYED_OUT_OF_ORDER_SQL = """
SELECT seq, key, ts_ms,
       GREATEST(ts_ms, COALESCE(prev, ts_ms)) AS max_seen_ms,
       COALESCE(ts_ms < prev, FALSE) AS out_of_order
FROM (
  SELECT seq, key, ts_ms,
         MAX(ts_ms) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM ticks
) t
"""

LATE_TICK_SUMMARY_SQL = """
SELECT key,
       COUNT(*) AS ticks,
       COUNT(*) FILTER (WHERE ts_ms < prev) AS late_ticks,
       CAST(COALESCE(MAX(prev - ts_ms) FILTER (WHERE ts_ms < prev), 0) AS BIGINT) AS max_lag_ms,
       MAX(ts_ms) AS max_ts_ms
FROM (
  SELECT key, ts_ms,
         MAX(ts_ms) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM ticks
) t
GROUP BY key
"""


def tick_sessions_query(spark: SparkSession, folder: str) -> DataFrame:
    return tick_sessions(_ticks(spark, folder))


def tick_downsample_query(spark: SparkSession, folder: str) -> DataFrame:
    return tick_downsample(_ticks(spark, folder))


TICK_SESSIONS_SQL = f"""
WITH marked AS (
  SELECT key, ts_ms, value, seq,
         coalesce(ts_ms - lag(ts_ms) OVER w > {SESSION_GAP_MS}, true)::INT AS begins
  FROM ticks WINDOW w AS (PARTITION BY key ORDER BY ts_ms, seq)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY key ORDER BY ts_ms, seq) AS session FROM marked
)
SELECT key, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS ticks, sum(value)::BIGINT AS total
FROM numbered GROUP BY key, session
"""

TICK_DOWNSAMPLE_SQL = f"""
SELECT key, (floor(ts_ms / {DOWNSAMPLE_MS}) * {DOWNSAMPLE_MS})::BIGINT AS window_start_ms,
       count(*) AS ticks, sum(value)::BIGINT AS total,
       min(value) AS min_value, max(value) AS max_value,
       arg_min(value, (ts_ms, seq)) AS first_value, arg_max(value, (ts_ms, seq)) AS last_value
FROM ticks GROUP BY ALL
"""
