"""Streams after a failed write, over tables in parts, and with extreme values."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryException

from keyline.functions.json_codec import ORDER, decode
from keyline.operators.joins import interval_join
from keyline.plans import messages, ticks
from keyline.sources.tables import read_table
from keyline.streaming import batches, jobs, ordered


def _rows(df, columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def _parts(spark, folder, name, to, parts=3):
    """The table again, as a folder of part files."""
    read_table(spark, folder, name).repartition(parts).write.parquet(os.path.join(to, f"{name}.parquet"))
    return to


def _fail_once(monkeypatch, number):
    """Make the ``number``-th write of a stream fail after Spark has begun its folder."""
    write, calls = batches.write_batch_once, []

    def failing(df, root, batch_id, fmt="parquet"):
        calls.append(root)
        if len(calls) == number:
            broken = df.select(F.raise_error(F.lit("disk full")).cast("string").alias("value"))
            folder = os.path.join(root, f"batch_id={batch_id}", "attempt=broken")
            broken.write.format(fmt).save(folder)
        return write(df, root, batch_id, fmt)

    monkeypatch.setattr(batches, "write_batch_once", failing)
    monkeypatch.setattr(jobs, "write_batch_once", failing)
    monkeypatch.setattr(ordered, "write_batch_once", failing)


@pytest.mark.parametrize("write", [1, 2, 4])
def test_running_total_survives_a_failed_write(spark, sf001, scratch, monkeypatch, write):
    """The rows, the printed lines and the carried state are each written again."""
    source, sink, lines, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "lines", "ckpt"))
    _parts(spark, sf001, "ticks", source)
    start = lambda: jobs.start_running_total_stream(
        spark, source, sink, checkpoint, available_now=True, max_files_per_trigger=3, lines_sink=lines
    )
    with monkeypatch.context() as patch:
        _fail_once(patch, write)
        with pytest.raises(StreamingQueryException):
            start().awaitTermination()
    start().awaitTermination()
    columns = ["seq", "total", "first_ts_ms"]
    got = batches.read_batches(spark, sink, jobs.RUNNING_TOTAL_SCHEMA)
    assert _rows(got, columns) == _rows(ticks.running_total(read_table(spark, source, "ticks")), columns)
    printed = [os.path.join(f, "*.txt") for f in batches.complete_batches(spark, lines).values()]
    assert spark.read.text(printed).count() == got.count()


@pytest.mark.parametrize("write", [1, 2, 4])
def test_ingest_survives_a_failed_write(spark, sf001, scratch, monkeypatch, write):
    source, sink, rejects, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "bad", "ckpt"))
    _parts(spark, sf001, "order_messages", source)
    start = lambda: jobs.start_ingest_stream(
        spark, "order_messages", source, sink, rejects, checkpoint, available_now=True
    )
    with monkeypatch.context() as patch:
        _fail_once(patch, write)
        with pytest.raises(StreamingQueryException):
            start().awaitTermination()
    start().awaitTermination()
    log = read_table(spark, source, "order_messages")
    kept = batches.read_batches(spark, sink, jobs._ingest_schema(ORDER))
    columns = ["msg_id", "key", "price", "ts_ms", "out_of_order"]
    assert _rows(kept, columns) == _rows(messages.ingest(log, ORDER), columns)
    columns = ["msg_id", "value", "error"]
    bad = batches.read_batches(spark, rejects, jobs.REJECT_SCHEMA)
    assert _rows(bad, columns) == _rows(messages.rejects(log, ORDER), columns)


def test_missing_state_is_an_error(spark, scratch):
    state = batches.CarriedState(spark, scratch, jobs.ACCUMULATOR_SCHEMA, {})
    with pytest.raises(FileNotFoundError):
        state.before(4)


def test_per_key_stream_reads_parts(spark, sf001, scratch):
    source = _parts(spark, sf001, "ticks", scratch)
    columns = ["seq", "total"]
    got = jobs.keyed_rolling_sum_stream_query(spark, source)
    assert _rows(got, columns) == _rows(ticks.keyed_rolling_sum_query(spark, source), columns)


# Made-up order messages with numbers as senders may write them.
NUMBERS = {
    '{"orderNo":7.50}': "7.50",
    '{"orderNo" : 1.0}': "1.0",
    '{"orderNo":1e5}': "1e5",
    '{"orderNo":123456789012345678901234567890123456789012345}': "1" + "234567890" * 4 + "12345678",
}


def test_numbers_in_text_fields_keep_their_text(spark):
    rows = [(text,) for text in NUMBERS]
    got = {r.value: r.order_no for r in decode(spark.createDataFrame(rows, "value string"), ORDER).collect()}
    assert got == {text: text.partition(":")[2].strip(" }") for text in NUMBERS}


def test_extreme_times_and_prices(spark):
    """A time in nanoseconds is kept without an event time; a price beyond doubles is infinite."""
    values = [
        '{"orderNo":"a","timeStamp":1709251200000000000}',
        '{"orderNo":"b","timeStamp":0.9999999999999999999}',
        '{"orderNo":"c","price":1e400}',
    ]
    log = spark.createDataFrame(list(enumerate(values)), "msg_id long, value string")
    got = {r.key: (r.ts_ms, r.event_time is None) for r in messages.ingest(log, ORDER).collect()}
    assert got == {"a": (1709251200000000000, True), "b": (0, False), "c": (0, False)}
    assert messages.decoded(log, ORDER).where("price = double('inf')").count() == 1


def test_interval_join_is_exact_for_any_time(spark):
    times = [2**53 + 1, 2**63 - 1, -(2**63), 0]
    left = spark.createDataFrame([(str(t), t) for t in times], "k string, l long")
    right = spark.createDataFrame(
        [(str(t), u) for t in times for u in (t - 9, t + 9, t + 11) if -(2**63) <= u < 2**63], "k string, r long"
    )
    got = {(r.k, r.r) for r in interval_join(left, right, "k", "l", "r", 10, 10).collect()}
    assert got == {(str(t), u) for t in times for u in (t - 9, t + 9) if -(2**63) <= u < 2**63}
