"""Streams equal their batch jobs across micro-batches, stops and restarts."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest

from keyline.plans import feed as FD
from keyline.plans import messages as M
from keyline.plans import ticks as T
from keyline.sources.tables import read_table, table_path
from keyline.streaming import jobs as S


def _split(data_dir, name, source, parts, upto=None, scale="sf0.01"):
    """Write table ``name`` as ``parts`` files in order of its first column."""
    table = pq.read_table(table_path(f"{data_dir}/{scale}", name))
    first = table.column_names[0]
    table = table.sort_by(first)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    written = []
    for i in range(parts if upto is None else upto):
        path = os.path.join(source, f"{name}-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
            os.utime(path, (time.time() + i, time.time() + i))
        written.append(path)
    return written


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _run_twice(start, source_writer, scratch):
    """Run on half the files, stop, add the rest, restart on the same checkpoint."""
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    sink = os.path.join(scratch, "sink")
    ckpt = os.path.join(scratch, "ckpt")
    source_writer(source, 2)
    start(source, sink, ckpt).awaitTermination()
    source_writer(source, None)
    start(source, sink, ckpt).awaitTermination()
    return source, sink, ckpt


def test_running_total_stream_resumes(spark, data_dir, scratch):
    def writer(src, upto):
        _split(data_dir, "ticks", src, 4, upto)

    lines_sink = os.path.join(scratch, "lines")

    def start(src, sink, ckpt):
        return S.start_running_total_stream(spark, src, sink, ckpt, available_now=True,
                                            max_files_per_trigger=1, lines_sink=lines_sink)

    source, sink, _ = _run_twice(start, writer, scratch)
    printed = []
    for batch in sorted(os.listdir(lines_sink), key=lambda d: int(d.split("=")[1])):
        (attempt,) = os.listdir(os.path.join(lines_sink, batch))
        folder = os.path.join(lines_sink, batch, attempt)
        for part in sorted(p for p in os.listdir(folder) if p.startswith("part-")):
            with open(os.path.join(folder, part)) as fh:
                printed += fh.read().splitlines()
    exp_lines = [r.line for r in T.running_total_lines_query(spark, f"{data_dir}/sf0.01").orderBy("seq").collect()]
    assert printed == exp_lines
    got = S.read_batches(spark, sink, S.RUNNING_TOTAL_SCHEMA).select(*S.RUNNING_TOTAL_SCHEMA.names)
    assert S.read_batches(spark, sink, S.RUNNING_TOTAL_SCHEMA).select("batch_id").distinct().count() == 4
    exp = T.running_total(read_table(spark, f"{data_dir}/sf0.01", "ticks"))
    assert _same(got, exp)


def test_tick_out_of_order_stream_resumes(spark, data_dir, scratch):
    def writer(src, upto):
        _split(data_dir, "ticks", src, 4, upto)

    def start(src, sink, ckpt):
        return S.start_tick_out_of_order_stream(spark, src, sink, ckpt, available_now=True, max_files_per_trigger=1)

    _, sink, _ = _run_twice(start, writer, scratch)
    got = S.read_batches(spark, sink, S.TICK_OUT_OF_ORDER_SCHEMA).select(*S.TICK_OUT_OF_ORDER_SCHEMA.names)
    exp = T.tick_out_of_order(read_table(spark, f"{data_dir}/sf0.01", "ticks"))
    assert _same(got, exp)


def test_keyed_streams_resume(spark, data_dir, scratch):
    def writer(src, upto):
        _split(data_dir, "ticks", src, 3, upto)

    ticks = read_table(spark, f"{data_dir}/sf0.01", "ticks")

    def start_acc(src, sink, ckpt):
        return S.start_keyed_accumulator_stream(spark, src, sink, ckpt, available_now=True, max_files_per_trigger=1)

    _, sink, _ = _run_twice(start_acc, writer, os.path.join(scratch, "acc"))
    assert _same(S.accumulator_table(spark, sink).current(), T.keyed_accumulator(ticks))

    def start_krs(src, sink, ckpt):
        return S.start_keyed_rolling_sum_stream(spark, src, sink, ckpt, available_now=True, max_files_per_trigger=1)

    _, sink, _ = _run_twice(start_krs, writer, os.path.join(scratch, "krs"))
    got = S.read_batches(spark, sink, S.RUNNING_TOTAL_SCHEMA).drop("batch_id")
    assert _same(got, T.keyed_rolling_sum(ticks))

    def start_ooo(src, sink, ckpt):
        return S.start_keyed_out_of_order_stream(spark, src, sink, ckpt, available_now=True, max_files_per_trigger=1)

    _, sink, _ = _run_twice(start_ooo, writer, os.path.join(scratch, "ooo"))
    got = S.read_batches(spark, sink, S.OUT_OF_ORDER_SCHEMA).drop("batch_id")
    assert _same(got, T.keyed_out_of_order(ticks))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("log", ["order_messages", "item_messages"])
def test_ingest_stream_resumes_with_quarantine(spark, data_dir, scratch, log, scale):
    def writer(src, upto):
        _split(data_dir, log, src, 5, upto, scale=scale)

    quarantine = os.path.join(scratch, "quarantine")

    def start(src, sink, ckpt):
        return S.start_ingest_stream(spark, log, src, sink, quarantine, ckpt, available_now=True, max_files_per_trigger=1)

    _, sink, _ = _run_twice(start, writer, scratch)
    record = M.RECORDS[log]
    raw = read_table(spark, f"{data_dir}/{scale}", log)
    got = S.read_batches(spark, sink, S._ingest_schema(record)).drop("batch_id")
    assert _same(got, M.ingest(raw, record))
    rej = S.read_batches(spark, quarantine, S.REJECT_SCHEMA).drop("batch_id")
    assert _same(rej, M.rejects(raw, record))


def _message_file(path, rows):
    import datetime

    import pyarrow as pa

    stamp = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)
    pq.write_table(pa.table({
        "msg_id": pa.array([r[0] for r in rows], pa.int64()),
        "received_at": pa.array([stamp] * len(rows), pa.timestamp("us", tz="UTC")),
        "value": pa.array([r[1] for r in rows], pa.string()),
    }), path)


def test_repeated_delivery_in_a_later_batch_is_dropped(spark, scratch):
    # Messages made up for the test; msg_id 0 is delivered again in the second file.
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    msg = '{"orderNo":"s000","storeCode":"s000","price":1.0,"timeStamp":1000}'
    msg2 = '{"orderNo":"s001","storeCode":"s001","price":2.0,"timeStamp":900}'
    _message_file(os.path.join(source, "order_messages-000.parquet"), [(0, msg)])
    sink, quarantine, ckpt = (os.path.join(scratch, x) for x in ("sink", "q", "ckpt"))
    S.start_ingest_stream(spark, "order_messages", source, sink, quarantine, ckpt, available_now=True).awaitTermination()
    _message_file(os.path.join(source, "order_messages-001.parquet"), [(0, msg), (1, msg2), (1, msg2)])
    S.start_ingest_stream(spark, "order_messages", source, sink, quarantine, ckpt, available_now=True).awaitTermination()
    schema = S._ingest_schema(M.RECORDS["order_messages"])
    rows = sorted((r.msg_id, r.out_of_order) for r in S.read_batches(spark, sink, schema).collect())
    assert rows == [(0, False), (1, True)]


@pytest.mark.parametrize("items", [False, True])
def test_feed_stream_counters_continue(spark, data_dir, scratch, items):
    def writer(src, upto):
        _split(data_dir, "feed_draws", src, 4, upto)

    def start(src, sink, ckpt):
        return S.start_feed_publish_stream(spark, src, sink, ckpt, items=items, available_now=True, max_files_per_trigger=1)

    _, sink, _ = _run_twice(start, writer, scratch)
    schema = S.ITEM_FEED_SCHEMA if items else S.ORDER_FEED_SCHEMA
    got = S.read_batches(spark, os.path.join(sink, "rows"), schema).drop("batch_id")
    draws = read_table(spark, f"{data_dir}/sf0.01", "feed_draws")
    exp = FD.item_feed(draws) if items else FD.order_feed(draws)
    assert _same(got, exp)
    lines = spark.read.text(os.path.join(sink, "messages"))
    assert _same(lines.select("value"), exp.select("value"))


def test_checkpointed_run_of_a_user_pipeline(spark, data_dir, scratch):
    from keyline.sources.tables import stream_table

    def writer(src, upto):
        _split(data_dir, "ticks", src, 3, upto)

    def start(src, sink, ckpt):
        def pipeline(session):
            return T.relabel(T.tag_constant_key(stream_table(session, src, "ticks", max_files_per_trigger=1)))
        return S.checkpointed_run(spark, pipeline, sink, ckpt, available_now=True)

    _, sink, _ = _run_twice(start, writer, scratch)
    got = spark.read.parquet(sink)
    exp = T.relabel(read_table(spark, f"{data_dir}/sf0.01", "ticks"))
    assert _same(got.select(*exp.columns), exp)


@pytest.fixture()
def shuffled_parts(data_dir, scratch):
    """Tables of 70 parts each that ended in another order than that of their rows."""
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    for name in ("ticks", "order_messages", "feed_draws"):
        for i, path in enumerate(_split(data_dir, name, source, 70, scale="sf0.001")):
            os.utime(path, (time.time() - i * 37 % 70,) * 2)
    return source


def test_streams_take_rows_in_order_of_ids(spark, data_dir, shuffled_parts):
    folder = f"{data_dir}/sf0.001"
    assert _same(S.running_total_stream_query(spark, shuffled_parts), T.running_total_query(spark, folder))
    assert _same(S.keyed_rolling_sum_stream_query(spark, shuffled_parts), T.keyed_rolling_sum_query(spark, folder))
    assert _same(S.order_ingest_stream_query(spark, shuffled_parts), M.order_ingest_query(spark, folder))
    assert _same(S.order_feed_publish_stream_query(spark, shuffled_parts), FD.order_feed_publish_query(spark, folder))


def test_late_first_delivery_is_kept(spark, scratch):
    # Messages made up for the test; msg_id 1 first comes after 2, and again later.
    source, sink, quarantine, ckpt = (os.path.join(scratch, x) for x in ("source", "sink", "q", "ckpt"))
    os.makedirs(source)
    for i, ids in enumerate([(0, 2), (1, 0), (1, 2, 3)]):
        rows = [(n, f'{{"orderNo":"s{n}","timeStamp":{n}}}') for n in ids]
        _message_file(os.path.join(source, f"order_messages-{i}.parquet"), rows)
        S.start_ingest_stream(spark, "order_messages", source, sink, quarantine, ckpt, available_now=True).awaitTermination()
    rows = S.read_batches(spark, sink, S._ingest_schema(M.RECORDS["order_messages"])).collect()
    assert sorted((r.msg_id, r.out_of_order) for r in rows) == [(0, False), (1, True), (2, False), (3, False)]


def _plain_sessions(ticks, gap):
    found = {}
    for r in sorted(ticks, key=lambda r: r.ts_ms):
        own = found.setdefault(r.key, [])
        if not own or r.ts_ms - own[-1][1] > gap:
            own.append([r.ts_ms, r.ts_ms, 0, 0])
        own[-1][1:] = r.ts_ms, own[-1][2] + 1, own[-1][3] + r.value
    return sorted(((key, *s) for key, own in found.items() for s in own), key=repr)


@pytest.mark.parametrize("gap", [1, 1000, 1_800_000])
def test_sessions_merge_over_steps(spark, data_dir, scratch, gap):
    def start(src, sink, ckpt):
        return S.start_tick_sessions_stream(spark, src, sink, ckpt, gap_ms=gap, available_now=True, max_files_per_trigger=1)

    _, sink, _ = _run_twice(start, lambda src, upto: _split(data_dir, "ticks", src, 4, upto, scale="odd"), scratch)
    ticks = read_table(spark, f"{data_dir}/odd", "ticks")
    expected = _plain_sessions(ticks.collect(), gap)
    assert sorted(map(tuple, S.read_tick_sessions(spark, sink).collect()), key=repr) == expected
    assert sorted(map(tuple, T.tick_sessions(ticks, gap).collect()), key=repr) == expected
