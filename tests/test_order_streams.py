"""Streams over decoded orders equal their batch jobs, also after a failed write."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.streaming import StreamingQueryException
from test_stream_recovery import _fail_once
from test_streams import _same, _split

from keyline.functions.json_codec import ORDER
from keyline.plans.messages import ingested
from keyline.plans.order_items import order_item_interval_join_query
from keyline.sources.tables import read_table
from keyline.streaming import orders


def _interrupted(start, monkeypatch, write):
    with monkeypatch.context() as patch:
        _fail_once(patch, write)
        with pytest.raises(StreamingQueryException):
            start().awaitTermination()
    start().awaitTermination()


def test_revenue_per_window(spark, odd, data_dir, scratch, monkeypatch):
    source, sink, rejects, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "bad", "ckpt"))
    os.makedirs(source)
    _split(data_dir, "order_messages", source, 3, scale="odd")
    start = lambda: orders.start_order_revenue_stream(
        spark, source, sink, rejects, checkpoint, available_now=True, max_files_per_trigger=1
    )
    _interrupted(start, monkeypatch, 5)
    expected = {}
    for r in ingested(read_table(spark, odd, "order_messages"), ORDER).collect():
        n, revenue = expected.get(r.ts_ms // 3_600_000 * 3_600_000, (0, 0.0))
        expected[r.ts_ms // 3_600_000 * 3_600_000] = n + 1, revenue + r.price
    got = {r.window_start_ms: (r.orders, r.revenue) for r in orders.read_order_revenue(spark, sink).collect()}
    assert got == {start: (n, pytest.approx(revenue)) for start, (n, revenue) in expected.items()}


@pytest.mark.parametrize("write", [3, 12])
def test_orders_with_items(spark, odd, data_dir, scratch, monkeypatch, write):
    source, sink, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "ckpt"))
    os.makedirs(source)
    _split(data_dir, "order_messages", source, 2, scale="odd")
    _split(data_dir, "item_messages", source, 3, scale="odd")
    start = lambda: orders.start_order_item_join_stream(
        spark, source, sink, checkpoint, available_now=True, max_files_per_trigger=1
    )
    _interrupted(start, monkeypatch, write)
    expected = order_item_interval_join_query(spark, odd)
    got = orders.read_order_item_join(spark, sink, finished=True)
    assert got.columns == expected.columns and _same(got, expected)
    assert orders.read_order_item_join(spark, sink).exceptAll(expected).count() == 0
