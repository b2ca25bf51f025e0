"""Whole orders, lost numbers and the single steps of ingest, against plain Python."""

from __future__ import annotations

import re

import brute
import pytest

from keyline.plans import assembled, records
from keyline.sources.tables import read_table


@pytest.fixture(scope="module")
def logs(spark, odd):
    """Decoded messages of both logs: ``(msg_id, fields, error)``."""
    fields = {"order_messages": brute.ORDER_FIELDS, "item_messages": brute.ITEM_FIELDS}
    return [
        brute.decode_all([(r.msg_id, r.value) for r in read_table(spark, odd, log).collect()], f)
        for log, f in fields.items()
    ]


def _kept(log):
    return [(i, v) for i, v, error in log if error is None and v[0] is not None]


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


def test_orders_assembled(spark, odd, logs):
    orders = {v[0]: tuple(v[1:]) for _, v in _kept(logs[0])}
    items = {key: {} for key in orders}
    for _, v in _kept(logs[1]):
        items.get(v[0], {})[tuple(v[1:])] = None
    got = assembled.orders_assembled_query(spark, odd).collect()
    assert {r.key: (r.store_code, r.price, r.ts_ms) for r in got} == orders and len(got) == len(orders)
    assert {r.key: list(map(tuple, r["items"])) for r in got} == {k: list(v) for k, v in items.items()}
    assert all(r.item_count == len(r["items"]) for r in got)


def _missing(codes, prefix):
    found = {int(c[3:]) for c in codes if c and re.fullmatch(prefix + "(0|[1-9][0-9]{0,17})", c, re.ASCII)}
    runs, previous = [], -1
    for n in sorted(found):
        if n > previous + 1:
            runs.append((previous + 1, n - 1, n - previous - 1))
        previous = n
    return runs


def test_feed_number_gaps(spark, odd, logs):
    expected = [
        (feed, *run)
        for feed, log, at, prefix in (("order", logs[0], 0, "s00"), ("item", logs[1], 1, "i00"))
        for run in _missing([v[at] for _, v, error in log if error is None], prefix)
    ]
    assert expected
    assert _sorted(assembled.feed_number_gaps_query(spark, odd).collect()) == _sorted(expected)


def test_only_exact_codes_count(spark):
    # Order numbers made up for the test; only 2 and 5 are exact codes.
    codes = ["s002", "s005", "s0007", "S003", "s003 ", "s003\\n", "s00", "s001234567890123456789"]
    log = spark.createDataFrame([(i, f'{{"orderNo":"{c}"}}') for i, c in enumerate(codes)], "msg_id long, value string")
    got = assembled.feed_number_gaps(log, log.limit(0)).collect()
    assert _sorted(got) == [("order", 0, 1, 2), ("order", 3, 4, 2)]


def test_sources_and_keys(spark, odd):
    ticks = read_table(spark, odd, "ticks").collect()
    assert _sorted(records.tick_source_query(spark, odd).collect()) == _sorted((t.seq, t.value, t.ts_ms) for t in ticks)
    for query, key in ((records.constant_key_query, "1"), (records.relabel_passthrough_query, "rs")):
        got = query(spark, odd).select("seq", "key", "value", "ts_ms").collect()
        assert _sorted(got) == _sorted((t.seq, key, t.value, t.ts_ms) for t in ticks)
    for query, log in ((records.order_source_query, "order_messages"), (records.item_source_query, "item_messages")):
        expected = [(r.msg_id, r.value) for r in read_table(spark, odd, log).collect()]
        assert _sorted(query(spark, odd).collect()) == _sorted(expected)


def test_keyed_records(spark, odd, logs):
    orders, items = map(_kept, logs)
    expected = [("order", i, v[0]) for i, v in orders] + [("item", i, v[0]) for i, v in items]
    assert any(v[0] == "" for _, v in orders + items)
    assert _sorted(records.drop_null_keys_query(spark, odd).collect()) == _sorted(expected)
    for query in (records.key_records_query, records.partition_by_key_query):
        got = query(spark, odd).collect()
        assert got[0].record.asDict().keys() == {"orderNo", "storeCode", "price", "timeStamp"}
        assert _sorted((r.msg_id, r.key, tuple(r.record)) for r in got) == _sorted((i, v[0], tuple(v)) for i, v in orders)
