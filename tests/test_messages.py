"""Message jobs against row-by-row oracles on the sf0.01 and odd logs."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

import brute
from keyline.functions.json_codec import ITEM, ORDER
from keyline.plans import messages as M
from keyline.sources.tables import read_table

CASES = [("order_messages", ORDER, brute.ORDER_FIELDS), ("item_messages", ITEM, brute.ITEM_FIELDS)]


def _raw(spark, folder, log):
    return [(r.msg_id, r.value) for r in read_table(spark, folder, log).select("msg_id", "value").collect()]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("log,record,fields", CASES)
def test_decode_matches_oracle(spark, data_dir, folder_name, log, record, fields):
    folder = f"{data_dir}/{folder_name}"
    got = {
        r.msg_id: (tuple(r[c] for c in record.columns) if r.error is None else None, r.error)
        for r in M.decoded(read_table(spark, folder, log), record).collect()
    }
    exp = {mid: (vals, err) for mid, vals, err in brute.decode_all(_raw(spark, folder, log), fields)}
    assert len(got) == len(exp)
    assert got == exp


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("log,record,fields", CASES)
def test_ingest_matches_oracle(spark, data_dir, folder_name, log, record, fields):
    folder = f"{data_dir}/{folder_name}"
    df = M.ingest(read_table(spark, folder, log), record)
    assert df.columns == ["msg_id", "key", *record.columns, "event_time", "out_of_order"]
    got = sorted(
        (r.msg_id, r.key, *[r[c] for c in record.columns], r.out_of_order) for r in df.collect()
    )
    exp = brute.ingest(_raw(spark, folder, log), fields)
    assert got == exp
    # event time is the instant ts_ms after the epoch
    bad = df.where("unix_millis(event_time) != ts_ms").count()
    assert bad == 0


@pytest.mark.parametrize("log,record,fields", CASES)
def test_rejects_cover_the_rest(spark, sf001, log, record, fields):
    raw = read_table(spark, sf001, log)
    rej = {r.msg_id: (r.value, r.error) for r in M.rejects(raw, record).collect()}
    msgs = brute.distinct(_raw(spark, sf001, log))
    exp = {mid: (msgs[mid], err) for mid, _, err in brute.decode_all(list(msgs.items()), fields) if err}
    assert rej == exp
    accepted = M.decoded(raw, record).where("error is null").count()
    assert accepted + len(rej) == len(msgs)


@pytest.mark.parametrize("log,record", [("order_messages", ORDER), ("item_messages", ITEM)])
def test_strict_ingest_fails_naming_the_message(spark, sf001, log, record):
    df = M.ingest(read_table(spark, sf001, log), record, strict=True)
    with pytest.raises((Py4JJavaError, PySparkException)) as info:
        df.collect()
    assert "msg_id=" in str(info.value)


def test_strict_ingest_passes_clean_input(spark):
    # Messages made up for the test.
    rows = [
        (0, None, '{"orderNo":"s000","storeCode":"s000","price":12.0,"timeStamp":1000}'),
        (1, None, '{"orderNo":null,"price":1,"timeStamp":900}'),
        (2, None, '{"orderNo":"s001","storeCode":"s001","price":3.5,"timeStamp":900}'),
        (2, None, '{"orderNo":"s001","storeCode":"s001","price":3.5,"timeStamp":900}'),
    ]
    log = spark.createDataFrame(rows, "msg_id long, received_at timestamp, value string")
    got = sorted(tuple(r) for r in M.ingest(log, ORDER, strict=True)
                 .select("msg_id", "key", "price", "ts_ms", "out_of_order").collect())
    assert got == [(0, "s000", 12.0, 1000, False), (2, "s001", 3.5, 900, True)]


def test_encode_round_trips(spark, sf001):
    for log, record in [("order_messages", ORDER), ("item_messages", ITEM)]:
        raw = read_table(spark, sf001, log)
        enc = M.encoded(raw, record)
        back = M.decode(enc, record)
        assert back.where("error is not null").count() == 0
        orig = M.ingested(raw, record).select("msg_id", *record.columns)
        again = back.select("msg_id", *record.columns)
        assert orig.exceptAll(again).count() == 0 and again.exceptAll(orig).count() == 0


def test_encode_wire_format(spark):
    # Records made up for the test, with a quote, a backslash and non-ASCII.
    rows = [(0, "s000", "s000", 12.0, 1704067199500), (1, 'a"\\é', None, 12.5, -3), (2, "x", "y", 1e7, 0)]
    df = spark.createDataFrame(rows, "msg_id long, order_no string, store_code string, price double, ts_ms long")
    from keyline.functions.json_codec import encode
    got = [r.v for r in df.orderBy("msg_id").select(encode(ORDER).alias("v")).collect()]
    assert got == [
        '{"orderNo":"s000","storeCode":"s000","price":12.0,"timeStamp":1704067199500}',
        '{"orderNo":"a\\"\\\\é","storeCode":null,"price":12.5,"timeStamp":-3}',
        '{"orderNo":"x","storeCode":"y","price":1.0E7,"timeStamp":0}',
    ]


def test_render_lines(spark):
    # Messages made up for the test, one of them deliberately not JSON.
    rows = [
        (0, None, '{"orderNo":"s000","storeCode":"s000","price":1,"timeStamp":5}'),
        (1, None, '{"price":1}'),
        (2, None, '{"orderNo":""}'),
        (3, None, "not json"),
    ]
    log = spark.createDataFrame(rows, "msg_id long, received_at timestamp, value string")
    got = sorted(tuple(r) for r in M.rendered_orders(log).collect())
    assert got == [(0, "order -> order No is: s000"), (1, "order -> order No is: null"), (2, "order -> order No is: ")]
    items = spark.createDataFrame(
        [(0, None, '{"orderNo":"s000","itemCode":"i000","name":"banana","timeStamp":1704067200000}'),
         (1, None, '{"itemCode":"i1"}')],
        "msg_id long, received_at timestamp, value string",
    )
    got = sorted(tuple(r) for r in M.rendered_items(items).collect())
    assert got == [
        (0, "Item(orderNo=s000, itemCode=i000, name=banana, timeStamp=1704067200000)"),
        (1, "Item(orderNo=null, itemCode=i1, name=null, timeStamp=0)"),
    ]


def test_order_revenue_running_total(spark, sf001):
    raw = read_table(spark, sf001, "order_messages")
    got = sorted(tuple(r) for r in M.order_revenue_running_total(raw).collect())
    kept = brute.ingest(_raw(spark, sf001, "order_messages"), brute.ORDER_FIELDS)
    total, exp = 0.0, []
    for row in kept:
        total += row[4]
        exp.append((row[0], total, kept[0][5]))
    assert got == exp


def test_rejects_summary(spark, data_dir):
    from collections import Counter
    folder = f"{data_dir}/odd"
    got = {(r.log, r.error): (r.messages, r.first_msg_id, r.last_msg_id)
           for r in M.rejects_summary_query(spark, folder).collect()}
    exp = {}
    for log, fields in (("order_messages", brute.ORDER_FIELDS), ("item_messages", brute.ITEM_FIELDS)):
        ids = {}
        for mid, _, err in brute.decode_all(_raw(spark, folder, log), fields):
            if err:
                ids.setdefault(err, []).append(mid)
        for err, mids in ids.items():
            exp[(log, err)] = (len(mids), min(mids), max(mids))
    assert got == exp


def test_arrival_delays_are_exact(spark, odd):
    log = read_table(spark, odd, "order_messages")
    arrived = {r.msg_id: r.us // 1000 for r in log.selectExpr("msg_id", "unix_micros(received_at) AS us").collect()}
    hours = {}
    for r in M.ingested(log, ORDER).collect():
        hours.setdefault(arrived[r.msg_id] // 3_600_000 * 3_600_000, []).append(r.ts_ms and arrived[r.msg_id] - r.ts_ms)
    expected = {}
    for hour, found in hours.items():
        # A time of 0 leaves 0 above; no delay of these rows is 0.
        delays = sorted(d for d in found if d)
        at = lambda percent: delays[-(-percent * len(delays) // 100) - 1] if delays else None
        expected[hour] = (len(found), len(found) - len(delays), at(50), at(99), at(100))
    got = {r.hour_start_ms: tuple(r)[1:] for r in M.arrival_delays(log, ORDER).collect()}
    assert got == expected
