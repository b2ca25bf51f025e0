"""Feed publishing against oracle SQL and hand-worked cases."""

from __future__ import annotations

import pytest

from duck import normalize, run_sql
from keyline.functions.json_codec import ITEM, ORDER, decode
from keyline.plans import feed as FD


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (FD.item_fanout_query, FD.ITEM_FANOUT_SQL),
        (FD.order_feed_publish_query, FD.ORDER_FEED_PUBLISH_SQL),
        (FD.item_feed_publish_query, FD.ITEM_FEED_PUBLISH_SQL),
    ],
)
def test_matches_oracle_sql(spark, data_dir, folder_name, query, sql):
    folder = f"{data_dir}/{folder_name}"
    got = normalize(tuple(r) for r in query(spark, folder).collect())
    exp = normalize(run_sql(folder, sql, ["feed_draws"]))
    assert got == exp


def _draws(spark, counts, width_ids=None):
    rows = [(i * 10, 1000 + i, 12, 500, c) for i, c in enumerate(counts)]
    return spark.createDataFrame(rows, "draw_id long, drawn_at_ms long, price int, delay_ms int, item_count int")


def test_fanout_and_item_codes(spark):
    draws = _draws(spark, [2, 0, 1, -1])
    assert sorted(tuple(r) for r in FD.item_fanout(draws).collect()) == [(0, 0), (0, 1), (20, 0)]
    items = sorted((r.draw_id, r.position, r.order_no, r.item_code) for r in FD.item_feed(draws, width=1).collect())
    assert items == [(0, 0, "s000", "i000"), (0, 1, "s000", "i001"), (20, 0, "s002", "i002")]


def test_order_numbers_are_unpadded_and_decode_back(spark):
    draws = _draws(spark, [0] * 12)
    orders = FD.order_feed(draws, width=5)
    nos = [r.order_no for r in orders.orderBy("draw_id").collect()]
    assert nos[9] == "s009" and nos[10] == "s0010"
    back = decode(orders.select("draw_id", "value"), ORDER)
    assert back.where("error is not null").count() == 0
    assert orders.select("draw_id", "order_no", "store_code", "price", "ts_ms").exceptAll(
        back.select("draw_id", "order_no", "store_code", "price", "ts_ms")).count() == 0
    row = orders.orderBy("draw_id").first()
    assert row.value == '{"orderNo":"s000","storeCode":"s000","price":12.0,"timeStamp":500}'


def test_item_messages_decode_back(spark, sf001):
    items = FD.item_feed_publish_query(spark, sf001)
    back = decode(items.select("draw_id", "position", "value"), ITEM)
    assert back.where("error is not null").count() == 0
