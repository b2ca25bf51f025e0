"""Order/item joins and counts against row-by-row oracles."""

from __future__ import annotations

from collections import Counter

import pytest

import brute
from keyline.plans import order_items as OI
from keyline.sources.tables import read_table


@pytest.fixture(scope="module")
def sides(spark, data_dir):
    folder = f"{data_dir}/odd"
    raw_o = [(r.msg_id, r.value) for r in read_table(spark, folder, "order_messages").collect()]
    raw_i = [(r.msg_id, r.value) for r in read_table(spark, folder, "item_messages").collect()]
    orders = [(r[0], r[1], r[4], r[5]) for r in brute.ingest(raw_o, brute.ORDER_FIELDS)]
    items = [(r[0], r[1], r[3], r[4], r[5]) for r in brute.ingest(raw_i, brute.ITEM_FIELDS)]
    return folder, orders, items


def _key(row):
    return tuple((x is None, x if x is not None else 0) for x in row)


def test_left_join(spark, sides):
    folder, orders, items = sides
    got = sorted((tuple(r) for r in OI.order_item_join_query(spark, folder).collect()), key=_key)
    exp = sorted(brute.left_join(orders, items), key=_key)
    assert got == exp


def test_interval_join(spark, sides):
    folder, orders, items = sides
    got = sorted((tuple(r) for r in OI.order_item_interval_join_query(spark, folder).collect()), key=_key)
    exp = sorted(brute.left_join(orders, items, band=(0, 5000)), key=_key)
    assert got == exp


@pytest.mark.parametrize("lower,upper", [(0, 0), (1000, 0), (60_000, 3_600_000)])
def test_interval_join_bounds(spark, sides, lower, upper):
    folder, orders, items = sides
    from keyline.functions.json_codec import ITEM, ORDER
    from keyline.plans.messages import ingested
    o = ingested(read_table(spark, folder, "order_messages"), ORDER)
    i = ingested(read_table(spark, folder, "item_messages"), ITEM)
    got = sorted((tuple(r) for r in OI.order_item_interval_join(o, i, lower, upper).collect()), key=_key)
    exp = sorted(brute.left_join(orders, items, band=(lower, upper)), key=_key)
    assert got == exp


def test_unmatched_and_counts(spark, sides):
    folder, orders, items = sides
    okeys = {o[1] for o in orders}
    ikeys = {i[1] for i in items}
    got = sorted(tuple(r) for r in OI.orders_without_items_query(spark, folder).collect())
    assert got == sorted((o[0], o[1], o[2], o[3]) for o in orders if o[1] not in ikeys)
    got = sorted(tuple(r) for r in OI.items_without_order_query(spark, folder).collect())
    assert got == sorted((i[0], i[1], i[2], i[4]) for i in items if i[1] not in okeys)
    oc, ic = Counter(o[1] for o in orders), Counter(i[1] for i in items)
    got = sorted(tuple(r) for r in OI.items_per_order_query(spark, folder).collect())
    assert got == sorted((k, oc[k], ic.get(k, 0)) for k in oc)


def test_join_stays_exact_when_a_hot_key_is_split(spark):
    from pyspark.sql import functions as F

    # Made-up orders and items: one order number carries a third of the items.
    orders = spark.createDataFrame(
        [(i, "hot" if i < 3 else f"o{i}", float(i), 1000 * i) for i in range(60)],
        "msg_id long, key string, price double, ts_ms long",
    )
    items = spark.createDataFrame(
        [(100 + j, "hot" if j % 3 == 0 else f"o{j % 60}", f"i{j}", "banana", 1000 * (j % 60)) for j in range(3000)],
        "msg_id long, key string, item_code string, name string, ts_ms long",
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = OI.order_item_join(orders, items)
        got = sorted((tuple(r) for r in joined.collect()), key=_key)
        # adaptive execution split the hot key's partition of the inner join
        assert "SortMergeJoin(skew=true)" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    o = [(r.msg_id, r.key, r.price, r.ts_ms) for r in orders.collect()]
    i = [(r.msg_id, r.key, r.item_code, r.name, r.ts_ms) for r in items.collect()]
    assert got == sorted(brute.left_join(o, i), key=_key)
    assert sum(1 for r in got if r[2] == "hot") == 3 * 1000


from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from keyline.operators.joins import interval_join

band_rows = st.lists(st.tuples(st.sampled_from(["a", "b", ""]), st.integers(-50, 50)), min_size=0, max_size=15)


@settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=band_rows, right=band_rows, lower=st.integers(0, 12), upper=st.integers(0, 12))
def test_interval_join_matches_brute_force(spark, left, right, lower, upper):
    lrows = [(i, k, t) for i, (k, t) in enumerate(left)]
    rrows = [(100 + j, k, t) for j, (k, t) in enumerate(right)]
    ldf = spark.createDataFrame(lrows, "lid long, key string, lt long")
    rdf = spark.createDataFrame(rrows, "rid long, key string, rt long")
    got = sorted((tuple(r) for r in interval_join(ldf, rdf, "key", "lt", "rt", lower, upper).collect()), key=_key)
    exp = []
    for lid, k, lt in lrows:
        hits = [(rid, rt) for rid, rk, rt in rrows if rk == k and lt - lower <= rt <= lt + upper]
        exp += [(lid, k, lt, rid, rt) for rid, rt in hits] or [(lid, k, lt, None, None)]
    assert got == sorted(exp, key=_key)
