"""Sinks write what the jobs return; batch plans keep Python out of the rows."""

from __future__ import annotations

import os

import pytest

from keyline.functions.json_codec import ORDER
from keyline.plans import feed, messages, order_items, records, ticks
from keyline.sources.tables import read_table


def test_printed_lines_are_in_seq_order(spark, sf001, scratch):
    out = os.path.join(scratch, "lines")
    ticks.print_running_total(read_table(spark, sf001, "ticks"), out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    lines = []
    for p in parts:
        with open(os.path.join(out, p)) as fh:
            lines += fh.read().splitlines()
    exp = [r.line for r in ticks.running_total_lines_query(spark, sf001).orderBy("seq").collect()]
    assert lines == exp


def test_ingest_job_writes_table_and_quarantine(spark, sf001, scratch):
    log = read_table(spark, sf001, "order_messages")
    table, quarantine = os.path.join(scratch, "orders"), os.path.join(scratch, "rejects")
    messages.ingest_job(log, ORDER, table, quarantine)
    got = spark.read.parquet(table)
    exp = messages.ingest(log, ORDER)
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
    rej = spark.read.parquet(quarantine)
    assert rej.count() == messages.rejects(log, ORDER).count()


def test_publish_job_round_trips(spark, sf001, scratch):
    log = read_table(spark, sf001, "order_messages")
    out = os.path.join(scratch, "feed")
    messages.publish_job(log, ORDER, out)
    lines = spark.read.text(out)
    assert lines.exceptAll(messages.encoded(log, ORDER).select("value")).count() == 0


@pytest.mark.parametrize("query", [messages.order_ingest_query, messages.item_ingest_query])
def test_ingest_decodes_the_log_once(spark, sf001, query):
    rows = query(spark, sf001)
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString()
    final = plan.partition("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final


BATCH_QUERIES = [
    ticks.running_total_query, ticks.keyed_rolling_sum_query, ticks.tick_out_of_order_query,
    ticks.keyed_out_of_order_query, ticks.late_tick_summary_query, ticks.keyed_accumulator_query,
    messages.order_ingest_query, messages.item_ingest_query, messages.order_rejects_query,
    messages.order_encode_query, messages.item_render_query, messages.order_revenue_running_total_query,
    feed.order_feed_publish_query, feed.item_feed_publish_query,
    order_items.order_item_join_query, order_items.order_item_interval_join_query,
    order_items.items_per_order_query, records.key_records_query,
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_batch_plans_run_in_the_jvm(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
