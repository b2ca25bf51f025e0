"""Tick jobs: oracle SQL at sf0.01 and on the odd table, plus hand-worked cases."""

from __future__ import annotations

import pytest

from duck import normalize, run_sql
from keyline.plans import ticks as T

SQL_CASES = [
    (T.running_total_query, T.RUNNING_TOTAL_SQL),
    (T.running_total_lines_query, T.RUNNING_TOTAL_LINES_SQL),
    (T.running_total_int32_query, T.RUNNING_TOTAL_INT32_SQL),
    (T.global_accumulator_query, T.GLOBAL_ACCUMULATOR_SQL),
    (T.keyed_accumulator_query, T.KEYED_ACCUMULATOR_SQL),
    (T.keyed_rolling_sum_query, T.KEYED_ROLLING_SUM_SQL),
    (T.tick_out_of_order_query, T.TICK_OUT_OF_ORDER_SQL),
    (T.keyed_out_of_order_query, T.KEYED_OUT_OF_ORDER_SQL),
    (T.late_tick_summary_query, T.LATE_TICK_SUMMARY_SQL),
    (T.tick_downsample_query, T.TICK_DOWNSAMPLE_SQL),
    (T.tick_sessions_query, T.TICK_SESSIONS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_matches_oracle_sql(spark, data_dir, folder_name, query, sql):
    folder = f"{data_dir}/{folder_name}"
    got = normalize(tuple(r) for r in query(spark, folder).collect())
    exp = normalize(run_sql(folder, sql, ["ticks"]))
    assert len(got) == len(exp)
    assert got == exp


def _ticks(spark, rows, keys=None):
    data = [(seq, (keys[i] if keys else "x"), v, ts) for i, (seq, v, ts) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, key string, value int, ts_ms long")


HAND = [(0, 3, 1000), (1, 0, 1200), (2, 9, 1400), (3, 4, 900), (4, 5, 1600)]


@pytest.mark.parametrize("width", [1, 2, 3, 100])
def test_hand_worked_running_total(spark, width):
    df = T.running_total(_ticks(spark, HAND), width=width)
    assert df.columns == ["seq", "key", "total", "first_ts_ms", "ts_ms"]
    got = sorted(tuple(r) for r in df.collect())
    assert got == [
        (0, "rs", 3, 1000, 1000), (1, "rs", 3, 1000, 1200), (2, "rs", 12, 1000, 1400),
        (3, "rs", 16, 1000, 900), (4, "rs", 21, 1000, 1600),
    ]
    lines = sorted(tuple(r) for r in T.running_total_lines(df).collect())
    assert [l for _, l in lines] == ["(rs,3,1000)", "(rs,3,1000)", "(rs,12,1000)", "(rs,16,1000)", "(rs,21,1000)"]


def test_hand_worked_accumulator_and_flags(spark):
    acc = T.global_accumulator(_ticks(spark, HAND)).collect()
    assert [tuple(r) for r in acc] == [("1", 21, 1600)]
    acc4 = T.global_accumulator(_ticks(spark, HAND[:4])).collect()
    assert [tuple(r) for r in acc4] == [("1", 16, 900)]
    flags = sorted((r.seq, r.out_of_order, r.max_seen_ms, r.watermark_ms)
                   for r in T.tick_out_of_order(_ticks(spark, HAND), width=2).collect())
    assert flags == [(0, False, 1000, 999), (1, False, 1200, 1199), (2, False, 1400, 1399),
                     (3, True, 1400, 1399), (4, False, 1600, 1599)]
    equal = T.tick_out_of_order(_ticks(spark, [(0, 1, 1000), (1, 1, 1000)]), width=1).collect()
    assert [r.out_of_order for r in equal] == [False, False]


def test_keys_merge_and_null_keys(spark):
    ticks = _ticks(spark, [(0, 1, 10), (1, 2, 20), (2, 3, 30), (3, 4, 5), (4, 5, 40)],
                   keys=["a", "b", "a", None, None])
    acc = sorted((r.key or "", r.total, r.last_ts_ms) for r in T.keyed_accumulator(ticks).collect())
    assert acc == [("", 9, 40), ("a", 4, 30), ("b", 2, 20)]
    krs = sorted((r.seq, r.key, r.total, r.first_ts_ms) for r in T.keyed_rolling_sum(ticks, width=2).collect())
    assert krs == [(0, "a", 1, 10), (1, "b", 2, 20), (2, "a", 4, 10), (3, None, 4, 5), (4, None, 9, 5)]
    merged = sorted((r.seq, r.total) for r in T.running_total(ticks, width=2).collect())
    assert merged == [(0, 1), (1, 3), (2, 6), (3, 10), (4, 15)]


def test_overflow_and_wrap(spark):
    ticks = _ticks(spark, [(0, 2147483647, 1), (1, 1, 2)])
    totals = T.running_total(ticks, width=1)
    assert sorted((r.seq, r.total) for r in totals.collect()) == [(0, 2147483647), (1, 2147483648)]
    wrapped = T.running_total_int32(totals)
    assert sorted((r.seq, r.total) for r in wrapped.collect()) == [(0, 2147483647), (1, -2147483648)]


def test_empty_input_gives_no_rows(spark):
    empty = _ticks(spark, [])
    assert T.running_total(empty).count() == 0
    assert T.global_accumulator(empty).count() == 0
    assert T.keyed_accumulator(empty).count() == 0


def test_late_summary_laws(spark, data_dir):
    rows = T.late_tick_summary_query(spark, f"{data_dir}/odd").collect()
    for r in rows:
        assert 0 <= r.late_ticks < r.ticks
        assert (r.max_lag_ms == 0) == (r.late_ticks == 0)


def test_result_does_not_depend_on_bucket_width(spark, sf001):
    from keyline.sources.tables import read_table
    ticks = read_table(spark, sf001, "ticks")
    base = T.keyed_rolling_sum(ticks, width=10_000_000)
    for w in (1_000, 77_777):
        other = T.keyed_rolling_sum(ticks, width=w)
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0
