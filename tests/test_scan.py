"""The bucketed running-aggregate operator against a brute-force scan."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyline.operators.scan import BUCKET, Running, bucket_layout, running, with_bucket

SPECS = [
    Running("s_in", "sum", "v"),
    Running("s_ex", "sum", "v", inclusive=False),
    Running("m_in", "max", "t"),
    Running("m_ex", "max", "t", inclusive=False),
    Running("n_in", "min", "t"),
    Running("c_ex", "count", inclusive=False),
    Running("first", "first", "t"),
]


def brute(rows, keyed):
    out = {}
    groups = {}
    for pos, key, v, t in sorted(rows):
        g = groups.setdefault(key if keyed else 0, [])
        before = list(g)
        g.append((v, t))
        vs = [x[0] for x in g]
        ts = [x[1] for x in g]
        out[pos] = (
            sum(vs),
            sum(x[0] for x in before),
            max(ts),
            max((x[1] for x in before), default=None),
            min(ts),
            len(before),
            g[0][1],
        )
    return out


rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "A", "a ", None, "ü"]),
        st.integers(-(2**31), 2**31 - 1),
        st.integers(0, 50),
    ),
    min_size=0,
    max_size=40,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, width=st.integers(1, 12), gap=st.integers(1, 5), keyed=st.booleans())
def test_running_matches_brute_force(spark, rows, width, gap, keyed):
    data = [(i * gap, k, v, t) for i, (k, v, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "pos long, k string, v int, t long")
    out = running(df, "pos", SPECS, keys=["k"] if keyed else [], width=width)
    got = {r.pos: tuple(r[s.name] for s in SPECS) for r in out.collect()}
    assert got == brute(data, keyed)


def test_partition_count_does_not_matter(spark):
    data = [(i, f"k{i % 3}", i * 7 % 11, (i * 13) % 17) for i in range(200)]
    df = spark.createDataFrame(data, "pos long, k string, v int, t long")
    base = running(df, "pos", SPECS, keys=["k"], width=16)
    for parts in (1, 5, 13):
        other = running(df.repartition(parts), "pos", SPECS, keys=["k"], width=16)
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_no_single_partition_window_over_rows(spark):
    df = spark.range(1000).select(F.col("id").alias("pos"), F.lit(1).alias("v"))
    plan = running(df, "pos", [Running("s", "sum", "v")], width=100)._jdf.queryExecution().executedPlan().toString()
    # the only single-partition exchange is the one over the small bucket table
    assert plan.count("SinglePartition") <= 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _bucket_sizes(df, layout):
    """Rows of each bucket in bucket order; buckets must follow the positions."""
    rows = with_bucket(df, "pos", layout).select("pos", BUCKET).orderBy("pos").collect()
    buckets = [r[BUCKET] for r in rows]
    assert buckets == sorted(buckets)
    return list(Counter(buckets).values())


POSITIONS = {
    "outliers": [*range(10_000), 10**15, 2 * 10**15],
    "gap": [*range(5_000), *range(10**12, 10**12 + 5_000)],
    "densities": [*range(6_000), *range(6_000, 6_000 + 4_000 * 10**6, 10**6)],
    "far from zero": range(-(2**62), -(2**62) + 10_000 * 4096, 4096),
}


@pytest.mark.parametrize("positions", POSITIONS.values(), ids=POSITIONS)
@pytest.mark.parametrize("wanted", [8, 100])
def test_buckets_follow_density(spark, positions, wanted):
    df = spark.createDataFrame([(p,) for p in positions], "pos long")
    layout = bucket_layout(df, "pos", min_buckets=wanted)
    sizes = _bucket_sizes(df, layout)
    assert len(sizes) >= wanted and max(sizes) <= 1.6 * len(positions) / wanted
    out = running(df.withColumn("v", F.lit(1)), "pos", [Running("c", "count")], width=layout)
    assert [r.c for r in out.orderBy("pos").collect()] == list(range(1, len(positions) + 1))


def test_hot_key_is_spread_over_buckets(spark):
    # One key holds a third of all rows, the rest are spread over many keys.
    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 97}", 1) for i in range(30_000)]
    df = spark.createDataFrame(rows, "pos long, k string, v int")
    layout = bucket_layout(df, "pos", min_buckets=16)
    sizes = _bucket_sizes(df.where("k = 'hot'"), layout)
    assert len(sizes) >= 16 and max(sizes) <= 30_000 // 16
    out = running(df, "pos", [Running("c", "count")], keys=["k"], width=layout)
    assert out.where("k = 'hot'").agg(F.max("c")).first()[0] == 10_000


@pytest.mark.parametrize("keyed", [False, True])
def test_big_side_is_shuffled_once_without_broadcast(spark, sf001, keyed):
    from keyline.plans import ticks as T

    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in old:
            spark.conf.set(k, "-1")
        query = T.keyed_rolling_sum_query if keyed else T.running_total_query
        df = query(spark, sf001)
        df.write.format("noop").mode("overwrite").save()
        lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
        start = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line)
        indent = len(lines[start]) - len(lines[start].lstrip(" +-:"))
        left = []
        for line in lines[start + 1:]:
            body = line[indent:]
            if not body.startswith(":"):
                break
            left.append(body)
        assert sum("Exchange" in line for line in left) == 1
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
