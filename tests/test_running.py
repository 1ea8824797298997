"""Bucketed running aggregates against a plain Python fold."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from streamfold.operators.running import (running_aggregate, running_count, running_max,
                                          running_min, running_sum)


def _rows(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot key holds most rows; null keys and null values occur.
        key = rng.choice(["hot"] * 6 + ["a", "b", None])
        value = rng.choice([None, rng.randint(-5, 5), 2_000_000_000])
        rows.append((i * 3 + rng.randint(0, 2), key, value))
    rng.shuffle(rows)
    return rows


def _fold(rows, inclusive=True):
    out = {}
    state = {}
    for seq, key, value in sorted(rows):
        s = state.setdefault(key, {"sum": None, "count": 0, "min": None, "max": None,
                                   "first": None})
        before = dict(s)
        if value is not None:
            s["sum"] = value if s["sum"] is None else s["sum"] + value
            s["min"] = value if s["min"] is None else min(s["min"], value)
            s["max"] = value if s["max"] is None else max(s["max"], value)
        s["count"] += 1
        if s["first"] is None:
            s["first"] = seq
        out[seq] = s.copy() if inclusive else before
    return out


@pytest.mark.parametrize("rows_per_bucket", [1, 7, 50, 10_000])
@pytest.mark.parametrize("inclusive", [True, False])
def test_matches_fold(spark, rows_per_bucket, inclusive):
    rows = _rows(300, rows_per_bucket)
    df = spark.createDataFrame(rows, "seq long, k string, v long").repartition(5)
    out = running_aggregate(df, ["k"], ["seq"], {
        "s": running_sum("v"), "c": running_count(), "lo": running_min("v"),
        "hi": running_max("v"), "first": running_min(F.struct("seq"))},
        inclusive=inclusive, rows_per_bucket=rows_per_bucket)
    expected = _fold(rows, inclusive)
    got = {r["seq"]: r for r in out.collect()}
    assert len(got) == len(rows)
    for seq, e in expected.items():
        g = got[seq]
        assert (g["s"], g["c"], g["lo"], g["hi"]) == (e["sum"], e["count"], e["min"], e["max"])
        assert (g["first"]["seq"] if g["first"] else None) == e["first"]


def test_no_keys_is_a_global_prefix(spark):
    rows = [(i, None, (i * 7919) % 101) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    out = running_aggregate(df, [], ["seq"], {"hi": running_max("v")}, inclusive=False,
                            rows_per_bucket=9)
    got = {r["seq"]: r["hi"] for r in out.collect()}
    best = None
    for seq, _, v in rows:
        assert got[seq] == best
        best = v if best is None else max(best, v)


def test_timestamp_order_column(spark):
    df = spark.sql("SELECT id AS seq, timestamp_seconds(id DIV 3) AS ts, 'k' AS k "
                   "FROM range(0, 90)")
    out = running_aggregate(df, ["k"], ["ts", "seq"], {"n": running_count()}, rows_per_bucket=4)
    assert sorted(r["n"] for r in out.collect()) == list(range(1, 91))


def test_hot_key_is_split_across_tasks(spark):
    df = spark.range(0, 4000).selectExpr("id AS seq", "'hot' AS k", "id AS v")
    out = running_aggregate(df, ["k"], ["seq"], {"s": running_sum("v")}, rows_per_bucket=500)
    # Keep adaptive execution from merging the tiny test partitions.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(sizes) > 1
    assert max(r["count"] for r in sizes) < 4000
    assert out.agg(F.max("s")).first()[0] == sum(range(4000))


def test_timestamp_and_date_keys_with_nulls(spark):
    df = spark.sql("SELECT id AS seq, CASE WHEN id % 3 = 0 THEN NULL "
                   "ELSE timestamp_seconds(id % 2) END AS k, CAST(NULL AS DATE) AS d "
                   "FROM range(0, 30)")
    out = running_aggregate(df, ["k", "d"], ["seq"], {"n": running_count()}, rows_per_bucket=4)
    last = {(r["k"], r["d"]): r["n"] for r in out.groupBy("k", "d").agg(F.max("n").alias("n"))
            .collect()}
    sizes = {(r["k"], r["d"]): r["count"] for r in df.groupBy("k", "d").count().collect()}
    assert last == sizes


def test_far_out_order_values_do_not_collapse_buckets(spark):
    # Made-up arrival numbers: dense, plus one far beyond the rest.
    df = spark.sql("SELECT CASE WHEN id = 3999 THEN 1000000000000000 ELSE id END AS seq, "
                   "'hot' AS k, id AS v FROM range(0, 4000)")
    out = running_aggregate(df, ["k"], ["seq"], {"s": running_sum("v")}, rows_per_bucket=500)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(r["count"] for r in sizes) < 2000
    assert out.agg(F.max("s")).first()[0] == sum(range(4000))
    assert [r["s"] for r in out.orderBy("seq").limit(3).collect()] == [0, 1, 3]


def test_bucket_plan_balances_uneven_order_values(spark):
    from streamfold.operators.running import add_buckets, plan_buckets

    # Quadratic spacing: equal-width ranges would put a third of the rows in the first one.
    df = spark.range(0, 4000).selectExpr("id * id AS seq")
    plan = plan_buckets(df, "seq", 500)
    sizes = [r["count"] for r in add_buckets(df.selectExpr("CAST(seq AS DOUBLE) AS x"), "x", plan)
             .groupBy("__bucket").count().collect()]
    assert plan.buckets >= 8 and sum(sizes) == 4000
    assert max(sizes) <= 2 * 500
