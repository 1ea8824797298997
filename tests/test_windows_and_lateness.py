"""Sessions, groups of n, window summaries and the late-row rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from streamfold.operators.lateness import is_late, prior_high
from streamfold.operators.windows import count_groups, gap_cells, merge_spans, window_summary

T0 = dt.datetime(2026, 6, 1, 0, 0, 0)


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_sessions_split_only_past_the_gap(spark):
    # Gaps: exactly 1 s (same session), equal times (same), 1.000001 s (new session).
    times = [0, 1, 1, 2.000001, 5, 5.5]
    rows = [(i, "June", _at(t)) for i, t in enumerate(times)] + [(10, "July", _at(0))]
    df = spark.createDataFrame(rows, "seq long, month string, ts timestamp")
    aggs = {"seqs": F.collect_list("seq")}
    merged = {"seqs": F.sort_array(F.flatten(F.collect_list("seqs")))}
    cells = gap_cells(df, ["month"], "ts", 1.0, aggs)
    out = merge_spans(cells, ["month"], 1.0, merged, rows_per_bucket=2)
    got = sorted((r["month"], r["first_ts"], r["last_ts"], r["seqs"]) for r in out.collect())
    assert got == [("July", _at(0), _at(0), [10]), ("June", _at(0), _at(1), [0, 1, 2]),
                   ("June", _at(2.000001), _at(2.000001), [3]), ("June", _at(5), _at(5.5), [4, 5])]


def test_overlapping_and_equal_spans_merge(spark):
    spans = [(0, 9, 1), (2, 3, 2), (10, 10, 4), (10, 10, 8), (11.5, 12, 16), (11.5, 12, 32)]
    df = spark.createDataFrame([(None, _at(a), _at(b), n) for a, b, n in spans],
                               "k string, first_ts timestamp, last_ts timestamp, n long")
    out = merge_spans(df, ["k"], 1.0, {"n": F.sum("n")}, rows_per_bucket=2)
    assert sorted((r["first_ts"], r["last_ts"], r["n"]) for r in out.collect()) == [
        (_at(0), _at(10), 15), (_at(11.5), _at(12), 48)]


def test_count_groups(spark):
    rows = [(s, k, 1) for k, n in (("a", 4), ("b", 5), ("c", 9), ("d", 10)) for s in range(n)]
    df = spark.createDataFrame([(i * 10 + s, k, v) for i, (s, k, v) in enumerate(rows)],
                               "seq long, key string, v long")
    out = count_groups(df, ["key"], ["seq"], 5, rows_per_bucket=3)
    sizes = {(r["key"], r["group_no"]): r["count"]
             for r in out.groupBy("key", "group_no").count().collect()}
    assert sizes == {("a", 1): 4, ("b", 1): 5, ("c", 1): 5, ("c", 2): 4, ("d", 1): 5, ("d", 2): 5}


def test_window_summary_boundaries(spark):
    rows = [(1, "m", _at(0), 1), (2, "m", _at(1.999999), 2), (3, "m", _at(2), 4)]
    df = spark.createDataFrame(rows, "seq long, month string, ts timestamp, v int")
    tumbling = window_summary(df, ["month"], "ts", "2 seconds", None, {"s": F.sum("v")})
    assert sorted((r["window_start"], r["s"]) for r in tumbling.collect()) == [
        (_at(0), 3), (_at(2), 4)]
    sliding = window_summary(df, ["month"], "ts", "2 seconds", "1 second", {"n": F.count("*")})
    assert sum(r["n"] for r in sliding.collect()) == 2 * len(rows)


def test_sliding_windows_copy_sums_not_rows(spark):
    rows = [("m" if i % 3 else None, _at(i * 0.37 - 5), i) for i in range(60)]
    df = spark.createDataFrame(rows, "month string, ts timestamp, v long")
    aggs = {"s": F.sum("v"), "n": F.count("*")}
    for size, slide in (("2 seconds", "1 second"), ("3 seconds", "2 seconds")):
        merged = window_summary(df, ["month"], "ts", size, slide, aggs, {"s": F.sum("s"), "n": F.sum("n")})
        plain = window_summary(df, ["month"], "ts", size, slide, aggs)
        assert sorted(map(repr, merged.collect())) == sorted(map(repr, plain.collect()))
        plan = merged._jdf.queryExecution().optimizedPlan().toString()  # the first step stands last
        assert plan.rindex("Expand") < plan.rindex("Aggregate")


def test_late_rows(spark):
    # Window size 5000 ms. Tick 3 (ts 4000) follows a tick at 5000: its window closed.
    ticks = [(1, 1000), (2, 5000), (3, 4000), (4, 9999), (5, 5001), (6, 10000), (7, 9000)]
    df = spark.createDataFrame(ticks, "seq long, ts long")
    marked = prior_high(df, "seq", "ts", "high", rows_per_bucket=2)
    end = F.col("ts") - F.pmod("ts", F.lit(5000)) + 5000
    late = sorted(r["seq"] for r in marked.filter(is_late(F.col("high"), end)).collect())
    assert late == [3, 7]
