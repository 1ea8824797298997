"""Repaired sales and current message values. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt

from streamfold.plans.clean_sales import repaired_sales, write_clean_sales
from streamfold.session import scratch_path
from streamfold.streaming.jobs import MESSAGES_SCHEMA, SALES_SCHEMA
from streamfold.streaming.latest import LatestValuesJob

T0 = dt.datetime(2026, 3, 1, 0, 30)


def test_sales_are_repaired_or_set_aside(spark):
    rows = [(1, T0, "29-02-2096", None, "A", " p ", 1), (2, T0, "02-03-2062", "May", None, "p", 2),
            (3, T0, "31-02-2026", "JUNE", "a", "p", 3), (4, T0, "2026-12-31", "x", "A", None, 4),
            (5, T0, None, "x", "b", "q", 5), (6, T0, "01-01-2026", "x", "b", "q", None),
            (7, T0, None, "May", None, None, 7)]
    good, bad = write_clean_sales(spark.createDataFrame(rows, SALES_SCHEMA), scratch_path(spark, "sales"))
    assert {r.seq: (str(r.sale_day), r.month, r.category, r.product) for r in good.collect()} == {
        1: ("2024-02-29", "February", "A", "p"), 2: ("2025-03-02", "March", "A", "p"),
        3: ("None", "June", "A", "p"), 4: ("2026-12-31", "December", "A", None), 7: ("None", "May", None, None)}
    assert {r.seq: r.reason for r in bad.collect()} == {5: "no month", 6: "no profit"}


def test_sales_are_not_moved_to_small_tables_of_frequencies(spark):
    rows = [(i, T0, "01-01-2026", None, "Aa"[i % 2], "p", i) for i in range(9)]
    repaired = repaired_sales(spark.createDataFrame(rows, SALES_SCHEMA))
    assert "SortMergeJoin" not in repaired._jdf.queryExecution().executedPlan().toString()
    assert {r.category for r in repaired.collect()} == {"A"}


def test_no_sales_give_an_empty_table(spark):
    good, bad = write_clean_sales(spark.createDataFrame([], SALES_SCHEMA), scratch_path(spark, "sales"))
    assert good.count() == bad.count() == 0


def test_current_values_do_not_depend_on_the_order_of_arrival(spark):
    later = T0 + dt.timedelta(hours=1)
    batches = [[("t", 0, 5, later, "a", None), ("t", 0, 6, T0, "b", "old"), ("t", 0, 7, T0, None, "x")],
               [("t", 0, 1, T0, "a", "older"), ("t", 1, 2, T0, "b", ""), ("u", 0, 1, T0, "", " ")],
               [("t", 0, 6, T0, "b", "old"), ("u", 0, 1, T0, "", " ")]]
    job = LatestValuesJob(spark, scratch_path(spark, "latest"))
    for number, rows in enumerate(batches):
        job(spark.createDataFrame(rows, MESSAGES_SCHEMA), number)
    assert sorted((r.topic, r.key, r.value, r.partition, r.offset) for r in job.read().collect()) == [
        ("t", "b", "", 1, 2), ("u", "", " ", 0, 1)]
