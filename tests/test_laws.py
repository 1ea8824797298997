"""Relations that must hold between jobs, and properties of their plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamfold.plans import (messages, names, people, posts, readings, sales, ticks, trades)
from tests.conftest import scale_dir

@pytest.fixture(scope="module")
def tables_dir():
    return scale_dir("sf0.01")


def _dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_last_running_values_equal_month_state(spark, tables_dir):
    state = {r["month"]: r for r in sales.sales_month_running_state(spark, tables_dir).collect()}
    last = (sales.sales_running_sum(spark, tables_dir).groupBy("month")
            .agg(F.max_by("profit_sum", "seq").alias("total")))
    assert _dict(last, "month", "total") == {m: r["profit_sum"] for m, r in state.items()}
    low = (sales.sales_running_min(spark, tables_dir).groupBy("month")
           .agg(F.max_by("profit_min", "seq").alias("v")))
    assert _dict(low, "month", "v") == {m: r["profit_min"] for m, r in state.items()}


def test_count_trigger_rows_per_month(spark, tables_dir):
    state = _dict(sales.sales_month_running_state(spark, tables_dir), "month", "sale_count")
    fired = _dict(sales.sales_count_trigger_totals(spark, tables_dir).groupBy("month").count(),
                  "month", "count")
    assert {m: c // 5 for m, c in state.items() if c >= 5} == fired


def test_sliding_windows_hold_every_sale_twice(spark, tables_dir):
    counted = sales.counted_sales(spark, tables_dir).count()
    sliding = sales.sales_sliding_window_totals(spark, tables_dir).agg(F.sum("sale_count")).first()[0]
    assert sliding == 2 * counted


def test_word_totals_are_last_running_counts(spark, tables_dir):
    totals = _dict(messages.message_word_totals(spark, tables_dir), "word", "word_count")
    running = (messages.message_word_running_count(spark, tables_dir).groupBy("word")
               .agg(F.max("running_count").alias("c")))
    assert _dict(running, "word", "c") == totals
    hourly = (messages.message_word_hourly_counts(spark, tables_dir).groupBy("word")
              .agg(F.sum("word_count").alias("c")))
    assert _dict(hourly, "word", "c") == totals


def test_names_running_count_ends_at_total(spark, tables_dir):
    totals = _dict(names.names_prefix_count(spark, tables_dir), "line", "line_count")
    last = (names.names_prefix_running_count(spark, tables_dir).groupBy("line")
            .agg(F.max("running_count").alias("c")))
    assert _dict(last, "line", "c") == totals


def test_reading_groups_cover_every_valid_reading(spark, tables_dir):
    per_key = _dict(readings.reading_lines_typed(spark, tables_dir).groupBy("key").count(),
                    "key", "count")
    full = _dict(readings.readings_batch_of_five_sums(spark, tables_dir).groupBy("key").count(),
                 "key", "count")
    pending = _dict(readings.readings_open_group_state(spark, tables_dir), "key", "pending_count")
    assert all(5 * full.get(k, 0) + pending.get(k, 0) == c for k, c in per_key.items())
    typed = readings.reading_lines_typed(spark, tables_dir).count()
    rejected = readings.reading_lines_rejects(spark, tables_dir).count()
    assert typed + rejected == spark.read.parquet(f"{tables_dir}/reading_lines.parquet").count()


def test_ticks_kept_plus_late_is_everything(spark, tables_dir):
    kept = ticks.ticks_event_time_window_sums(spark, tables_dir).agg(F.sum("tick_count")).first()[0]
    late = ticks.tick_late_rows(spark, tables_dir).count()
    assert kept + late == spark.read.parquet(f"{tables_dir}/tick_feed.parquet").count()


def test_state_counts_add_up_to_inner_join(spark, tables_dir):
    pairs = people.people_places_state_counts(spark, tables_dir).agg(F.sum("pair_count")).first()[0]
    assert pairs == people.people_places_inner_join(spark, tables_dir).count()


def test_posts_split_into_valid_and_rejected(spark, tables_dir):
    valid = posts.post_language_counts(spark, tables_dir).agg(F.sum("post_count")).first()[0]
    assert valid + posts.post_feed_rejects(spark, tables_dir).count() == \
        spark.read.parquet(f"{tables_dir}/post_feed.parquet").count()


def test_results_do_not_depend_on_partitioning(spark, tables_dir):
    base = sorted(tuple(r) for r in sales.sales_running_max_by(spark, tables_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(tuple(r) for r in sales.sales_running_max_by(spark, tables_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


BUILT_IN = [sales.sales_running_sum, sales.sales_session_totals, trades.trade_minute_change_report,
            ticks.ticks_event_time_window_sums, readings.readings_batch_of_five_sums,
            messages.message_word_running_count, people.people_places_full_join,
            names.names_prefix_running_count]


@pytest.mark.parametrize("job", BUILT_IN, ids=lambda f: f.__name__)
def test_built_in_plans_have_no_python_and_no_unbounded_single_task(spark, tables_dir, job):
    plan = job(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
    # Only the prefix over the summed buckets may run in one task: a table of one row per bucket.
    lines = plan.splitlines()
    for at, line in enumerate(lines):
        if "SinglePartition" in line:
            below = next(x for x in lines[at + 1:] if "Project" not in x)
            assert "HashAggregate(keys=[__bucket#" in below, below
        if "Window [" in line and "], [], [" in line:
            assert "], [], [__bucket#" in line, line
