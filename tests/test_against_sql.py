"""Every job with equivalent SQL gives the same rows as that SQL on DuckDB.

Running jobs are run with small buckets so each key spans several of them.
"""

from __future__ import annotations

import functools
import os

import pytest

from streamfold.plans import (clean_sales, messages, names, numbers, people, posts, prices, readings, sales,
                              ticks, trades)
from tests.conftest import assert_same_rows, data_root

SMALL = 500  # rows per bucket: forces many buckets per key at test scale

CASES = [
    (names.names_prefix_count, names.NAMES_PREFIX_COUNT_SQL, ["name_lines"]),
    (functools.partial(names.names_prefix_running_count, rows_per_bucket=SMALL),
     names.NAMES_PREFIX_RUNNING_COUNT_SQL, ["name_lines"]),
    (people.people_places_inner_join, people.PEOPLE_PLACES_INNER_JOIN_SQL, ["people", "places"]),
    (people.people_places_left_join, people.PEOPLE_PLACES_LEFT_JOIN_SQL, ["people", "places"]),
    (people.people_places_right_join, people.PEOPLE_PLACES_RIGHT_JOIN_SQL, ["people", "places"]),
    (people.people_places_full_join, people.PEOPLE_PLACES_FULL_JOIN_SQL, ["people", "places"]),
    (people.people_places_state_counts, people.PEOPLE_PLACES_STATE_COUNTS_SQL,
     ["people", "places"]),
    (sales.sales_profit_by_month_category, sales.SALES_PROFIT_BY_MONTH_CATEGORY_SQL,
     ["sale_records"]),
    (functools.partial(sales.sales_month_top_products, rows_per_bucket=SMALL),
     sales.SALES_MONTH_TOP_PRODUCTS_SQL, ["sale_records"]),
    (numbers.numbers_iterate_to_target, numbers.NUMBERS_ITERATE_TO_TARGET_SQL, ["seed_feed"]),
    (sales.sales_daily_profit, sales.SALES_DAILY_PROFIT_SQL, ["sale_records"]),
    (clean_sales.sales_clean_table, clean_sales.SALES_CLEAN_TABLE_SQL, ["sale_records"]),
    (sales.sales_month_running_state, sales.SALES_MONTH_RUNNING_STATE_SQL, ["sale_records"]),
    (functools.partial(sales.sales_running_sum, rows_per_bucket=SMALL),
     sales.SALES_RUNNING_SUM_SQL, ["sale_records"]),
    (functools.partial(sales.sales_running_min, rows_per_bucket=SMALL),
     sales.SALES_RUNNING_MIN_SQL, ["sale_records"]),
    (functools.partial(sales.sales_running_max, rows_per_bucket=SMALL),
     sales.SALES_RUNNING_MAX_SQL, ["sale_records"]),
    (functools.partial(sales.sales_running_min_by, rows_per_bucket=SMALL),
     sales.SALES_RUNNING_MIN_BY_SQL, ["sale_records"]),
    (functools.partial(sales.sales_running_max_by, rows_per_bucket=SMALL),
     sales.SALES_RUNNING_MAX_BY_SQL, ["sale_records"]),
    (functools.partial(sales.sales_running_average, rows_per_bucket=SMALL),
     sales.SALES_RUNNING_AVERAGE_SQL, ["sale_records"]),
    (functools.partial(sales.sales_running_reduce, rows_per_bucket=SMALL),
     sales.SALES_RUNNING_REDUCE_SQL, ["sale_records"]),
    (functools.partial(sales.sales_count_trigger_totals, rows_per_bucket=SMALL),
     sales.SALES_COUNT_TRIGGER_TOTALS_SQL, ["sale_records"]),
    (sales.sales_tumbling_window_totals, sales.SALES_TUMBLING_WINDOW_TOTALS_SQL, ["sale_records"]),
    (sales.sales_sliding_window_totals, sales.SALES_SLIDING_WINDOW_TOTALS_SQL, ["sale_records"]),
    (functools.partial(sales.sales_session_totals, rows_per_bucket=SMALL),
     sales.SALES_SESSION_TOTALS_SQL, ["sale_records"]),
    (numbers.numbers_parity_split, numbers.NUMBERS_PARITY_SPLIT_SQL, ["number_feed"]),
    (messages.message_log_dedup, messages.MESSAGE_LOG_DEDUP_SQL, ["message_log"]),
    (messages.message_word_totals, messages.MESSAGE_WORD_TOTALS_SQL, ["message_log"]),
    (messages.message_word_hourly_counts, messages.MESSAGE_WORD_HOURLY_COUNTS_SQL,
     ["message_log"]),
    (functools.partial(messages.message_word_running_count, rows_per_bucket=5 * SMALL),
     messages.MESSAGE_WORD_RUNNING_COUNT_SQL, ["message_log"]),
    (messages.message_partition_offsets, messages.MESSAGE_PARTITION_OFFSETS_SQL, ["message_log"]),
    (posts.post_language_counts, posts.POST_LANGUAGE_COUNTS_SQL, ["post_feed"]),
    (posts.post_feed_rejects, posts.POST_FEED_REJECTS_SQL, ["post_feed"]),
    (posts.english_post_texts, posts.ENGLISH_POST_TEXTS_SQL, ["post_feed"]),
    (posts.english_post_word_counts, posts.ENGLISH_POST_WORD_COUNTS_SQL, ["post_feed"]),
    (posts.post_word_trends, posts.POST_WORD_TRENDS_SQL, ["post_feed"]),
    (trades.trade_prints_typed, trades.TRADE_PRINTS_TYPED_SQL, ["trade_prints"]),
    (trades.trade_prints_rejects, trades.TRADE_PRINTS_REJECTS_SQL, ["trade_prints"]),
    (functools.partial(trades.trade_late_prints, rows_per_bucket=SMALL),
     trades.TRADE_LATE_PRINTS_SQL, ["trade_prints"]),
    (functools.partial(trades.trade_minute_change_report, rows_per_bucket=SMALL),
     trades.TRADE_MINUTE_CHANGE_REPORT_SQL, ["trade_prints"]),
    (functools.partial(trades.trade_large_change_alerts, rows_per_bucket=SMALL),
     trades.TRADE_LARGE_CHANGE_ALERTS_SQL, ["trade_prints"]),
    (functools.partial(prices.trade_alert_outcomes, rows_per_bucket=SMALL),
     prices.TRADE_ALERT_OUTCOMES_SQL, ["trade_prints"]),
    (prices.trade_symbol_correlations, prices.TRADE_SYMBOL_CORRELATIONS_SQL, ["trade_prints"]),
    (functools.partial(ticks.ticks_event_time_window_sums, rows_per_bucket=SMALL),
     ticks.TICKS_EVENT_TIME_WINDOW_SUMS_SQL, ["tick_feed"]),
    (functools.partial(ticks.tick_late_rows, rows_per_bucket=SMALL),
     ticks.TICK_LATE_ROWS_SQL, ["tick_feed"]),
    (readings.reading_lines_typed, readings.READING_LINES_TYPED_SQL, ["reading_lines"]),
    (readings.reading_lines_rejects, readings.READING_LINES_REJECTS_SQL, ["reading_lines"]),
    (functools.partial(readings.readings_batch_of_five_sums, rows_per_bucket=SMALL),
     readings.READINGS_BATCH_OF_FIVE_SUMS_SQL, ["reading_lines"]),
    (functools.partial(readings.readings_open_group_state, rows_per_bucket=SMALL),
     readings.READINGS_OPEN_GROUP_STATE_SQL, ["reading_lines"]),
    (functools.partial(readings.reading_outliers, rows_per_bucket=SMALL),
     readings.READING_OUTLIERS_SQL, ["reading_lines"]),
]

ORDERED = [
    (sales.category_month_profit_table, sales.CATEGORY_MONTH_PROFIT_TOTALS_SQL),
    (sales.category_month_profit_sql, sales.CATEGORY_MONTH_PROFIT_SUM1_SQL),
]


def _name(fn):
    return getattr(fn, "func", fn).__name__


def _dirs():
    root = data_root()
    return [os.path.join(root, d) for d in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, d))]


@pytest.mark.parametrize("tables_dir", _dirs(), ids=os.path.basename)
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[_name(c[0]) for c in CASES])
def test_job_matches_sql(spark, job, sql, tables, tables_dir):
    assert_same_rows(job(spark, tables_dir), sql, tables_dir, tables)


@pytest.mark.parametrize("tables_dir", _dirs(), ids=os.path.basename)
@pytest.mark.parametrize("job,sql", ORDERED, ids=[_name(c[0]) for c in ORDERED])
def test_sorted_job_matches_sql_in_order(spark, job, sql, tables_dir):
    assert_same_rows(job(spark, tables_dir), sql, tables_dir, ["sale_records"], ordered=True)
