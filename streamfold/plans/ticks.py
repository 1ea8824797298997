"""Unkeyed event-time windows over the tick feed (``tick_feed``).

Event time is ``ts_ms`` (epoch milliseconds, UTC); ticks arrive in ``seq``
order. A tick is dropped as late when an earlier tick already reached the
end of its window, the rule of an ascending watermark with no delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.operators.lateness import is_late, prior_high
from streamfold.operators.running import DEFAULT_ROWS_PER_BUCKET
from streamfold.sources.tables import read_table


def mark_ticks(ticks: DataFrame, size_ms: int, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
               high: int | None = None) -> DataFrame:
    """Ticks with the bounds of their window and the highest time of any tick before them.

    ``high`` is the highest time that was reached before all of these ticks.
    """
    marked = prior_high(ticks, "seq", "ts_ms", "high_ts_ms", rows_per_bucket=rows_per_bucket)
    if high is not None:
        marked = marked.withColumn("high_ts_ms", F.greatest("high_ts_ms", F.lit(high)))
    start = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(size_ms))
    return marked.select("*", start.alias("start_ms"), (start + F.lit(size_ms)).alias("end_ms"))


def window_totals(ticks: DataFrame) -> DataFrame:
    """Value sum and count per window. The window is the grouping key, so this runs in parallel."""
    return ticks.groupBy("start_ms", "end_ms").agg(
        F.sum("value").cast("long").alias("value_sum"), F.count(F.lit(1)).alias("tick_count"))


def window_rows(totals: DataFrame) -> DataFrame:
    """Window totals with their bounds as timestamps."""
    return totals.select(F.timestamp_millis("start_ms").alias("window_start"),
                         F.timestamp_millis("end_ms").alias("window_end"), "value_sum", "tick_count")


def late_rows(late: DataFrame) -> DataFrame:
    """Late ticks with their window and the high mark that closed it."""
    return late.select("seq", "ts_ms", F.timestamp_millis("start_ms").alias("window_start"),
                       "high_ts_ms")


def _windowed(spark, tables_dir, size_ms, rows_per_bucket):
    ticks = read_table(spark, tables_dir, "tick_feed").select("seq", "ts_ms", "value")
    return mark_ticks(ticks, size_ms, rows_per_bucket)


def ticks_event_time_window_sums(spark: SparkSession, tables_dir: str, size_ms: int = 5000,
                                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Value sum and count per epoch-aligned window, over ticks that were not late."""
    rows = _windowed(spark, tables_dir, size_ms, rows_per_bucket)
    return window_rows(window_totals(rows.filter(~is_late(F.col("high_ts_ms"), F.col("end_ms")))))


def tick_late_rows(spark: SparkSession, tables_dir: str, size_ms: int = 5000,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The ticks the window job drops, with the high mark that closed their window."""
    rows = _windowed(spark, tables_dir, size_ms, rows_per_bucket)
    return late_rows(rows.filter(is_late(F.col("high_ts_ms"), F.col("end_ms"))))


_MARKED = """
WITH h AS (SELECT *, MAX(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS high_ts_ms, (ts_ms // 5000) * 5000 AS start_ms FROM tick_feed)
"""

TICKS_EVENT_TIME_WINDOW_SUMS_SQL = _MARKED + """
SELECT to_timestamp(start_ms / 1000.0) AS window_start,
       to_timestamp((start_ms + 5000) / 1000.0) AS window_end,
       CAST(SUM(value) AS BIGINT) AS value_sum, COUNT(*) AS tick_count
FROM h WHERE high_ts_ms IS NULL OR high_ts_ms < start_ms + 5000 GROUP BY start_ms
"""

TICK_LATE_ROWS_SQL = _MARKED + """
SELECT seq, ts_ms, to_timestamp(start_ms / 1000.0) AS window_start, high_ts_ms
FROM h WHERE high_ts_ms >= start_ms + 5000
"""
