"""Time windows, sessions and count-based groups over keyed records."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.operators.running import (DEFAULT_ROWS_PER_BUCKET, running_aggregate,
                                          running_count, running_max)


def window_summary(df: DataFrame, keys: list[str], ts: str, size: str,
                   slide: str | None, aggs: dict[str, Column],
                   merge: dict[str, Column] | None = None) -> DataFrame:
    """Group rows into epoch-aligned, half-open time windows per key.

    Each row falls in ``size / slide`` windows; empty windows emit nothing.
    The window is part of the grouping key, so a hot key spreads across
    many groups and partial aggregation runs before the shuffle.

    ``merge`` merges results of ``aggs``. With it, rows of sliding windows are summed up
    per piece of time that no window begins or ends in, and only the sums are copied into
    every window. A task that reads many rows then holds each of them once.
    """
    if slide and merge:
        return _merged_pieces(df, keys, ts, size, slide, aggs, merge)
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (df.groupBy(*keys, win.alias("__w"))
              .agg(*[expr.alias(name) for name, expr in aggs.items()])
              .select(*keys, F.col("__w.start").alias("window_start"),
                      F.col("__w.end").alias("window_end"), *aggs))


def _merged_pieces(df: DataFrame, keys: list[str], ts: str, size: str, slide: str,
                   aggs: dict[str, Column], merge: dict[str, Column]) -> DataFrame:
    lengths = df.sparkSession.sql("SELECT " + ", ".join(
        f"unix_micros(timestamp_seconds(0) + INTERVAL '{x}')" for x in (size, slide))).first()
    piece = F.window(ts, f"{math.gcd(*lengths)} microseconds")["start"]
    pieces = df.withColumn("__piece", piece).groupBy(*keys, "__piece").agg(
        *[expr.alias(name) for name, expr in aggs.items()])
    copies = pieces.withColumn("__w", F.window("__piece", size, slide)).select(
        *keys, F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"), *aggs)
    # A window has few pieces, so they are moved as they are, not merged before.
    return copies.repartition(*keys, "window_start").groupBy(*keys, "window_start", "window_end").agg(
        *[expr.alias(name) for name, expr in merge.items()])


def merge_spans(spans: DataFrame, keys: list[str], gap_seconds: float, aggs: dict[str, Column],
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Join spans of time (``first_ts`` to ``last_ts``) that lie at most a gap apart.

    Spans of a key may overlap. ``aggs`` merge the other columns. Both passes
    use the bucketed running aggregate, so a key with most of the spans still
    runs in parallel.
    """
    order = ["first_ts", "last_ts", "__tie"]
    gap_us = int(round(gap_seconds * 1_000_000))
    spans = spans.withColumn("__tie", F.monotonically_increasing_id())
    reached = running_aggregate(spans, keys, order, {"__reached": running_max("last_ts")},
                                inclusive=False, rows_per_bucket=rows_per_bucket,
                                stats_from=spans)
    apart = F.unix_micros("first_ts") - F.unix_micros("__reached") > gap_us
    starts = reached.withColumn(
        "__start", F.when(F.col("__reached").isNull() | apart, F.col("first_ts")))
    joined = running_aggregate(starts, keys, order, {"__session": running_max("__start")},
                               rows_per_bucket=rows_per_bucket, stats_from=spans)
    return (joined.groupBy(*keys, "__session")
            .agg(F.max("last_ts").alias("last_ts"), *[e.alias(n) for n, e in aggs.items()])
            .select(*keys, F.col("__session").alias("first_ts"), "last_ts", *aggs))


def gap_cells(df: DataFrame, keys: list[str], ts: str, gap_seconds: float,
              aggs: dict[str, Column]) -> DataFrame:
    """Reduce rows to one span per key and gap-sized cell of time.

    Rows of one cell always share a session, so only spans need to be compared.
    """
    gap_us = int(round(gap_seconds * 1_000_000))
    cell = F.floor(F.unix_micros(ts) / F.lit(gap_us)) if gap_us else F.unix_micros(ts)
    return (df.groupBy(*keys, cell.alias("__cell"))
            .agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
                 *[e.alias(n) for n, e in aggs.items()])
            .drop("__cell"))


def count_groups(df: DataFrame, keys: list[str], order: list[str], n: int,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                 stats_from: DataFrame | None = None,
                 initial: DataFrame | None = None) -> DataFrame:
    """Number each key's rows into consecutive groups of ``n`` (from 1).

    Adds ``row_no`` (1-based position within the key) and ``group_no``.
    ``initial`` holds the last ``row_no`` of keys that had rows before.
    """
    numbered = running_aggregate(df, keys, order, {"row_no": running_count()},
                                 rows_per_bucket=rows_per_bucket, stats_from=stats_from,
                                 initial=initial)
    return numbered.withColumn("group_no", F.floor((F.col("row_no") - 1) / n).cast("long") + 1)
