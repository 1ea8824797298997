"""Event-time lateness with no allowed delay.

With ascending event time and no lateness allowance, the watermark after a
row is the highest event time seen so far. A row is dropped as late when a
row that arrived before it already reached or passed the end of its window.
This module computes that "high mark" per row with the bucketed prefix scan
of ``operators.running``, so the whole table is never funnelled through one
task even though the mark is global over all keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.operators.running import (DEFAULT_ROWS_PER_BUCKET, running_aggregate,
                                          running_max)


def prior_high(df: DataFrame, order: str, value: str, name: str = "high",
               keys: list[str] | None = None,
               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
               stats_from: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the highest ``value`` among rows strictly before, in ``order``."""
    return running_aggregate(df, keys or [], [order], {name: running_max(value)},
                             inclusive=False, rows_per_bucket=rows_per_bucket,
                             stats_from=stats_from)


def window_start_micros(ts_micros: Column, size_micros: int) -> Column:
    """Start of the epoch-aligned window of ``size_micros`` holding ``ts_micros``."""
    return ts_micros - F.pmod(ts_micros, F.lit(size_micros))


def is_late(high: Column, window_end: Column) -> Column:
    """A row is late when the prior high mark reached its window's end."""
    return F.coalesce(high >= window_end, F.lit(False))
