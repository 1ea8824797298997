"""Tick windows over a feed that arrives in micro-batches, with the batch job's rule for lateness.

A tick is late when any tick before it reached the end of its window, in the same
batch or an earlier one. A window is written once a tick has reached its end, since all
later ticks for it are late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.operators.lateness import is_late
from streamfold.operators.running import DEFAULT_ROWS_PER_BUCKET
from streamfold.plans.ticks import late_rows, mark_ticks, window_rows, window_totals
from streamfold.streaming.versioned import (latest_version, read_all_versions, read_version,
                                            write_state, write_version)

OPEN = "start_ms BIGINT, end_ms BIGINT, value_sum BIGINT, tick_count BIGINT"


@dataclass
class TickWindowJob:
    """Value sums and counts per window as a resumable ``foreachBatch`` job."""

    spark: SparkSession
    state: str
    sink: str
    size_ms: int = 5000
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ticks = batch.select("seq", "ts_ms", "value").persist()
        high, before = self._state(batch_id - 1)
        marked = mark_ticks(ticks, self.size_ms, self.rows_per_bucket, high)
        late = is_late(F.col("high_ts_ms"), F.col("end_ms"))
        totals = window_totals(marked.filter(~late))
        totals = before.unionByName(totals).groupBy("start_ms", "end_ms").agg(
            F.sum("value_sum").alias("value_sum"), F.sum("tick_count").alias("tick_count")).persist()
        latest = ticks.agg(F.max("ts_ms")).first()[0]
        reached = max((x for x in (high, latest) if x is not None), default=None)
        closed = F.lit(False) if reached is None else F.col("end_ms") <= reached
        write_version(late_rows(marked.filter(late)), self.sink, "late", batch_id)
        write_version(window_rows(totals.filter(closed)), self.sink, "rows", batch_id)
        write_state(totals.filter(~closed), self.state, "open", batch_id)
        write_state(self.spark.createDataFrame([(reached,)], "high BIGINT"), self.state, "high",
                      batch_id)
        totals.unpersist()
        ticks.unpersist()

    def _state(self, version: int) -> tuple[int | None, DataFrame]:
        high = read_version(self.spark, self.state, "high", version, "high BIGINT").first()
        return None if high is None else high[0], read_version(self.spark, self.state, "open", version, OPEN)

    def read(self, ended: bool = False) -> DataFrame:
        """The windows written so far; with ``ended``, also those still open, as at the end of the
        input. Reading changes nothing: the job can go on afterwards."""
        written = read_all_versions(self.spark, self.sink, "rows")
        if not ended:
            return written
        _, open_windows = self._state(latest_version(self.spark, self.state, "high"))
        return written.unionByName(window_rows(open_windows))

    def read_late(self) -> DataFrame:
        """The ticks that came after their window was closed."""
        return read_all_versions(self.spark, self.sink, "late")
