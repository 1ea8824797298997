"""Windows and sessions of sales over a feed that arrives in micro-batches.

The clock is the latest arrival time that an earlier batch has seen, less a
stated delay. A window is written once the clock has passed its end. A sale that
comes after its window was written goes to the table ``late``, so every sale
is either in a total or there. A sale that is delivered again (the same ``seq``) changes
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.operators.running import DEFAULT_ROWS_PER_BUCKET
from streamfold.operators.windows import window_summary
from streamfold.plans.sales import (merge_aggs, session_rows, session_spans, window_aggs,
                                    window_columns)
from streamfold.streaming.merged import first_deliveries, write_ids
from streamfold.streaming.versioned import (latest_version, read_all_versions, version_path,
                                            write_state, write_version)

CLOCK_SCHEMA = "clock_us BIGINT"


@dataclass
class SalesWindowJob:
    """Totals per month and window as a resumable ``foreachBatch`` job.

    Open windows are kept as totals that can be merged, one version per batch.
    """

    spark: SparkSession
    state: str
    sink: str
    size: str = "2 seconds"
    slide: str | None = None
    delay_seconds: float = 60.0

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(batch, ["seq"], self.state, batch_id).persist()
        write_ids(fresh, ["seq"], self.state, batch_id)
        sales = fresh.filter("month IS NOT NULL AND profit IS NOT NULL")
        before, clock = None, None
        if batch_id:
            before = self._state("open", batch_id - 1)
            clock = self._state("clock", batch_id - 1).first()["clock_us"]
        late, windows = self.advance(sales, before, clock)
        latest = sales.agg(F.max(F.unix_micros("arrival_ts"))).first()[0]
        if latest is not None:
            latest -= int(self.delay_seconds * 1_000_000)
            clock = latest if clock is None else max(clock, latest)
        windows = windows.persist()
        closed = F.lit(False) if clock is None else self.end_us() <= clock
        write_version(late, self.sink, "late", batch_id)
        write_version(self.rows(windows.filter(closed)), self.sink, "rows", batch_id)
        write_state(windows.filter(~closed), self.state, "open", batch_id)
        write_state(self.spark.createDataFrame([(clock,)], CLOCK_SCHEMA), self.state, "clock",
                      batch_id)
        windows.unpersist()
        fresh.unpersist()

    def _state(self, name: str, version: int) -> DataFrame:
        return self.spark.read.parquet(version_path(self.state, name, version))

    def advance(self, sales, before, clock) -> tuple[DataFrame, DataFrame]:
        """The late sales, and all windows that are open after the others were added.

        A sale in several sliding windows is late only for those that were written. It is
        listed once for each of them.
        """
        window = F.window("arrival_ts", self.size, self.slide) if self.slide else F.window(
            "arrival_ts", self.size)
        missed = F.lit(False) if clock is None else self.end_us() <= clock
        late = sales.select("*", window.alias("w")).select(
            *sales.columns, F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end")).filter(missed)
        windows = window_summary(sales, ["month"], "arrival_ts", self.size, self.slide,
                                 window_aggs(), merge_aggs()).filter(~missed)
        if before is not None:
            windows = before.unionByName(windows).groupBy("month", "window_start", "window_end").agg(
                *[e.alias(n) for n, e in merge_aggs().items()])
        return late, windows

    def end_us(self) -> Column:
        return F.unix_micros("window_end")

    def rows(self, windows: DataFrame) -> DataFrame:
        return windows.select(*window_columns())

    def read(self, ended: bool = False) -> DataFrame:
        """The windows written so far; with ``ended``, also those still open, as at the end
        of the input. Reading changes nothing: the job can go on afterwards."""
        written = read_all_versions(self.spark, self.sink, "rows")
        if not ended:
            return written
        version = latest_version(self.spark, self.state, "clock")
        return written.unionByName(self.rows(self._state("open", version)))

    def read_late(self) -> DataFrame:
        """Sales that came after their window was written."""
        return read_all_versions(self.spark, self.sink, "late")


@dataclass
class SalesSessionJob(SalesWindowJob):
    """Sessions per month that end after ``gap_seconds`` without a sale.

    A sale behind the clock is late. A session is written once no sale that is
    on time can still join it.
    """

    gap_seconds: float = 1.0
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET

    def advance(self, sales, before, clock):
        missed = F.lit(False) if clock is None else F.unix_micros("arrival_ts") <= clock
        return sales.filter(missed), session_spans(sales.filter(~missed), self.gap_seconds,
                                                   self.rows_per_bucket, before)

    def end_us(self):
        return F.unix_micros("last_ts") + int(round(self.gap_seconds * 1_000_000))

    def rows(self, windows):
        return session_rows(windows, self.gap_seconds)
