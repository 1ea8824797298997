"""Words per clock hour over a feed that arrives in micro-batches.

An hour is complete, and is written, once the feed has gone ``delay_seconds`` beyond
its end. Until then its words are kept with the ids that use them, so that a redelivered
record changes nothing. What comes for an hour that was written goes to the table
``late``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.operators.trends import DAY, HOUR_US, hourly_counts, rising_words
from streamfold.streaming.versioned import (latest_version, read_all_versions, read_version,
                                            write_state, write_version)

USES = "hour BIGINT, word STRING, id STRING"
COUNTS = "hour BIGINT, word STRING, count BIGINT"


@dataclass
class HourlyWordsJob:
    """How many ids use each word in every hour, as a resumable ``foreachBatch`` job.

    ``uses`` turns a batch into (ts, hour, word, id).
    """

    spark: SparkSession
    state: str
    sink: str
    uses: Callable[[DataFrame], DataFrame]
    delay_seconds: int = 600

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.uses(batch).persist()
        done, open_uses, day = self._state(batch_id - 1)
        latest = rows.agg(F.max(F.unix_micros("ts"))).first()[0]
        # Hours below this number are complete.
        complete = done
        if latest is not None:
            complete = max(done, (latest - self.delay_seconds * 1_000_000) // HOUR_US)
        fresh = rows.select("hour", "word", "id")
        held = open_uses.unionByName(fresh.filter(F.col("hour") >= done)).distinct().persist()
        counts = hourly_counts(held.filter(F.col("hour") < complete)).persist()
        write_version(fresh.filter(F.col("hour") < done), self.sink, "late", batch_id)
        write_version(self.emit(counts, day), self.sink, "rows", batch_id)
        write_state(held.filter(F.col("hour") >= complete), self.state, "open", batch_id)
        write_state(day.unionByName(counts).filter(F.col("hour") >= complete - DAY), self.state,
                      "day", batch_id)
        write_state(self.spark.createDataFrame([(complete,)], "hour BIGINT"), self.state, "done",
                      batch_id)
        for frame in (rows, held, counts):
            frame.unpersist()

    def _state(self, version: int) -> tuple[int, DataFrame, DataFrame]:
        read = lambda name, schema: read_version(self.spark, self.state, name, version, schema)
        done = read("done", "hour BIGINT").first()
        # Before the first batch, no hour is complete, however early.
        return -(1 << 40) if done is None else done[0], read("open", USES), read("day", COUNTS)

    def emit(self, counts: DataFrame, day: DataFrame) -> DataFrame:
        """The output for complete hours; ``day`` has the counts of the 24 hours before them."""
        return counts

    def read(self, ended: bool = False) -> DataFrame:
        """Every row written so far; with ``ended``, also those of hours still open, as at the end
        of the input. Reading changes nothing: the job can go on afterwards."""
        written = read_all_versions(self.spark, self.sink, "rows")
        if not ended:
            return written
        _, open_uses, day = self._state(latest_version(self.spark, self.state, "done"))
        return written.unionByName(self.emit(hourly_counts(open_uses), day))


@dataclass
class RisingWordsJob(HourlyWordsJob):
    """The words of every hour that rise most above the day before."""

    top: int = 10

    def emit(self, counts, day):
        new = counts.select("hour").distinct()
        return rising_words(day.unionByName(counts), self.top).join(F.broadcast(new), "hour", "left_semi")
