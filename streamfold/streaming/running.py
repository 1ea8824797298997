"""Running aggregates and groups over a feed that arrives in micro-batches.

Every micro-batch runs the batch operators, which start from the totals that
the batch before it stored. A hot key therefore spreads over many tasks, as in
the batch jobs. Rows count in the order in which they arrive: all rows of a
batch come after those of earlier batches, whatever their position in the feed.
Ids of rows that were read are stored, so a row that is delivered again changes
nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamfold.operators.recent import recent_outliers
from streamfold.operators.running import (DEFAULT_ROWS_PER_BUCKET, Running, merge_totals,
                                          running_aggregate, running_totals)
from streamfold.operators.windows import count_groups
from streamfold.streaming.merged import first_deliveries, read_parts, write_ids, write_part
from streamfold.streaming.versioned import write_version


@dataclass
class KeyedJob:
    """A ``foreachBatch`` job that keeps totals per key.

    ``state`` holds the totals and the consumed ids, ``sink`` the output, each
    under the batch id. A batch that runs again after a failure therefore
    rewrites its own files. ``prepare`` makes the job's rows of newly delivered ones. A batch
    adds totals of its own keys only. ``keys`` are the columns that name a key.
    """

    state: str
    sink: str
    ids: list[str]
    prepare: Callable[[DataFrame], DataFrame]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(batch, self.ids, self.state, batch_id).withColumn(
            "batch", F.lit(batch_id).cast("long")).persist()
        try:
            write_ids(fresh, self.ids, self.state, batch_id)
            rows = self.prepare(fresh)
            write_part(self.process(rows, self._before(rows, batch_id), batch_id), self.state, "totals",
                       batch_id, self.merge)
        finally:
            fresh.unpersist()

    def _before(self, rows: DataFrame, batch_id: int) -> DataFrame | None:
        """The stored totals of the keys in ``rows``: one row or more for each known key."""
        if not batch_id:
            return None
        stored = read_parts(rows.sparkSession, self.state, "totals", batch_id)
        found = rows.select(*[F.col(k).alias(f"__{k}") for k in self.keys]).distinct()
        return stored.join(found, [stored[k].eqNullSafe(found[f"__{k}"]) for k in self.keys], "left_semi")

    def process(self, rows: DataFrame, before: DataFrame | None, batch_id: int) -> DataFrame:
        """Write a batch's output and return the totals that it adds."""
        raise NotImplementedError

    def merge(self, totals: DataFrame) -> DataFrame:
        """One entry per key from those that several batches have added."""
        raise NotImplementedError


@dataclass
class TotalsJob(KeyedJob):
    """Keep a table of every key's totals."""

    keys: list[str]
    aggs: dict[str, Running]

    def process(self, rows, before, batch_id):
        return running_totals(rows, self.keys, self.aggs)

    def merge(self, totals):
        return merge_totals(totals, self.keys, self.aggs)


@dataclass
class RunningJob(TotalsJob):
    """Write one row per input row with the running values of its key."""

    order: list[str]
    output: Callable[[DataFrame], DataFrame]
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
    write: Callable[[DataFrame, str, str, int], None] = write_version

    def process(self, rows, before, batch_id):
        running = running_aggregate(rows, self.keys, self.order, self.aggs, initial=before,
                                    rows_per_bucket=self.rows_per_bucket)
        self.write(self.output(running), self.sink, "rows", batch_id)
        return super().process(rows, before, batch_id)


class ReadingsJob(KeyedJob):
    """A job that goes through a batch's readings and the earlier totals of their keys in several steps.

    What these steps share is computed once and dropped after the batch.
    """

    keys = ["key"]

    def __call__(self, batch, batch_id):
        self._held = []
        try:
            super().__call__(batch, batch_id)
        finally:
            for frame in self._held:
                frame.unpersist()

    def hold(self, frame: DataFrame) -> DataFrame:
        self._held.append(frame.persist())
        return frame

    def _before(self, rows, batch_id):
        before = super()._before(self.hold(rows), batch_id)
        return None if before is None else self.hold(self.merge(before))


def _group_values(merged: bool) -> list[Column]:
    size, total, first, last = (("size", "value_sum", "first_seq", "last_seq") if merged
                                else (F.lit(1), "value", "seq", "seq"))
    return [F.sum(size).cast("long").alias("size"), F.sum(total).alias("value_sum"),
            F.min(first).alias("first_seq"), F.max(last).alias("last_seq")]


def latest_groups(groups: DataFrame) -> DataFrame:
    """The latest group of every key, as full as it has become."""
    columns = ["group_no", "size", "value_sum", "first_seq", "last_seq"]
    return groups.groupBy("key").agg(F.max(F.struct(*columns)).alias("g")).select("key", "g.*")


@dataclass
class GroupSumsJob(ReadingsJob):
    """Write the sum of every ``n`` consecutive values of a key.

    The totals hold each key's latest group, full or not.
    """

    n: int
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET

    def process(self, rows, before, batch_id):
        counts = None if before is None else before.select(
            "key", ((F.col("group_no") - 1) * self.n + F.col("size")).alias("row_no"))
        groups = count_groups(rows, ["key"], ["seq"], self.n, self.rows_per_bucket,
                              initial=counts).groupBy("key", "group_no").agg(*_group_values(False))
        full = F.col("size") == self.n
        if before is not None:
            groups = groups.unionByName(before.filter(~full)).groupBy("key", "group_no").agg(
                *_group_values(True))
        groups = self.hold(groups)
        write_version(groups.filter(full).select("key", "group_no", "value_sum", "last_seq"),
                      self.sink, "rows", batch_id)
        return latest_groups(groups)

    def merge(self, totals):
        return latest_groups(totals)


@dataclass
class OutlierJob(ReadingsJob):
    """Write the readings that lie far outside the last ``n`` values of their key.

    The totals hold these values, the latest one first.
    """

    n: int
    limit: int
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET

    def process(self, rows, before, batch_id):
        rows = rows.select("seq", "key", "value", F.col("seq").alias("place"))
        places = rows.select("place")
        if before is not None:
            first = rows.agg(F.min("seq")).first()[0] or 0
            rows = rows.unionByName(before.select(
                "key", F.posexplode("recent").alias("back", "value")).select(
                F.lit(None).cast("long").alias("seq"), "key", "value",
                (F.lit(first) - 1 - F.col("back")).alias("place")))
        # Earlier values come before all places, at most n for a key, so they need no ranges of their own.
        found = recent_outliers(rows, "key", "place", "value", self.n, self.limit, self.rows_per_bucket,
                                places)
        write_version(found.filter("seq IS NOT NULL").drop("place"), self.sink, "rows", batch_id)
        latest = Window.partitionBy("key").orderBy(F.desc("place"))
        recent = rows.select("key", "value", F.row_number().over(latest).alias("back")).filter(
            F.col("back") <= self.n).groupBy("key").agg(
            F.array_sort(F.collect_list(F.struct("back", "value")))["value"].alias("recent"))
        return recent.withColumn("batch", F.lit(batch_id).cast("long"))

    def merge(self, totals):
        return totals.groupBy("key").agg(F.max_by("recent", "batch").alias("recent"),
                                         F.max("batch").alias("batch"))
