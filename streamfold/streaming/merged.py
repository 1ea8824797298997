"""Tables that every micro-batch adds to, kept as a few merged parts.

Batch ``b`` writes one part: its own rows together with those of the parts just before
it, as in a binary counter. After n batches at most log2(n) + 1 parts are in use, and
a row has been written at most that often. So the bytes that a batch writes follow its own
size in the long run, not that of the table. Which parts a batch reads and takes in depends on its
id alone: a batch that runs again after a failure gives the same parts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.streaming import versioned
from streamfold.streaming.versioned import latest_version, version_path, write_tracked

#: Ranges of ids end at multiples of two to this power, so that no task gets more ids than that.
BLOCK_BITS = 16


def parts_before(batch_id: int) -> list[int]:
    """The parts that hold batches 0 to ``batch_id - 1``, latest first, named by their last batch."""
    parts = []
    while batch_id:
        parts.append(batch_id - 1)
        batch_id &= batch_id - 1
    return parts


def _taken_in_by(part: int) -> int:
    """The batch whose part takes in this one."""
    return part + ((part + 1) & -(part + 1))


def read_parts(spark: SparkSession, root: str, name: str, batch_id: int) -> DataFrame:
    """What the batches before ``batch_id`` (1 or more) have written, not yet merged over the parts."""
    return spark.read.parquet(*[version_path(root, name, x) for x in parts_before(batch_id)])


def read_merged(spark: SparkSession, root: str, name: str,
                merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The whole table after the latest batch."""
    return merge(read_parts(spark, root, name, latest_version(spark, root, name) + 1))


def write_part(rows: DataFrame, root: str, name: str, batch_id: int,
               merge: Callable[[DataFrame], DataFrame]) -> None:
    """Add a batch's rows. ``merge`` combines the rows of several parts, in any order.

    Parts that a later one has taken in are removed after some batches, if this process made them.
    """
    taken = [version_path(root, name, x) for x in parts_before(batch_id) if _taken_in_by(x) == batch_id]
    if taken:
        rows = rows.unionByName(rows.sparkSession.read.parquet(*taken))
    write_tracked(merge(rows), root, name, batch_id,
                  lambda part: _taken_in_by(part) <= batch_id - versioned.KEPT_VERSIONS)


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges of whole numbers (low, high) that touch or overlap, within blocks.

    All other columns together name what the numbers belong to. No range may cross a block.
    """
    owner = [c for c in ranges.columns if c not in ("low", "high")]
    in_order = Window.partitionBy(*owner, "block").orderBy("low", "high")
    reached = F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.coalesce(F.col("low") - reached > 1, F.lit(True))
    numbered = ranges.withColumn("block", F.shiftright("low", BLOCK_BITS)).withColumn(
        "first", first.cast("long")).withColumn(
        "range", F.sum("first").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*owner, "block", "range").agg(
        F.min("low").alias("low"), F.max("high").alias("high")).drop("block", "range")


def write_ids(rows: DataFrame, ids: list[str], root: str, batch_id: int) -> None:
    """Remember the ids of a batch's rows as ranges of the last id column, a whole number."""
    *owner, place = ids
    place = F.col(place).cast("long")
    write_part(rows.select(*owner, place.alias("low"), place.alias("high")).filter("low IS NOT NULL"),
               root, "consumed", batch_id, merge_ranges)


def first_deliveries(batch: DataFrame, ids: list[str], root: str, batch_id: int) -> DataFrame:
    """The rows of a batch whose ids no earlier batch has read, each once.

    Rows and stored ranges are sorted together within blocks of ids: a row was read before if a range
    that starts at or before it reaches it.
    """
    if not batch_id:
        return batch.dropDuplicates(ids)
    *owner, place = ids
    lowest, highest = batch.agg(F.min(place), F.max(place)).first()
    if lowest is None:
        return batch.dropDuplicates(ids)
    ranges = read_parts(batch.sparkSession, root, "consumed", batch_id).filter(
        (F.col("high") >= lowest) & (F.col("low") <= highest)).select(
        *owner, F.col("low").alias(place), F.col("high").alias("__high"))
    both = batch.unionByName(ranges, allowMissingColumns=True).withColumn(
        "__block", F.shiftright(F.col(place).cast("long"), BLOCK_BITS))
    so_far = Window.partitionBy(*owner, "__block").orderBy(F.col(place), F.desc_nulls_last("__high")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    unread = both.withColumn("__reached", F.max("__high").over(so_far)).filter(
        F.col("__high").isNull() & (F.col("__reached").isNull() | (F.col("__reached") < F.col(place))))
    # With the block among the columns, this needs no shuffle of its own.
    return unread.dropDuplicates([*owner, "__block", place]).select(*batch.columns)
