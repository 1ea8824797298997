"""Words that are used more than in the day before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
#: Hours that a word's present use is compared with.
DAY = 24


def hour_of(ts: str):
    """The clock hour of a timestamp, counted from the epoch in UTC."""
    return F.floor(F.unix_micros(ts) / HOUR_US).cast("long")


def hour_start(hour: str):
    return F.timestamp_micros(F.col(hour) * HOUR_US)


def hourly_counts(uses: DataFrame) -> DataFrame:
    """How many distinct ids use each word in each hour: (hour, word, count)."""
    return uses.select("hour", "word", "id").distinct().groupBy("hour", "word").agg(
        F.count(F.lit(1)).alias("count"))


def rising_words(counts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` words of every hour that rise most above the day before.

    ``counts`` is one row per hour and word. The score is a word's count times 24, less its count
    in the 24 hours before; only scores above 0 are listed. Equal scores are ranked by word.
    Returns (hour, rank, word, count, prior, score).

    A word has one row an hour, so the window over a word grows with time, not with its use.
    """
    day = Window.partitionBy("word").orderBy("hour").rangeBetween(-DAY, -1)
    best = Window.partitionBy("hour").orderBy(F.desc("score"), "word")
    return (counts.withColumn("prior", F.coalesce(F.sum("count").over(day), F.lit(0)))
            .withColumn("score", DAY * F.col("count") - F.col("prior")).filter("score > 0")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .select("hour", "rank", "word", "count", "prior", "score"))
