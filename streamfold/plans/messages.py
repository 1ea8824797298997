"""Jobs over the message log (``message_log``), as read from a broker.

A record is named by (topic, partition, offset); redelivered copies are
identical in every column and count once. Values split into words at every
single space, with the rules of ``functions.text.space_tokens``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions.text import space_tokens
from streamfold.operators.running import (DEFAULT_ROWS_PER_BUCKET, running_aggregate,
                                          running_count)
from streamfold.sources.tables import read_table

RECORD_KEY = ["topic", "partition", "offset"]


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies are identical, so any is kept."""
    return log.dropDuplicates(RECORD_KEY)


def topic_records(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Distinct records of one topic with a value; the topic filter reaches the scan."""
    log = (read_table(spark, tables_dir, "message_log")
           .select("topic", "partition", "offset", "timestamp", "value")
           .filter((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull()))
    return distinct_records(log)


def record_tokens(records: DataFrame) -> DataFrame:
    """One row per token: partition, offset, timestamp, pos (0-based) and word."""
    return records.select("partition", "offset", "timestamp",
                          F.posexplode(space_tokens("value")).alias("pos", "word"))


def message_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole log with each record once, all columns unchanged."""
    return distinct_records(read_table(spark, tables_dir, "message_log")).select(
        "topic", "partition", "offset", "timestamp", "key", "value")


def load_message_log(spark: SparkSession, tables_dir: str, table_path: str) -> DataFrame:
    """Merge the log into a table keyed by (topic, partition, offset); return the table.

    Only records whose key is not yet in the table are appended, so running
    the load again over the same or overlapping input adds nothing.
    """
    incoming = distinct_records(read_table(spark, tables_dir, "message_log")).select(
        "topic", "partition", "offset", "timestamp", "key", "value")
    try:
        present = spark.read.parquet(table_path).select(*RECORD_KEY)
        incoming = incoming.join(present, RECORD_KEY, "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # only a missing table is empty
            raise
    incoming.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


def message_word_totals(spark: SparkSession, tables_dir: str, topic: str = "words-a") -> DataFrame:
    """Occurrences of every word of one topic, each record counted once."""
    return (record_tokens(topic_records(spark, tables_dir, topic))
            .groupBy("word").agg(F.count(F.lit(1)).alias("word_count")))


def message_word_hourly_counts(spark: SparkSession, tables_dir: str, topic: str = "words-a",
                               size: str = "1 hour") -> DataFrame:
    """Word counts per epoch-aligned hour of record time."""
    tokens = record_tokens(topic_records(spark, tables_dir, topic))
    return (tokens.groupBy(F.window("timestamp", size).alias("__w"), "word")
            .agg(F.count(F.lit(1)).alias("word_count"))
            .select(F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"),
                    "word", "word_count"))


def message_word_running_count(spark: SparkSession, tables_dir: str, topic: str = "words-a",
                               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each token with its word's running count, in (timestamp, partition, offset, pos) order.

    Frequent words are spread over time buckets, so the most common word
    does not end up in a single task.
    """
    tokens = record_tokens(topic_records(spark, tables_dir, topic))
    # Bucket widths from the raw records' times: no de-duplication or split
    # is run for the summary, and each bucket then holds about
    # ``rows_per_bucket`` records' worth of tokens.
    raw = (read_table(spark, tables_dir, "message_log").select("topic", "timestamp")
           .filter(F.col("topic") == F.lit(topic)))
    out = running_aggregate(tokens, ["word"], ["timestamp", "partition", "offset", "pos"],
                            {"running_count": running_count()}, rows_per_bucket=rows_per_bucket,
                            stats_from=raw)
    return out.select("partition", "offset", "pos", "word", "running_count")


def message_partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, deliveries, redeliveries, offset range, gaps, times.

    Deliveries are first reduced per offset, so the distinct count is a
    plain count after a map-side combined aggregation.
    """
    per_offset = (read_table(spark, tables_dir, "message_log")
                  .select("topic", "partition", "offset", "timestamp")
                  .groupBy(*RECORD_KEY)
                  .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("t0"),
                       F.max("timestamp").alias("t1")))
    return (per_offset.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("record_count"),
                 F.sum("copies").alias("delivery_count"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.min("t0").alias("first_ts"), F.max("t1").alias("last_ts"))
            .select("topic", "partition", "record_count", "delivery_count",
                    (F.col("delivery_count") - F.col("record_count")).alias("redelivered"),
                    "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("record_count"))
                    .alias("missing_offsets"), "first_ts", "last_ts"))


def keyed_records(log: DataFrame) -> DataFrame:
    """Records with a key, each as (topic, key, record); a later record is a greater one."""
    return log.filter("key IS NOT NULL").select(
        "topic", "key", F.struct("timestamp", "partition", "offset", "value").alias("record"))


def latest_records(records: DataFrame) -> DataFrame:
    """The latest of each key's ``keyed_records``."""
    return records.groupBy("topic", "key").agg(F.max("record").alias("record"))


def current_values(latest: DataFrame) -> DataFrame:
    """The value of every key whose latest record has one; a null value deletes its key."""
    return latest.filter("record.value IS NOT NULL").select(
        "topic", "key", "record.value", "record.timestamp", "record.partition", "record.offset")


_TOKENS = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", "timestamp", value FROM message_log
           WHERE topic = 'words-a' AND value IS NOT NULL),
s AS (SELECT *, CASE WHEN length(value) > 0 AND length(rtrim(value, ' ')) = 0 THEN []
                     ELSE string_split(rtrim(value, ' '), ' ') END AS toks FROM r),
t AS (SELECT partition, "offset", "timestamp", CAST(i - 1 AS INTEGER) AS pos, toks[i] AS word
      FROM s, generate_series(1, len(toks)) g(i))
"""

MESSAGE_LOG_DEDUP_SQL = """
SELECT DISTINCT topic, partition, "offset", "timestamp", key, value FROM message_log
"""

MESSAGE_WORD_TOTALS_SQL = _TOKENS + """
SELECT word, COUNT(*) AS word_count FROM t GROUP BY word
"""

MESSAGE_WORD_HOURLY_COUNTS_SQL = _TOKENS + """
SELECT to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS window_start,
       to_timestamp((epoch_us("timestamp") // 3600000000) * 3600 + 3600) AS window_end,
       word, COUNT(*) AS word_count
FROM t GROUP BY ALL
"""

MESSAGE_WORD_RUNNING_COUNT_SQL = _TOKENS + """
SELECT partition, "offset", pos, word,
       COUNT(*) OVER (PARTITION BY word ORDER BY "timestamp", partition, "offset", pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM t
"""

MESSAGE_PARTITION_OFFSETS_SQL = """
SELECT topic, partition, COUNT(DISTINCT "offset") AS record_count, COUNT(*) AS delivery_count,
       COUNT(*) - COUNT(DISTINCT "offset") AS redelivered,
       MIN("offset") AS min_offset, MAX("offset") AS max_offset,
       MAX("offset") - MIN("offset") + 1 - COUNT(DISTINCT "offset") AS missing_offsets,
       MIN("timestamp") AS first_ts, MAX("timestamp") AS last_ts
FROM message_log GROUP BY topic, partition
"""

MESSAGE_LATEST_VALUES_SQL = """
SELECT topic, key, value, "timestamp", partition, "offset" FROM (
  SELECT DISTINCT * FROM message_log WHERE key IS NOT NULL)
QUALIFY ROW_NUMBER() OVER (PARTITION BY topic, key ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1
  AND value IS NOT NULL
"""
