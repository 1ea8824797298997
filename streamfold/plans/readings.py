"""Jobs over keyed reading lines (``reading_lines``), typed as ``key,value``.

Lines are split at commas (empty fields at the end dropped), the first two
fields trimmed of spaces, tabs and carriage returns, and each read as a
signed 64-bit ASCII decimal integer. Lines that fail go to a quarantine
table with a reason. Valid readings of a key are taken in ``seq`` order in
consecutive groups of five: a full group emits its sum and resets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions.parsing import parse_key_value
from streamfold.operators.recent import recent_outliers
from streamfold.operators.running import DEFAULT_ROWS_PER_BUCKET
from streamfold.operators.windows import count_groups
from streamfold.sources.tables import read_table

GROUP_SIZE = 5


def _parsed(spark, tables_dir):
    lines = read_table(spark, tables_dir, "reading_lines").select("seq", "arrival_ts", "line")
    return parse_key_value(lines, "line")


def reading_lines_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings: seq, arrival_ts, key and value."""
    return (_parsed(spark, tables_dir).filter(F.col("reason").isNull())
            .select("seq", "arrival_ts", "key", "value"))


def reading_lines_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that fail to parse, unchanged, with the reason."""
    return (_parsed(spark, tables_dir).filter(F.col("reason").isNotNull())
            .select("seq", "line", "reason"))


def reading_groups(spark: SparkSession, tables_dir: str, n: int = GROUP_SIZE,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One row per (key, group_no): size, 64-bit sum, first and last seq.

    Only a key's last group can hold fewer than ``n`` readings.
    """
    raw = read_table(spark, tables_dir, "reading_lines").select("seq")
    numbered = count_groups(reading_lines_typed(spark, tables_dir), ["key"], ["seq"], n,
                            rows_per_bucket=rows_per_bucket, stats_from=raw)
    return numbered.groupBy("key", "group_no").agg(
        F.count(F.lit(1)).alias("size"), F.sum("value").alias("value_sum"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


def readings_batch_of_five_sums(spark: SparkSession, tables_dir: str, n: int = GROUP_SIZE,
                                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The sum of every complete group of ``n`` readings per key; a remainder waits."""
    groups = reading_groups(spark, tables_dir, n, rows_per_bucket)
    return groups.filter(F.col("size") == n).select("key", "group_no", "value_sum", "last_seq")


def readings_open_group_state(spark: SparkSession, tables_dir: str, n: int = GROUP_SIZE,
                              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per key, the unfinished group held at the end of input: count, sum, first seq."""
    groups = reading_groups(spark, tables_dir, n, rows_per_bucket)
    return groups.filter(F.col("size") < n).select(
        "key", F.col("size").cast("int").alias("pending_count"),
        F.col("value_sum").alias("pending_sum"), "first_seq")


def reading_outliers(spark: SparkSession, tables_dir: str, n: int = 20, limit: int = 4,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Readings more than ``limit`` standard deviations from the mean of their key's last ``n``."""
    raw = read_table(spark, tables_dir, "reading_lines").select("seq")
    readings = reading_lines_typed(spark, tables_dir).select("seq", "key", "value")
    return recent_outliers(readings, "key", "seq", "value", n, limit, rows_per_bucket, raw)


_TYPED = r"""
WITH f AS (SELECT seq, arrival_ts, line,
                  string_split(regexp_replace(line, ',+$', ''), ',') AS flds FROM reading_lines),
t AS (SELECT *, regexp_replace(flds[1], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS k,
                regexp_replace(flds[2], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS v FROM f),
p AS (SELECT *, CASE WHEN regexp_full_match(k, '[+-]?[0-9]+') THEN TRY_CAST(k AS BIGINT) END AS key,
                CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS value,
                CASE WHEN len(flds) < 2 THEN 'missing field'
                     WHEN NOT regexp_full_match(k, '[+-]?[0-9]+') OR TRY_CAST(k AS BIGINT) IS NULL
                       THEN 'bad key'
                     WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') OR TRY_CAST(v AS BIGINT) IS NULL
                       THEN 'bad value' END AS reason FROM t)
"""

READING_LINES_TYPED_SQL = _TYPED + """
SELECT seq, arrival_ts, key, value FROM p WHERE reason IS NULL
"""

READING_LINES_REJECTS_SQL = _TYPED + """
SELECT seq, line, reason FROM p WHERE reason IS NOT NULL
"""

_GROUPS = _TYPED + """,
g AS (SELECT key, value, seq, (ROW_NUMBER() OVER (PARTITION BY key ORDER BY seq) - 1) // 5 + 1
             AS group_no FROM p WHERE reason IS NULL),
s AS (SELECT key, group_no, COUNT(*) AS size, CAST(SUM(value) AS BIGINT) AS value_sum,
             MIN(seq) AS first_seq, MAX(seq) AS last_seq FROM g GROUP BY key, group_no)
"""

READINGS_BATCH_OF_FIVE_SUMS_SQL = _GROUPS + """
SELECT key, CAST(group_no AS BIGINT) AS group_no, value_sum, last_seq FROM s WHERE size = 5
"""

READINGS_OPEN_GROUP_STATE_SQL = _GROUPS + """
SELECT key, CAST(size AS INTEGER) AS pending_count, value_sum AS pending_sum, first_seq
FROM s WHERE size < 5
"""

READING_OUTLIERS_SQL = _TYPED + """,
r AS (SELECT seq, key, value, COUNT(*) OVER w AS held, SUM(CAST(value AS HUGEINT)) OVER w AS total,
             SUM(CAST(value AS HUGEINT) * value) OVER w AS squares
      FROM p WHERE reason IS NULL
      WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT seq, key, value, CAST(total AS DOUBLE) / 20 AS prior_mean,
       sqrt(CAST(20 * squares - total * total AS DOUBLE)) / 20 AS prior_stddev
FROM r WHERE held = 20
  AND (20 * CAST(value AS HUGEINT) - total) * (20 * CAST(value AS HUGEINT) - total)
      > 16 * (20 * squares - total * total)
"""
