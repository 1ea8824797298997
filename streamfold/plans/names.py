"""Word counts of the names feed (``name_lines``): whole lines are the words.

A line is kept when it starts with the prefix, compared exactly (case,
spaces and Unicode form all matter). "Nerin", "Nerin " and "Nerin Tal" are
three different values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions.text import has_prefix
from streamfold.operators.running import (DEFAULT_ROWS_PER_BUCKET, running_aggregate,
                                          running_count)
from streamfold.sources.tables import read_table


def _kept(spark, tables_dir, prefix):
    return (read_table(spark, tables_dir, "name_lines").select("line_no", "line")
            .filter(has_prefix("line", prefix)))


def names_prefix_count(spark: SparkSession, tables_dir: str, prefix: str = "N") -> DataFrame:
    """Number of rows for each distinct line with the prefix."""
    return _kept(spark, tables_dir, prefix).groupBy("line").agg(
        F.count(F.lit(1)).alias("line_count"))


def names_prefix_running_count(spark: SparkSession, tables_dir: str, prefix: str = "N",
                               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """For each kept line, how often that exact line has occurred so far (line order)."""
    out = running_aggregate(_kept(spark, tables_dir, prefix), ["line"], ["line_no"],
                            {"running_count": running_count()},
                            rows_per_bucket=rows_per_bucket)
    return out.select("line_no", "line", "running_count")


NAMES_PREFIX_COUNT_SQL = """
SELECT line, COUNT(*) AS line_count FROM name_lines WHERE starts_with(line, 'N') GROUP BY line
"""

NAMES_PREFIX_RUNNING_COUNT_SQL = """
SELECT line_no, line, COUNT(*) OVER (PARTITION BY line ORDER BY line_no
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM name_lines WHERE starts_with(line, 'N')
"""
