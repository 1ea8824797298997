"""Batch readers for headerless text and CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_text_lines(spark: SparkSession, path: str, with_order: bool = True) -> DataFrame:
    """One row per line (``value``), with an ``order`` key that restores file order.

    The key sorts by file, then by split within the file, then by position
    within the split, without a global sort or a single-task numbering.
    """
    lines = spark.read.text(path)
    if not with_order:
        return lines
    return lines.select(
        "value",
        F.struct(F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("pos")).alias("order"))


def scan_csv_table(spark: SparkSession, path: str, schema: StructType | str, name: str,
                   sep: str = ",") -> DataFrame:
    """Read headerless, typed CSV and register it as the named table.

    Malformed rows fail the read rather than turning into nulls.
    """
    df = (spark.read.schema(schema).option("header", "false").option("sep", sep)
          .option("mode", "FAILFAST").csv(path))
    df.createOrReplaceTempView(name)
    return spark.table(name)


def sequence_source(spark: SparkSession, first: int, last: int) -> DataFrame:
    """The integers ``first`` to ``last``, both included, as column ``value``."""
    return spark.range(first, last + 1).withColumnRenamed("id", "value")
