"""Binary files written and read by Spark, on any storage it can reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_binary_files(df: DataFrame, column: str, path: str, end: str,
                       records_per_file: int, **options: str) -> None:
    """Write one record a row, each followed by ``end``, in the order of the rows.

    Spark's text sink writes the bytes of a string as they are and commits whole files
    only, so tasks may fail or run twice. ``end`` has to be part of the file format.
    """
    df.select(F.col(column).cast("string")).write.options(
        lineSep=end, maxRecordsPerFile=records_per_file, **options).text(path)


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Whole files as (file, content); ``writing_order`` sorts them as they were written."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select(
        F.element_at(F.split("path", "/"), -1).alias("file"), "content")


def writing_order(file: str) -> list[Column]:
    """The numbers in a file's name: that of the task, then that of its file.

    The names themselves don't sort this way, as longer numbers have more digits.
    """
    return [F.regexp_extract(file, pattern, 1).cast("long")
            for pattern in (r"^part-(\d+)", r"-c(\d+)(?:\.|$)")]
