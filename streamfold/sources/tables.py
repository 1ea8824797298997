"""Access to the shop's stored feeds, one Parquet table per feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def register_table(spark: SparkSession, root: str, name: str,
                   view: str | None = None) -> DataFrame:
    """Register a feed as a named temporary view, as a SQL catalog entry."""
    df = read_table(spark, root, name)
    df.createOrReplaceTempView(view or name)
    return df
