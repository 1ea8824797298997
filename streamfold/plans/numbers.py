"""Parity routing of the number feed (``number_feed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.operators.routing import route_column
from streamfold.sources.tables import read_table


def parity_route(n: str = "n"):
    # n % 2 is -1 for negative odd numbers, so test against zero.
    return route_column([("even", F.col(n) % 2 == 0)], default="odd")


def numbers_parity_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null number with its route, "even" or "odd"; duplicates stay."""
    return (read_table(spark, tables_dir, "number_feed").filter(F.col("n").isNotNull())
            .select("seq", parity_route().alias("route"), "n"))


def numbers_iterate_to_target(spark: SparkSession, tables_dir: str, step: int = 1) -> DataFrame:
    """Raise every seed by ``step`` until it equals its target, and count the steps.

    The number of steps follows from the distance, so no row is visited twice, however
    far its target is. A seed that can never meet its target (a null, a target below
    it, or one that the steps jump over) keeps its row with value and steps null.
    """
    distance = F.col("target").cast("long") - F.col("seed")
    meets = (distance >= 0) & (distance % step == 0)
    return read_table(spark, tables_dir, "seed_feed").select(
        "seq", F.when(meets, F.col("target")).alias("value"),
        F.when(meets, F.floor(distance / step)).alias("steps"))


NUMBERS_ITERATE_TO_TARGET_SQL = """
SELECT seq, CASE WHEN seed <= target THEN target END AS value,
       CASE WHEN seed <= target THEN CAST(target AS BIGINT) - seed END AS steps
FROM seed_feed
"""

NUMBERS_PARITY_SPLIT_SQL = """
SELECT seq, CASE WHEN n % 2 = 0 THEN 'even' ELSE 'odd' END AS route, n
FROM number_feed WHERE n IS NOT NULL
"""
