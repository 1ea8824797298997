"""Iterating a step over rows until each row is finished."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.session import scratch_path


def iterate_until(df: DataFrame, step: Callable[[DataFrame], DataFrame],
                  finished: Callable[[DataFrame], Column], max_iterations: int | None = None,
                  steps_col: str = "steps") -> DataFrame:
    """Apply ``step`` to unfinished rows until ``finished`` holds for all.

    Each row leaves with the number of steps it took (0 if it started
    finished). A row for which ``finished`` is null goes on. ``step`` keeps the
    columns and their types. There is no limit on the rounds unless the caller
    sets ``max_iterations``; rows still unfinished after it raise an error.

    Every round is written to the session's shared checkpoint folder, finished
    rows apart from the others, and the next round starts from there. So no step
    is computed twice, and the plan stays the same size however many rounds
    there are.
    """
    spark, root = df.sparkSession, scratch_path(df.sparkSession, "iterate")
    current = df.withColumn(steps_col, F.lit(0).cast("int"))
    columns = current.columns
    stored = current.withColumn("__finished", F.lit(True)).schema
    for i in count():
        path = f"{root}/__round={i}"
        current.select(*columns, F.coalesce(finished(current), F.lit(False)).alias("__finished")
                       ).write.partitionBy("__finished").parquet(path)
        left = spark.read.schema(stored).parquet(path).filter("NOT __finished").select(*columns)
        if left.isEmpty():
            break
        if i == max_iterations:
            raise RuntimeError(f"rows still unfinished after {max_iterations} steps")
        current = step(left).withColumn(steps_col, F.col(steps_col) + 1)
    return spark.read.schema(stored).parquet(root).filter("__finished").select(*columns)
