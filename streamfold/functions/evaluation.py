"""Computing derived columns exactly once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` to ``df``, each expression evaluated once per row.

    A filter on a derived column is normally pushed below the projection
    that defines it, copying the expression into both places. The columns
    are produced by a one-row generator instead, and a filter that reads
    generator output cannot be pushed below it.
    """
    row = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(row)))
