"""Routing rows to named outputs, the batch form of side outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_column(routes: list[tuple[str, Column]], default: str | None = None) -> Column:
    """The name of the first route whose predicate holds, else ``default``."""
    expr = None
    for name, predicate in routes:
        expr = F.when(predicate, F.lit(name)) if expr is None else expr.when(predicate, F.lit(name))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def split_routes(df: DataFrame, route: str, names: list[str]) -> dict[str, DataFrame]:
    """One DataFrame per route name; an empty route is an empty DataFrame.

    Each output re-reads ``df``; when all routes are written together,
    write them from one ``foreachBatch`` or persist ``df`` first.
    """
    return {name: df.filter(F.col(route) == F.lit(name)) for name in names}
