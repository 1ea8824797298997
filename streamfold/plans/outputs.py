"""Writers that put each job's result in the text form its readers expect.

Each writer takes the job's DataFrame, renders one line per row with
built-in expressions and writes it with the text writer (see
``sources.sinks``). Sorted results keep their order across part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfold.functions.formatting import render_delimited, render_tuple
from streamfold.sources.sinks import sink_delimited, sink_lines, sink_routes


def write_name_counts(counts: DataFrame, path: str) -> None:
    """``line count`` per row: the line, one space, the count."""
    sink_lines(counts, path, F.concat_ws(" ", F.col("line"), F.col("line_count").cast("string")))


def write_joined_rows(joined: DataFrame, path: str) -> None:
    """``id|name|state`` lines."""
    sink_delimited(joined.select("person_id", "name", "state"), path, sep="|")


def write_month_totals(totals: DataFrame, path: str) -> None:
    """``month,total`` lines in the result's order."""
    sink_lines(totals, path, render_delimited(*totals.columns[:2], sep=","))


def write_parity_routes(routed: DataFrame, path: str) -> None:
    """Even and odd numbers as text lines under ``route=even`` and ``route=odd``."""
    sink_routes(routed, "route", path, F.col("n").cast("string"))


def write_tuples(df: DataFrame, path: str, *cols: str) -> None:
    """``(a,b,c)`` lines, as running aggregates and windows are printed."""
    sink_lines(df, path, render_tuple(*(cols or df.columns)))


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """An already rendered text column, e.g. trade reports and alerts."""
    sink_lines(df, path, F.col(column))
