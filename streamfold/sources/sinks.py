"""Writers that render typed results as text lines.

Spark's CSV writer trims and quotes values and skips nulls, so the exact
line formats are built as one string column and written with the text
writer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamfold.functions.formatting import render_delimited, render_tuple


def sink_delimited(df: DataFrame, path: str, sep: str = ",", null_text: str = "NULL",
                   mode: str = "overwrite") -> None:
    """Headerless lines with fields joined by ``sep`` (e.g. ``1|Ann|DC``)."""
    df.select(render_delimited(*df.columns, sep=sep, null_text=null_text).alias("value")) \
      .write.mode(mode).text(path)


def sink_lines(df: DataFrame, path: str, line: Column, mode: str = "overwrite") -> None:
    """Write one rendered line per row.

    A sorted DataFrame keeps its order: part files follow the sort's ranges,
    and lines within a part follow the sort.
    """
    df.select(line.alias("value")).write.mode(mode).text(path)


def sink_routes(df: DataFrame, route: str, path: str, line: Column,
                mode: str = "overwrite") -> None:
    """Write every route's lines in one pass, one folder per route (``route=even``)."""
    df.select(F.col(route), line.alias("value")).write.mode(mode).partitionBy(route).text(path)


def stream_sink_text(df: DataFrame, path: str, checkpoint: str, *cols: str,
                     trigger_once: bool = False) -> StreamingQuery:
    """Append stream records to text files as ``(a,b,c)`` (a single column bare)."""
    writer = (df.select(render_tuple(*(cols or df.columns)).alias("value")).writeStream
              .format("text").outputMode("append").option("checkpointLocation", checkpoint)
              .option("path", path))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()
