"""Rendering typed results as the text lines the jobs write."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time layout used in change reports and alerts, e.g. 02/03/2026:09:01:17.
REPORT_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _text(col: Column | str, null_text: str = "null") -> Column:
    return F.coalesce(_c(col).cast("string"), F.lit(null_text))


def render_tuple(*cols: Column | str, null_text: str = "null") -> Column:
    """A record as ``(a,b,c)``; a single column is rendered bare."""
    parts = [_text(c, null_text) for c in cols]
    if len(parts) == 1:
        return parts[0]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def render_delimited(*cols: Column | str, sep: str = ",", null_text: str = "NULL") -> Column:
    """Fields joined by ``sep``; nulls as ``null_text`` so no field is skipped."""
    return F.concat_ws(sep, *[_text(c, null_text) for c in cols])


def render_time(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, whatever the session time zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), _c(ts).cast("timestamp_ntz"))
    return F.date_format(wall, REPORT_TIME_FORMAT)


def format_change_report(first_ts, last_ts, max_price, min_price, price_change_pct,
                         max_volume, min_volume, volume_change_pct) -> Column:
    """``first - last, maxP, minP, change%, maxV, minV, change%`` as one line.

    Times are rendered dd/MM/yyyy:HH:mm:ss and the two changes with two
    decimals.
    """
    return F.format_string("%s - %s, %s, %s, %.2f, %d, %d, %.2f",
                           render_time(first_ts), render_time(last_ts),
                           _c(max_price), _c(min_price), _c(price_change_pct),
                           _c(max_volume), _c(min_volume), _c(volume_change_pct))


def format_change_alert(change_pct, prev_max_price, max_price, max_ts) -> Column:
    """The large-change alert line. Note the two spaces after ``at``."""
    return F.format_string("Large Change Detected of %.2f%% (%s - %s) at  %s",
                           _c(change_pct), _c(prev_max_price), _c(max_price),
                           render_time(max_ts))
