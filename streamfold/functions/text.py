"""Tokenising and prefix tests with the semantics of JVM string splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def space_tokens(text: Column | str) -> Column:
    """Split at every single space, as ``String.split(" ")`` does.

    Empty tokens at the end are dropped; leading and inner ones stay as the
    empty word. A value of only spaces gives no tokens and an empty value
    gives one empty token. Tabs and other characters belong to words.
    A null value gives null (no tokens once exploded).
    """
    t = _c(text)
    stripped = F.rtrim(t, F.lit(" "))
    return (F.when((F.length(t) > 0) & (F.length(stripped) == 0),
                   F.array().cast("array<string>"))
             .otherwise(F.split(stripped, " ", -1)))


def has_prefix(text: Column | str, prefix: str) -> Column:
    """Exact, case-sensitive prefix test with no trimming.

    ``startswith`` is pushed into the Parquet scan as a string-prefix filter.
    An empty text never matches a non-empty prefix.
    """
    return _c(text).startswith(prefix)
