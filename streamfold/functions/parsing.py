"""Strict parsing of raw text fields into typed columns.

Every parser here is a built-in column expression, so it runs inside
whole-stage code generation and returns null instead of failing the job;
callers route the nulls to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.functions.evaluation import evaluate_once

DAY_FIRST_DATE_SLASH = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
DAY_FIRST_DATE_DASH = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
CLOCK_TIME = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_long(text: Column | str) -> Column:
    """The 64-bit value of a signed ASCII decimal string, else null.

    Spaces, decimals, exponents, doubled signs and values past 64 bits all
    give null. Only plain string functions are used (no regular
    expressions), since the optimizer may copy a parser into both a filter
    and a projection.
    """
    t = _c(text)
    unsigned = F.when(t.startswith("+") | t.startswith("-"), F.substring(t, 2, 1 << 30)) \
        .otherwise(t)
    digits_only = (F.length(unsigned) > 0) & (F.translate(unsigned, "0123456789", "") == "")
    return F.when(digits_only, t.try_cast("bigint"))


def trim_field(text: Column | str) -> Column:
    """Remove spaces, tabs and carriage returns around a field."""
    return F.btrim(_c(text), F.lit(" \t\r"))


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split at every separator, dropping empty fields at the end only.

    Matches the usual line-splitting rule of JVM text jobs: "5,9,," has two
    fields, ",5" has two (the first empty), "" has one empty field.
    """
    stripped = F.rtrim(_c(line), F.lit(sep))
    return F.split(stripped, f"[{sep}]", -1)


def parse_key_value(df: DataFrame, line: str = "line", prefix: str = "") -> DataFrame:
    """Add ``key``, ``value`` (64-bit integers) and ``reason`` parsed from ``key,value``.

    ``reason`` is null for a good line, else "missing field", "bad key" or
    "bad value"; key and value are null unless the line is good. Fields past
    the second are ignored. Each step is its own projection over named
    columns, so every intermediate is computed once per row; the last step
    runs inside a generator, which keeps filters on ``reason`` from being
    pushed below it and copying the parser.
    """
    f, k, v, n = (f"{prefix}__fields", f"{prefix}__k", f"{prefix}__v", f"{prefix}__n")
    staged = (df.withColumn(f, split_fields(line))
                .withColumn(n, F.size(F.col(f)))
                .withColumn(k, trim_field(F.get(F.col(f), 0)))
                .withColumn(v, trim_field(F.get(F.col(f), 1)))
                .withColumn(k, strict_long(k))
                .withColumn(v, strict_long(v)))
    reason = (F.when(F.col(line).isNull() | (F.col(n) < 2), F.lit("missing field"))
              .when(F.col(k).isNull(), F.lit("bad key"))
              .when(F.col(v).isNull(), F.lit("bad value")))
    return evaluate_once(staged, {
        f"{prefix}key": F.when(reason.isNull(), F.col(k)),
        f"{prefix}value": F.when(reason.isNull(), F.col(v)),
        f"{prefix}reason": reason}).drop(f, n, k, v)


def parse_delimited(df: DataFrame, line: str, fields: list[tuple[str, str]],
                    sep: str = ",") -> DataFrame:
    """Split ``line`` at ``sep`` and cast the fields by position.

    ``fields`` lists (name, Spark type) for the leading fields; extra fields
    are ignored and there is no quoting. Spaces, tabs and carriage returns
    around a field are trimmed. ``reason`` is null for a good line, else
    "missing field" or "bad <name>" for the first field that fails to cast.
    """
    parts, count = "__parts", "__count"
    staged = df.withColumn(parts, split_fields(line, sep)).withColumn(count, F.size(parts))
    for i, (name, dtype) in enumerate(fields):
        staged = staged.withColumn(name, trim_field(F.get(F.col(parts), i)))
        if dtype in ("bigint", "long", "int", "integer"):
            staged = staged.withColumn(name, strict_long(name))
        if dtype in ("int", "integer"):
            staged = staged.withColumn(name, F.when(F.col(name).between(-(1 << 31), (1 << 31) - 1),
                                                    F.col(name).cast("int")))
        elif dtype not in ("string", "bigint", "long"):
            staged = staged.withColumn(name, F.col(name).try_cast(dtype))
    reason = F.when(F.col(line).isNull() | (F.col(count) < len(fields)), F.lit("missing field"))
    for name, _ in fields:
        reason = reason.when(F.col(name).isNull(), F.lit(f"bad {name}"))
    return evaluate_once(staged, {"reason": reason}).drop(parts, count)


def parse_day_first_timestamp(date: Column | str, time: Column | str) -> Column:
    """``dd/MM/yyyy`` and ``HH:mm:ss`` strings as a UTC instant, else null.

    The layout is checked exactly (two-digit fields, four-digit year) and the
    calendar strictly, so 30/02 and 24:00:01 fail. The instant does not
    depend on the session time zone.
    """
    d, t = _c(date), _c(time)
    parsed = F.try_to_timestamp(F.concat(d, F.lit(" "), t, F.lit(" +0000")),
                                F.lit("dd/MM/yyyy HH:mm:ss xx"))
    return F.when(d.rlike(DAY_FIRST_DATE_SLASH) & t.rlike(CLOCK_TIME), parsed)


def parse_day_first_date(date: Column | str) -> Column:
    """A strict ``dd-MM-yyyy`` string as a DATE, else null."""
    d = _c(date)
    return F.when(d.rlike(DAY_FIRST_DATE_DASH), F.try_to_date(d, "dd-MM-yyyy"))


def epoch_millis_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds (UTC) as a timestamp."""
    return F.timestamp_millis(_c(ms))
