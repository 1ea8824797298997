"""Running (cumulative) aggregates that stay parallel under hot keys.

A keyed running aggregate emits one row per input row: the aggregate of the
key's rows up to and including it, in a given order. The obvious plan, a
window partitioned by the key, sends every row of a key to one task, and a
key that holds a third of the data would then stall the whole job.

This operator splits each key's rows into ranges of the ordering column
("buckets") and works in three steps:

1. one partial aggregate per (key, bucket) -- a grouped aggregation with
   map-side combine;
2. an exclusive prefix over those partials per key, ordered by bucket -- a
   window over one small row per bucket, never over the raw rows;
3. a running window inside each (key, bucket), whose result is combined with
   the bucket's prefix.

The raw rows are shuffled once, on (key, bucket), for step 3; the join with
the prefixes and the window reuse that partitioning. Step 1 reads the input
again and combines map-side, so only one row per (key, bucket, input split)
crosses the network there. Bucket ranges come from summaries of the
ordering column (count and range, then approximate quantiles), so a bucket
holds about ``rows_per_bucket`` rows of all keys together even when the
values are unevenly spread, and a key's share of any task is bounded even
when that key holds most of the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, NumericType, StringType, TimestampNTZType,
                               TimestampType)

# About a million rows per bucket: with a key holding a third of all rows, one
# (key, bucket) task sorts about 330,000 rows, and 100 TB of input gives a
# prefix table of a few million small rows.
DEFAULT_ROWS_PER_BUCKET = 1_000_000
# Keyless prefix tables up to this many rows (a few tens of bytes each, about
# 10 MB) are broadcast; larger ones are joined by shuffle on the bucket.
BROADCAST_BUCKET_LIMIT = 250_000

# Bucket of the totals that a run continues from; rows without a position are in bucket -1.
EARLIER_ROWS = -2

_PARTIAL = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
# How partial results of one bucket fold into the prefix of the next ones.
_PREFIX = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is sum, count, min or max.

    ``min`` and ``max`` accept struct expressions, which compare field by
    field; ``min(struct(seq, a, b))`` is the first row so far, and
    ``min(struct(v, seq, ...))`` the lowest value with the earliest tie.
    """

    kind: str
    expr: Column | None = None

    def __post_init__(self):
        if self.kind not in _PARTIAL:
            raise ValueError(f"unknown running aggregate {self.kind!r}")
        if self.expr is None and self.kind != "count":
            raise ValueError(f"{self.kind} needs an expression")


def running_sum(expr: Column | str) -> Running:
    return Running("sum", _col(expr))


def running_count(expr: Column | str | None = None) -> Running:
    return Running("count", None if expr is None else _col(expr))


def running_min(expr: Column | str) -> Running:
    return Running("min", _col(expr))


def running_max(expr: Column | str) -> Running:
    return Running("max", _col(expr))


def _col(expr: Column | str) -> Column:
    return F.col(expr) if isinstance(expr, str) else expr


def _as_long(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, TimestampType):
        return F.unix_micros(F.col(name))
    if isinstance(dtype, TimestampNTZType):
        return F.unix_micros(F.col(name).cast("timestamp"))
    if isinstance(dtype, DateType):
        return F.unix_date(F.col(name)).cast("long")
    return F.col(name).cast("long")


def _combine(kind: str, prefix: Column, current: Column) -> Column:
    if kind in ("sum", "count"):
        return (F.when(prefix.isNull(), current)
                 .when(current.isNull(), prefix)
                 .otherwise(prefix + current))
    # least / greatest skip nulls, which is what an empty side means here.
    return F.least(prefix, current) if kind == "min" else F.greatest(prefix, current)


@dataclass(frozen=True)
class BucketPlan:
    """How rows map to buckets: quantile ranges, each cut into equal slices.

    ``starts`` are the first values of the ranges (ascending); a row's range
    is found by binary search, and within a range of ``widths[i]`` values per
    slice it falls into one of ``slices`` slices. Bucket ids grow with the
    ordering value.
    """

    starts: tuple[float, ...]
    widths: tuple[float, ...]
    slices: int

    @property
    def buckets(self) -> int:
        return len(self.starts) * self.slices


# Quantile ranges per summary; more buckets than this are made by slicing ranges.
MAX_QUANTILE_RANGES = 1024


def plan_buckets(df: DataFrame, bucket_by: str, rows_per_bucket: int) -> BucketPlan:
    """Choose bucket ranges for ``bucket_by`` so each holds about ``rows_per_bucket`` rows.

    One aggregation gives the count and the range; when more than one bucket
    is needed, a second gives approximate quantiles, so a few far-out values
    cannot squeeze the other rows into one bucket. Only these summaries (at
    most ``MAX_QUANTILE_RANGES`` numbers) reach the driver.
    """
    x = _as_long(df, bucket_by).cast("double")
    row = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.count(x).alias("n")).first()
    if row is None or row["n"] == 0:
        return BucketPlan((0.0,), (1.0,), 1)
    lo, hi, n = float(row["lo"]), float(row["hi"]), int(row["n"])
    buckets = max(1, math.ceil(n / max(1, rows_per_bucket)))
    if buckets == 1 or lo == hi:
        return BucketPlan((lo,), (1.0,), 1)
    ranges = min(buckets, MAX_QUANTILE_RANGES)
    probabilities = [i / ranges for i in range(1, ranges)]
    quantiles = df.agg(F.percentile_approx(x, probabilities, 10 * ranges)).first()[0]
    starts = sorted({lo, *[float(q) for q in quantiles if q is not None]})
    ends = starts[1:] + [hi + 1.0]
    slices = math.ceil(buckets / len(starts))
    widths = tuple(max((end - start) / slices, 1e-9) for start, end in zip(starts, ends))
    return BucketPlan(tuple(starts), widths, slices)


def add_buckets(df: DataFrame, x: str, plan: BucketPlan, name: str = "__bucket") -> DataFrame:
    """Add the bucket id of the double column ``x`` under ``plan``; null gets -1.

    The range is found by binary search over the range starts (a JVM
    ``Bucketizer``); the slice inside it by arithmetic on that range's start
    and width, read from constant arrays.
    """
    if plan.buckets == 1:
        return df.withColumn(name, F.when(F.col(x).isNull(), F.lit(-1)).otherwise(F.lit(0))
                             .cast("long"))
    searchable = df.withColumn(x, F.coalesce(F.col(x), F.lit(float("nan"))))
    if len(plan.starts) == 1:
        ranged = searchable.withColumn("__range", F.lit(0.0))
    else:
        splits = [float("-inf"), *plan.starts[1:], float("inf")]
        ranged = Bucketizer(splits=splits, inputCol=x, outputCol="__range",
                            handleInvalid="keep").transform(searchable)
    index = F.col("__range").cast("long")
    bucket = index
    if plan.slices > 1:
        start = F.element_at(F.array(*[F.lit(v) for v in plan.starts]), index.cast("int") + 1)
        width = F.element_at(F.array(*[F.lit(v) for v in plan.widths]), index.cast("int") + 1)
        inner = F.least(F.greatest(F.floor((F.col(x) - start) / width), F.lit(0)),
                        F.lit(plan.slices - 1))
        bucket = index * plan.slices + inner.cast("long")
    return (ranged.withColumn(name, F.when(F.isnan(x), F.lit(-1).cast("long")).otherwise(bucket))
            .drop("__range"))


def _non_null(col: str, dtype) -> Column:
    """A non-null stand-in for a key column; paired with an is-null flag it is exact."""
    if isinstance(dtype, StringType):
        fill = F.lit("")
    elif isinstance(dtype, NumericType):
        fill = F.lit(0).cast(dtype)
    elif isinstance(dtype, BooleanType):
        fill = F.lit(False)
    elif isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        fill = F.timestamp_seconds(F.lit(0)).cast(dtype)
    else:
        raise TypeError(f"unsupported key type {dtype.simpleString()} for {col}")
    return F.coalesce(F.col(col), fill)


def running_aggregate(df: DataFrame, keys: list[str], order: list[str],
                      aggs: dict[str, Running], *, bucket_by: str | None = None,
                      inclusive: bool = True,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                      stats_from: DataFrame | None = None,
                      initial: DataFrame | None = None) -> DataFrame:
    """Add one column per entry of ``aggs`` holding its running value.

    ``order`` must give every row of a key a distinct position, and
    ``bucket_by`` (default ``order[0]``) must never decrease along it. With
    ``inclusive=False`` each value covers only the rows strictly before the
    current one (null, or 0 for counts, on a key's first row). Null keys form
    one group.

    Bucket widths come from a summary of ``bucket_by``. When ``df`` is
    expensive to compute (a parse, a de-duplication), pass the raw rows it
    comes from as ``stats_from``: any superset with the same column gives
    valid buckets, and the summary then reads one column of the raw table
    instead of recomputing ``df``.

    ``initial`` continues earlier rows: any number of rows per key with the columns
    of ``running_totals``. They join the prefixes as each key's earliest bucket, so
    they never meet the raw rows.
    """
    bucket_by = bucket_by or order[0]
    plan = plan_buckets(stats_from if stats_from is not None else df, bucket_by,
                        rows_per_bucket)
    # Doubles cannot overflow, and rounding keeps the bucket monotone in the order.
    with_bucket = add_buckets(df.withColumn("__x", _as_long(df, bucket_by).cast("double")),
                              "__x", plan).drop("__x")

    # Grouping columns are never null, so partitioning, the join back and the
    # window all use the same plain expressions and share one exchange.
    group_exprs, key_cols = [], []
    for j, k in enumerate(keys):
        group_exprs += [_non_null(k, df.schema[k].dataType).alias(f"__gk{j}"),
                        F.col(k).isNull().alias(f"__gn{j}")]
        key_cols += [f"__gk{j}", f"__gn{j}"]
    group_cols = key_cols + ["__bucket"]

    names = list(aggs)
    inputs = [(aggs[n].expr if aggs[n].expr is not None else F.lit(1)).alias(f"__in_{i}")
              for i, n in enumerate(names)]
    base_cols = df.columns
    with_groups = with_bucket.select("*", *group_exprs, *inputs)

    # Partials straight from the scan: map-side combine, so only one row per
    # (key, bucket, input split) is shuffled here.
    partial = with_groups.groupBy(*group_cols).agg(
        *[_PARTIAL[aggs[n].kind](f"__in_{i}").alias(f"__part_{i}") for i, n in enumerate(names)])
    if initial is not None:
        partial = partial.unionByName(initial.select(
            *group_exprs, F.lit(EARLIER_ROWS).cast("long").alias("__bucket"),
            *[F.col(n).alias(f"__part_{i}") for i, n in enumerate(names)]))
    before = (Window.partitionBy(*key_cols) if key_cols else Window).orderBy("__bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    prefix = partial.select(
        *[F.col(c).alias(f"__p{c}") for c in group_cols],
        *[_PREFIX[aggs[n].kind](f"__part_{i}").over(before).alias(f"__pre_{i}")
          for i, n in enumerate(names)])
    if not keys and plan.buckets <= BROADCAST_BUCKET_LIMIT:
        # Without keys the prefix table has one row per bucket: a proven bound.
        prefix = F.broadcast(prefix)

    # The one full shuffle of the rows.
    staged = with_groups.repartition(*group_cols)
    joined = staged.join(prefix, on=[staged[c] == prefix[f"__p{c}"] for c in group_cols],
                         how="inner")

    upper = Window.currentRow if inclusive else -1
    within = (Window.partitionBy(*[staged[c] for c in group_cols])
              .orderBy(*[staged[c] for c in order])
              .rowsBetween(Window.unboundedPreceding, upper))
    out = [staged[c] for c in base_cols]
    for i, n in enumerate(names):
        kind = aggs[n].kind
        current = _PARTIAL[kind](staged[f"__in_{i}"]).over(within)
        value = _combine(kind, F.col(f"__pre_{i}"), current)
        if kind == "count":
            value = F.coalesce(value, F.lit(0)).cast("long")
        out.append(value.alias(n))
    return joined.select(*out)


def running_totals(df: DataFrame, keys: list[str], aggs: dict[str, Running]) -> DataFrame:
    """Every key's running values after its last row."""
    return df.groupBy(*keys).agg(
        *[_PARTIAL[a.kind](F.lit(1) if a.expr is None else a.expr).alias(n)
          for n, a in aggs.items()])


def merge_totals(totals: DataFrame, keys: list[str], aggs: dict[str, Running]) -> DataFrame:
    """One row per key from the ``running_totals`` of several sets of rows."""
    return totals.groupBy(*keys).agg(*[_PREFIX[a.kind](n).alias(n) for n, a in aggs.items()])
