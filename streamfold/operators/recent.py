"""Aggregates over the last n rows of a key, for every row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamfold.operators.running import (DEFAULT_ROWS_PER_BUCKET, running_aggregate,
                                          running_count)


def aggregate_recent(df: DataFrame, key: str, order: str, n: int, aggs: Mapping[str, Column],
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                     stats_from: DataFrame | None = None) -> DataFrame:
    """Add aggregates over the ``n`` rows of the same key just before each row.

    They are null where a key has fewer than ``n`` rows before. ``order`` gives every row of a key
    a distinct position.

    A key's rows are numbered and cut into blocks, and each block also gets the last ``n`` rows of
    the block before. So the rows of a frequent key are spread over many tasks.
    """
    block = max(n, rows_per_bucket)
    numbered = running_aggregate(df, [key], [order], {"__no": running_count()},
                                 rows_per_bucket=rows_per_bucket, stats_from=stats_from)
    own = F.floor((F.col("__no") - 1) / block)
    lent = (F.col("__no") - 1) % block >= block - n
    placed = numbered.select("*", own.alias("__own"), F.explode(
        F.when(lent, F.array(own, own + 1)).otherwise(F.array(own))).alias("__block"))
    before = Window.partitionBy(key, "__block").orderBy("__no").rowsBetween(-n, -1)
    return (placed.select(*df.columns, "__no", "__own", "__block",
                          *[F.when(F.col("__no") > n, agg.over(before)).alias(name)
                            for name, agg in aggs.items()])
            .filter("__own = __block").select(*df.columns, *aggs))


#: Values are split into two 32-bit halves, so that sums of squares stay exact.
_HALF = 1 << 32
_EXACT = "decimal(38,0)"


def _carry(df: DataFrame, name: str) -> DataFrame:
    """Bring the digits ``name``_2, _1 and _0 to base 2^32 between them, whatever their signs."""
    for low, high in (("0", "1"), ("1", "2")):
        df = df.withColumn("__over", F.expr(f"{name}_{low} div {_HALF}")).withColumns({
            f"{name}_{low}": F.expr(f"cast({name}_{low} - cast(__over AS {_EXACT}) * {_HALF} AS {_EXACT})"),
            f"{name}_{high}": F.expr(f"cast({name}_{high} + __over AS {_EXACT})")})
    return df.drop("__over")


def recent_outliers(df: DataFrame, key: str, order: str, value: str, n: int, limit: int,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                    stats_from: DataFrame | None = None) -> DataFrame:
    """The rows whose 64-bit integer ``value`` lies far outside the ``n`` values of its key before it.

    Far means that it differs from their mean by more than ``limit`` times their population
    standard deviation, compared without rounding. Rows with fewer than ``n`` before are never
    far. Adds ``prior_mean`` and ``prior_stddev``. No key, order or value may be null.
    """
    halves = {"__h": F.shiftright(value, 32), "__l": F.col(value).bitwiseAND(F.lit(_HALF - 1))}
    split = df.withColumns({x: half.cast("decimal(10,0)") for x, half in halves.items()})
    sums = {f"__s{x}": F.sum(F.expr(" * ".join(f"__{half}" for half in x)))
            for x in ("h", "l", "hh", "hl", "ll")}
    known = aggregate_recent(split, key, order, n, sums, rows_per_bucket, stats_from).filter(
        "__sh IS NOT NULL")
    exact = lambda text: F.expr(f"cast({text} AS {_EXACT})")
    # n^2 times the variance, and n times the difference from the mean, in digits of base 2^32.
    digits = known.withColumns({
        "__v_2": exact(f"{n} * __shh - __sh * __sh"),
        "__v_1": exact(f"2 * ({n} * __shl - __sh * __sl)"),
        "__v_0": exact(f"{n} * __sll - __sl * __sl"),
        "__dh": F.expr(f"cast({n} * __h - __sh AS decimal(18,0))"),
        "__dl": F.expr(f"cast({n} * __l - __sl AS decimal(18,0))")})
    digits = digits.withColumns({
        "__t_2": exact(f"__dh * __dh - {limit * limit} * __v_2"),
        "__t_1": exact(f"2 * __dh * __dl - {limit * limit} * __v_1"),
        "__t_0": exact(f"__dl * __dl - {limit * limit} * __v_0")})
    digits = _carry(_carry(digits, "__v"), "__t")
    far = F.when(F.col("__t_2") != 0, F.col("__t_2") > 0).otherwise(
        F.expr(f"__t_1 * {_HALF} + __t_0") > 0)
    # The first digit outweighs the rest; where it is small, all fit an exact number.
    variance = F.when(F.abs("__v_2") < 10**17, F.expr(
        f"cast(cast(__v_2 AS decimal(17,0)) * {_HALF * _HALF}BD + __v_1 * {_HALF} + __v_0 AS double)")
    ).otherwise(F.col("__v_2").cast("double") * float(_HALF * _HALF))
    return digits.filter(far).select(
        *df.columns, (F.expr(f"cast(__sh * {_HALF} + __sl AS double)") / n).alias("prior_mean"),
        (F.sqrt(variance) / n).alias("prior_stddev"))
