"""Equi-joins on one key with a text fill for the missing side.

Rows with a null key never match, so they bypass the shuffle altogether:
they would otherwise all hash to one task. The full outer join is built as
an inner join plus the two unmatched remainders (anti joins). Adaptive
execution can split skewed partitions of inner and anti joins, while a
full outer sort-merge join cannot be split, so this form stays balanced
when one key holds a large share of the rows. Both sides' exchanges on the
key are planned once and reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fill(col: str, fill: str | None):
    return F.lit(fill).cast("string").alias(col)


def join_inner(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Every pair of rows with equal, non-null keys."""
    return left.filter(F.col(key).isNotNull()).join(
        right.filter(F.col(key).isNotNull()), on=key, how="inner")


def join_left(left: DataFrame, right: DataFrame, key: str,
              fill: str | None = "NULL") -> DataFrame:
    """Every left row; right columns of unmatched rows become ``fill``."""
    lk, nulls = left.filter(F.col(key).isNotNull()), left.filter(F.col(key).isNull())
    rk = right.filter(F.col(key).isNotNull())
    matched = lk.join(rk, on=key, how="inner")
    unmatched = lk.join(rk.select(key).distinct(), on=key, how="left_anti")
    cols = matched.columns
    pad = lambda df: df.select(*[c if c in df.columns else _fill(c, fill) for c in cols])
    return matched.unionByName(pad(unmatched)).unionByName(pad(nulls))


def join_right(left: DataFrame, right: DataFrame, key: str,
               fill: str | None = "NULL") -> DataFrame:
    """Every right row, keyed by the right side; missing left columns become ``fill``."""
    rk, nulls = right.filter(F.col(key).isNotNull()), right.filter(F.col(key).isNull())
    lk = left.filter(F.col(key).isNotNull())
    matched = lk.join(rk, on=key, how="inner")
    unmatched = rk.join(lk.select(key).distinct(), on=key, how="left_anti")
    cols = matched.columns
    pad = lambda df: df.select(*[c if c in df.columns else _fill(c, fill) for c in cols])
    return matched.unionByName(pad(unmatched)).unionByName(pad(nulls))


def join_full(left: DataFrame, right: DataFrame, key: str,
              fill: str | None = "NULL") -> DataFrame:
    """Every pair, plus each unmatched row of either side with the other side filled."""
    lk, lnull = left.filter(F.col(key).isNotNull()), left.filter(F.col(key).isNull())
    rk, rnull = right.filter(F.col(key).isNotNull()), right.filter(F.col(key).isNull())
    matched = lk.join(rk, on=key, how="inner")
    left_only = lk.join(rk.select(key).distinct(), on=key, how="left_anti")
    right_only = rk.join(lk.select(key).distinct(), on=key, how="left_anti")
    cols = matched.columns
    pad = lambda df: df.select(*[c if c in df.columns else _fill(c, fill) for c in cols])
    return (matched.unionByName(pad(left_only)).unionByName(pad(lnull))
            .unionByName(pad(right_only)).unionByName(pad(rnull)))
