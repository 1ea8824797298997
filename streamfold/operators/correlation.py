"""Correlations between all pairs of series, computed by blocks of series."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Series in a block. A task holds two blocks, each as one number for every series and time.
BLOCK_SERIES = 64


def pair_correlations(rows: DataFrame, name: str, at: str, value: str, least: int = 2,
                      block_series: int = BLOCK_SERIES) -> DataFrame:
    """The Pearson correlation of every two series over the times they share: (a, b, n, correlation).

    ``rows`` has one finite value per series (a text) and time. ``n`` counts the shared times, and
    pairs with fewer than ``least`` are left out. ``a`` comes before ``b`` in code-point order. The
    correlation is null where either series has one value only at the shared times.

    Series are dealt into blocks, and each task compares two of them. So rows are copied once
    for every block, not once for every series. Deviations are taken from the pair's own means.
    """
    blocks = max(1, math.ceil(rows.select(name).distinct().count() / block_series))
    own = F.pmod(F.xxhash64(name), F.lit(blocks))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    dealt = (rows.select(F.col(name).alias("name"), F.col(at).alias("at"), F.col(value).alias("value"),
                         own.alias("own")).select("*", other.alias("other"))
             .select("name", "at", "value", "own", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        low, high = part["low"].iloc[0], part["high"].iloc[0]
        series, names = pd.factorize(part["name"])
        times, found = pd.factorize(part["at"])
        values = np.full((len(names), len(found)), np.nan)
        values[series, times] = part["value"]
        block = np.zeros(len(names), np.int64)
        block[series] = part["own"]
        result = []
        for one in np.flatnonzero(block == low):
            others = np.flatnonzero(block == high)
            if low == high:
                others = others[others > one]
            shared = ~np.isnan(values[one])
            right = values[others][:, shared]
            common = ~np.isnan(right)
            n = common.sum(1)
            kept = n >= max(1, least)
            others, right, common, n = others[kept], right[kept], common[kept], n[kept]
            left = np.where(common, values[one][shared], np.nan)
            # A range of zero tells equal values exactly; a mean may be off by a rounding error.
            flat = np.zeros(len(n), bool)
            centred = []
            for side in (left, right):
                if len(n):
                    flat |= np.nanmax(side, 1) == np.nanmin(side, 1)
                centred.append(np.where(common, side - (np.nansum(side, 1) / n)[:, None], 0.0))
            x, y = centred
            with np.errstate(invalid="ignore", divide="ignore"):
                r = (x * y).sum(1) / (np.sqrt((x * x).sum(1)) * np.sqrt((y * y).sum(1)))
            for b, count, flat_pair, value in zip(others, n, flat, np.clip(r, -1, 1)):
                first, second = sorted((names[one], names[b]))
                result.append((first, second, int(count), None if flat_pair else float(value)))
        return pd.DataFrame(result, columns=["a", "b", "n", "correlation"])

    return dealt.groupBy("low", "high").applyInPandas(
        compare, "a string, b string, n long, correlation double")
