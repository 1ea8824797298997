"""Jobs that follow prices over time, from stock trade prints (``trade_prints``).

They use the valid trades of ``plans.trades``, late ones included. Of a symbol's
trades up to some time, the latest has the highest event time, then the highest
trade id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.operators.correlation import pair_correlations
from streamfold.operators.lookups import latest_before
from streamfold.operators.running import DEFAULT_ROWS_PER_BUCKET
from streamfold.plans.trades import (TRADE_LARGE_CHANGE_ALERTS_SQL, TRADE_PRINTS_TYPED_SQL,
                                     trade_large_change_alerts, trade_prints_typed)

HOUR_US = 3_600_000_000


def trade_alert_outcomes(spark: SparkSession, tables_dir: str, horizon_minutes: int = 30,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """What became of the price after every large-change alert.

    ``last_price`` is the symbol's latest price before the alert's window ended, and
    ``later_price`` its latest one within ``horizon_minutes`` after that. ``outcome`` says whether
    the price went on in the alert's direction ("continued"), turned back ("reversed"), stayed
    ("unchanged") or was not seen again in time ("no trade").
    """
    alerts = trade_large_change_alerts(spark, tables_dir, rows_per_bucket=rows_per_bucket).select(
        "symbol", "window_start", "window_end", "change_pct")
    later = F.col("window_end") + F.expr(f"INTERVAL {int(horizon_minutes)} MINUTES")
    times = alerts.select("*", F.posexplode(F.array("window_end", later)).alias("step", "event_ts"))
    found = latest_before(trade_prints_typed(spark, tables_dir), times, "symbol", "event_ts",
                          "trade_id", "price", rows_per_bucket=rows_per_bucket)
    at = lambda step: F.max(F.when(F.col("step") == step, F.col("latest")))
    prices = found.groupBy("symbol", "window_start", "window_end", "change_pct").agg(
        at(0)["price"].alias("last_price"), at(1).alias("later")).withColumn(
        "later_price", F.when(F.col("later.event_ts") >= F.col("window_end"), F.col("later.price")))
    rise = F.col("later_price") - F.col("last_price")
    outcome = (F.when(F.col("later_price").isNull(), "no trade")
               .when(F.col("later_price") == F.col("last_price"), "unchanged")
               .when((F.col("later_price") > F.col("last_price")) == (F.col("change_pct") > 0),
                     "continued").otherwise("reversed"))
    return prices.select(
        "symbol", "window_start", "window_end", "change_pct", "last_price", "later_price",
        F.when(F.col("last_price") != 0, 100 * rise / F.col("last_price")).alias("move_pct"),
        outcome.alias("outcome"))


def hourly_price_changes(trades: DataFrame) -> DataFrame:
    """How much each symbol's closing price differs from that of the clock hour before:
    (symbol, hour, change). Hours count from the epoch. Only finite prices above 0 count."""
    closes = (trades.filter((F.col("price") > 0) & (F.col("price") < float("inf")))
              .groupBy("symbol", F.floor(F.unix_micros("event_ts") / HOUR_US).alias("hour"))
              .agg(F.max_by("price", F.struct("event_ts", "trade_id")).alias("price")))
    before = Window.partitionBy("symbol").orderBy("hour")
    return (closes.select("symbol", "hour", "price", F.lag("price").over(before).alias("previous"),
                          F.lag("hour").over(before).alias("previous_hour"))
            .filter("previous_hour = hour - 1")
            .select("symbol", "hour", (F.col("price") / F.col("previous") - 1).alias("change")))


def trade_symbol_correlations(spark: SparkSession, tables_dir: str, least: int = 10) -> DataFrame:
    """How closely the hourly price changes of every two symbols move together.

    Pairs with fewer than ``least`` common hours are left out.
    """
    changes = hourly_price_changes(trade_prints_typed(spark, tables_dir))
    return pair_correlations(changes, "symbol", "hour", "change", least).toDF(
        "symbol_a", "symbol_b", "hour_count", "correlation")


TRADE_ALERT_OUTCOMES_SQL = f"""
WITH v AS ({TRADE_PRINTS_TYPED_SQL}),
a AS ({TRADE_LARGE_CHANGE_ALERTS_SQL}),
p AS (SELECT a.symbol, a.window_start, a.window_end, any_value(a.change_pct) AS change_pct,
             MAX({{'t': v.event_ts, 'i': v.trade_id, 'p': v.price}})
               FILTER (WHERE v.event_ts < a.window_end).p AS last_price,
             MAX({{'t': v.event_ts, 'i': v.trade_id, 'p': v.price}})
               FILTER (WHERE v.event_ts >= a.window_end).p AS later_price
      FROM a JOIN v ON v.symbol = a.symbol AND v.event_ts < a.window_end + INTERVAL 30 MINUTE
      GROUP BY ALL)
SELECT symbol, window_start, window_end, change_pct, last_price, later_price,
       CASE WHEN last_price <> 0 THEN 100 * (later_price - last_price) / last_price END AS move_pct,
       CASE WHEN later_price IS NULL THEN 'no trade' WHEN later_price = last_price THEN 'unchanged'
            WHEN (later_price > last_price) = (change_pct > 0) THEN 'continued'
            ELSE 'reversed' END AS outcome
FROM p
"""

TRADE_SYMBOL_CORRELATIONS_SQL = f"""
WITH v AS ({TRADE_PRINTS_TYPED_SQL}),
c AS (SELECT symbol, epoch_us(event_ts) // {HOUR_US} AS hour,
             MAX({{'t': event_ts, 'i': trade_id, 'p': price}}).p AS price
      FROM v WHERE price > 0 AND price < 'inf'::DOUBLE GROUP BY ALL),
d AS (SELECT b.symbol, b.hour, b.price / a.price - 1 AS change
      FROM c a JOIN c b ON a.symbol = b.symbol AND b.hour = a.hour + 1)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, COUNT(*) AS hour_count,
       CASE WHEN MIN(a.change) < MAX(a.change) AND MIN(b.change) < MAX(b.change)
            THEN corr(a.change, b.change) END AS correlation
FROM d a JOIN d b ON a.hour = b.hour AND a.symbol < b.symbol
GROUP BY ALL HAVING COUNT(*) >= 10
"""
