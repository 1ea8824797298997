"""Jobs over stock trade prints (``trade_prints``).

Event time comes from the day-first ``trade_date`` and ``trade_time``
strings, read as UTC. A trade is valid when symbol, price and volume are
present and the date and time parse strictly. Trades arrive in
``trade_id`` order; a valid trade is late, and dropped by the window jobs,
when an earlier valid trade of any symbol already reached the end of its
window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.functions.evaluation import evaluate_once
from streamfold.functions.formatting import format_change_alert, format_change_report
from streamfold.functions.parsing import parse_day_first_timestamp
from streamfold.operators.lateness import is_late, prior_high, window_start_micros
from streamfold.operators.running import DEFAULT_ROWS_PER_BUCKET
from streamfold.sources.tables import read_table

MINUTE_US = 60 * 1_000_000


def check_trades(trades: DataFrame, *carried: str) -> DataFrame:
    """Trade prints with ``event_ts``, a ``reason`` that is null for valid rows, and the columns
    ``carried``."""
    missing = F.col("symbol").isNull() | F.col("price").isNull() | F.col("volume").isNull()
    timed = evaluate_once(trades.select("trade_id", "symbol", "trade_date", "trade_time", "price",
                                        "volume", *carried),
                          {"event_ts": parse_day_first_timestamp("trade_date", "trade_time")})
    reason = F.when(missing, F.lit("null field")).when(F.col("event_ts").isNull(),
                                                       F.lit("bad date or time"))
    return timed.select("trade_id", "symbol", "event_ts", "price", "volume",
                        reason.alias("reason"), *carried)


def valid_trades(trades: DataFrame) -> DataFrame:
    """The valid trade prints, typed: trade_id, symbol, event_ts, price, volume.

    The presence checks are separate conjuncts, so they reach the Parquet
    scan as pushed filters before any time is parsed.
    """
    present = trades.filter(F.col("symbol").isNotNull() & F.col("price").isNotNull()
                            & F.col("volume").isNotNull())
    return (check_trades(present).filter(F.col("event_ts").isNotNull())
            .select("trade_id", "symbol", "event_ts", "price", "volume"))


def _checked(spark, tables_dir):
    return check_trades(read_table(spark, tables_dir, "trade_prints"))


def trade_prints_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trades with their UTC event time; values unchanged."""
    return valid_trades(read_table(spark, tables_dir, "trade_prints"))


def trade_prints_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid trades with the reason: "null field" or "bad date or time"."""
    return _checked(spark, tables_dir).filter(F.col("reason").isNotNull()).select(
        "trade_id", "reason")


def _with_windows(spark, tables_dir, size_us, rows_per_bucket):
    raw = read_table(spark, tables_dir, "trade_prints").select("trade_id")
    typed = prior_high(trade_prints_typed(spark, tables_dir), "trade_id", "event_ts",
                       "high_ts", rows_per_bucket=rows_per_bucket, stats_from=raw)
    start = window_start_micros(F.unix_micros("event_ts"), size_us)
    return typed.select("*", F.timestamp_micros(start).alias("window_start"),
                        F.timestamp_micros(start + F.lit(size_us)).alias("window_end"))


def _kept(spark, tables_dir, size_us, rows_per_bucket):
    rows = _with_windows(spark, tables_dir, size_us, rows_per_bucket)
    return rows.filter(~is_late(F.col("high_ts"), F.col("window_end")))


def trade_late_prints(spark: SparkSession, tables_dir: str, size_us: int = MINUTE_US,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Valid trades the one-minute report drops as late, with the high mark."""
    rows = _with_windows(spark, tables_dir, size_us, rows_per_bucket)
    return (rows.filter(is_late(F.col("high_ts"), F.col("window_end")))
            .select("trade_id", "symbol", "event_ts", "window_start", "high_ts"))


def _change_pct(current, previous):
    # 0.0 without a previous window or when its maximum was 0.
    return (F.when(previous.isNull() | (previous == 0), F.lit(0.0))
            .otherwise(F.lit(100.0) * (current - previous) / previous))


def trade_minute_change_report(spark: SparkSession, tables_dir: str, size_us: int = MINUTE_US,
                               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per symbol and one-minute window: extremes, first and last times, changes.

    The changes compare max price and max volume with the symbol's previous
    non-empty window. The lag runs over one row per window, so its per-symbol
    partition grows with the time span, not with the number of trades.
    """
    kept = _kept(spark, tables_dir, size_us, rows_per_bucket)
    windows = kept.groupBy("symbol", "window_start", "window_end").agg(
        F.min_by("event_ts", "trade_id").alias("first_ts"),
        F.max_by("event_ts", "trade_id").alias("last_ts"),
        F.max("price").alias("max_price"), F.min("price").alias("min_price"),
        F.max("volume").alias("max_volume"), F.min("volume").alias("min_volume"))
    by_symbol = Window.partitionBy("symbol").orderBy("window_start")
    prev_price = F.lag("max_price").over(by_symbol)
    prev_volume = F.lag("max_volume").over(by_symbol)
    return windows.select(
        "symbol", "window_start", "window_end",
        "first_ts", "last_ts",
        "max_price", "min_price", "max_volume", "min_volume",
        _change_pct(F.col("max_price"), prev_price).alias("price_change_pct"),
        _change_pct(F.col("max_volume").cast("double"), prev_volume.cast("double"))
        .alias("volume_change_pct"))


def trade_large_change_alerts(spark: SparkSession, tables_dir: str, size_us: int = 5 * MINUTE_US,
                              threshold: float = 5.0,
                              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Windows whose max price moved strictly more than ``threshold`` percent.

    The move is measured against the symbol's previous non-empty window;
    there is no alert without one or when its maximum was 0. max_ts is the
    time of the earliest trade (lowest trade_id) at the maximum price.
    """
    kept = _kept(spark, tables_dir, size_us, rows_per_bucket)
    windows = kept.groupBy("symbol", "window_start", "window_end").agg(
        F.max(F.struct("price", (-F.col("trade_id")).alias("neg_id"), "event_ts")).alias("__max"))
    by_symbol = Window.partitionBy("symbol").orderBy("window_start")
    return (windows.select("symbol", "window_start", "window_end",
                           F.col("__max.price").alias("max_price"),
                           F.col("__max.event_ts").alias("max_ts"),
                           F.lag(F.col("__max.price")).over(by_symbol).alias("prev_max_price"))
            .filter(F.col("prev_max_price").isNotNull() & (F.col("prev_max_price") != 0))
            .withColumn("change_pct", F.lit(100.0) * (F.col("max_price") - F.col("prev_max_price"))
                        / F.col("prev_max_price"))
            .filter(F.abs("change_pct") > F.lit(threshold))
            .select("symbol", "window_start", "window_end", "change_pct", "prev_max_price",
                    "max_price", "max_ts"))


def trade_change_report_lines(spark: SparkSession, tables_dir: str, size_us: int = MINUTE_US,
                              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The one-minute change report as text lines, one per symbol and window."""
    report = trade_minute_change_report(spark, tables_dir, size_us, rows_per_bucket)
    return report.select("symbol", "window_start", format_change_report(
        "first_ts", "last_ts", "max_price", "min_price", "price_change_pct",
        "max_volume", "min_volume", "volume_change_pct").alias("line"))


def trade_change_alert_lines(spark: SparkSession, tables_dir: str, size_us: int = 5 * MINUTE_US,
                             threshold: float = 5.0,
                             rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The large-change alerts as text lines, one per alerting window."""
    alerts = trade_large_change_alerts(spark, tables_dir, size_us, threshold, rows_per_bucket)
    return alerts.select("symbol", "window_start", format_change_alert(
        "change_pct", "prev_max_price", "max_price", "max_ts").alias("line"))


_TYPED = r"""
WITH typed AS (
  SELECT trade_id, symbol, price, volume,
         CAST(try_strptime(trade_date || ' ' || trade_time || ' +0000', '%d/%m/%Y %H:%M:%S %z')
              AS TIMESTAMPTZ) AS event_ts
  FROM trade_prints
  WHERE symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
    AND regexp_full_match(trade_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
    AND regexp_full_match(trade_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
)
"""

TRADE_PRINTS_TYPED_SQL = _TYPED + """
SELECT trade_id, symbol, event_ts, price, volume FROM typed WHERE event_ts IS NOT NULL
"""

TRADE_PRINTS_REJECTS_SQL = _TYPED + """
SELECT t.trade_id, CASE WHEN t.symbol IS NULL OR t.price IS NULL OR t.volume IS NULL
                        THEN 'null field' ELSE 'bad date or time' END AS reason
FROM trade_prints t LEFT JOIN (SELECT trade_id FROM typed WHERE event_ts IS NOT NULL) v
  ON t.trade_id = v.trade_id
WHERE v.trade_id IS NULL
"""


def _windowed_sql(size_us: int) -> str:
    return _TYPED + f""",
v AS (SELECT *, epoch_us(event_ts) AS us FROM typed WHERE event_ts IS NOT NULL),
h AS (SELECT *, MAX(us) OVER (ORDER BY trade_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS high_us, (us // {size_us}) * {size_us} AS start_us FROM v),
k AS (SELECT * FROM h WHERE high_us IS NULL OR high_us < start_us + {size_us})
"""


TRADE_LATE_PRINTS_SQL = _windowed_sql(MINUTE_US) + f"""
SELECT trade_id, symbol, event_ts, to_timestamp(start_us / 1000000.0) AS window_start,
       to_timestamp(high_us / 1000000.0) AS high_ts
FROM h WHERE high_us >= start_us + {MINUTE_US}
"""

TRADE_MINUTE_CHANGE_REPORT_SQL = _windowed_sql(MINUTE_US) + f""",
w AS (SELECT symbol, start_us, MIN({{'i': trade_id, 't': event_ts}}).t AS first_ts,
             MAX({{'i': trade_id, 't': event_ts}}).t AS last_ts,
             MAX(price) AS max_price, MIN(price) AS min_price,
             MAX(volume) AS max_volume, MIN(volume) AS min_volume
      FROM k GROUP BY symbol, start_us),
p AS (SELECT *, lag(max_price) OVER (PARTITION BY symbol ORDER BY start_us) AS pp,
             lag(max_volume) OVER (PARTITION BY symbol ORDER BY start_us) AS pv FROM w)
SELECT symbol, to_timestamp(start_us / 1000000.0) AS window_start,
       to_timestamp((start_us + {MINUTE_US}) / 1000000.0) AS window_end,
       first_ts, last_ts, max_price, min_price, max_volume, min_volume,
       CASE WHEN pp IS NULL OR pp = 0 THEN 0.0 ELSE 100.0 * (max_price - pp) / pp END
         AS price_change_pct,
       CASE WHEN pv IS NULL OR pv = 0 THEN 0.0
            ELSE 100.0 * (CAST(max_volume AS DOUBLE) - pv) / pv END AS volume_change_pct
FROM p
"""

TRADE_LARGE_CHANGE_ALERTS_SQL = _windowed_sql(5 * MINUTE_US) + f""",
w AS (SELECT symbol, start_us, MAX({{'p': price, 'n': -trade_id, 't': event_ts}}) AS m
      FROM k GROUP BY symbol, start_us),
p AS (SELECT symbol, start_us, m.p AS max_price, m.t AS max_ts,
             lag(m.p) OVER (PARTITION BY symbol ORDER BY start_us) AS prev_max_price FROM w)
SELECT symbol, to_timestamp(start_us / 1000000.0) AS window_start,
       to_timestamp((start_us + {5 * MINUTE_US}) / 1000000.0) AS window_end,
       100.0 * (max_price - prev_max_price) / prev_max_price AS change_pct,
       prev_max_price, max_price, max_ts
FROM p WHERE prev_max_price IS NOT NULL AND prev_max_price <> 0
  AND abs(100.0 * (max_price - prev_max_price) / prev_max_price) > 5
"""


def trade_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and UTC day: open, high, low and close price, volume, volume-weighted
    average price, and change from the symbol's previous close in percent.

    Valid trades with a finite positive price and a positive volume count, late ones too.
    Of trades in the same second, the lowest trade id opens and the highest closes.
    """
    place = F.struct("event_ts", "trade_id")
    bars = (trade_prints_typed(spark, tables_dir)
            .filter((F.col("price") > 0) & (F.col("price") < float("inf")) & (F.col("volume") > 0))
            .groupBy("symbol", F.to_date("event_ts").alias("trade_day"))
            .agg(F.min_by("price", place).alias("open_price"), F.max("price").alias("high_price"),
                 F.min("price").alias("low_price"), F.max_by("price", place).alias("close_price"),
                 F.count(F.lit(1)).alias("trade_count"),
                 F.sum(F.col("volume").cast("long")).alias("volume_sum"),
                 F.sum(F.col("price") * F.col("volume")).alias("turnover")))
    previous = F.lag("close_price").over(Window.partitionBy("symbol").orderBy("trade_day"))
    return bars.select(
        "symbol", "trade_day", "open_price", "high_price", "low_price", "close_price",
        "trade_count", "volume_sum", (F.col("turnover") / F.col("volume_sum")).alias("average_price"),
        F.coalesce(100 * (F.col("close_price") - previous) / previous, F.lit(0.0)).alias("change_pct"))
