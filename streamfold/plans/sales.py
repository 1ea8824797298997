"""Jobs over the sales feed (``sale_records``).

The feed arrives in ``seq`` order with a processing-time clock
``arrival_ts``. Month, category and product are compared as exact text, and
profit sums are 64-bit, so totals past 2^31 stay exact. "Counted" sales are
those with a month and a profit; sales sent twice count twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions.parsing import parse_day_first_date
from streamfold.operators.running import (DEFAULT_ROWS_PER_BUCKET, Running, running_aggregate,
                                          running_count, running_max, running_min,
                                          running_sum)
from streamfold.operators.windows import gap_cells, merge_spans, window_summary
from streamfold.sources.tables import read_table, register_table

SALES = "sale_records"


def counted_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales with a month and a profit, the rows every keyed sales job uses."""
    return (read_table(spark, tables_dir, SALES)
            .select("seq", "arrival_ts", "month", "category", "product", "profit")
            .filter(F.col("month").isNotNull() & F.col("profit").isNotNull()))


# --- relational jobs ------------------------------------------------------

def category_month_profit_table(spark: SparkSession, tables_dir: str,
                                category: str = "Category5") -> DataFrame:
    """Profit per month for one category, ascending by total.

    The category matches exactly; a null month is its own group. Ties in the
    total are ordered by month, nulls first; the order is part of the result.
    """
    sales = register_table(spark, tables_dir, SALES)
    return (sales.filter(F.col("category") == F.lit(category))
            .groupBy("month").agg(F.sum("profit").cast("long").alias("profit_sum"))
            .orderBy(F.col("profit_sum").asc_nulls_first(), F.col("month").asc_nulls_first()))


MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December"]


def sales_month_top_products(spark: SparkSession, tables_dir: str, places: int = 10,
                             rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The most profitable products of every month, with their rank in the month before.

    Month names count in any case and products without the spaces around them. All
    products are ranked by profit, ties by name; sales with no known month, product or
    profit are skipped. A rank is a running count along falling profit, so no task sorts all
    products of a month.
    """
    number = F.array_position(F.array(*map(F.lit, MONTHS)), F.initcap("month"))
    totals = (read_table(spark, tables_dir, SALES)
              .select(number.alias("number"), F.trim("product").alias("product"), "profit")
              .filter("number > 0 AND product IS NOT NULL AND profit IS NOT NULL")
              .groupBy("number", "product")
              .agg(F.sum("profit").cast("long").alias("profit_sum"),
                   F.count(F.lit(1)).alias("sale_count")))
    ranked = running_aggregate(
        totals.withColumn("loss", F.bitwise_not("profit_sum")), ["number"],
        ["loss", "product"], {"rank": running_count()}, rows_per_bucket=rows_per_bucket
    ).withColumn("rank", F.col("rank").cast("int"))
    before = ranked.select((F.col("number") % 12 + 1).alias("number"), "product",
                           F.col("rank").alias("previous_rank"))
    return ranked.filter(F.col("rank") <= places).join(before, ["number", "product"], "left").select(
        F.element_at(F.array(*map(F.lit, MONTHS)), F.col("number").cast("int")).alias("month"),
        "rank", "product", "profit_sum", "sale_count", "previous_rank")


SALES_MONTH_TOP_PRODUCTS_SQL = """
WITH totals AS (
  SELECT month(strptime(lower(month), '%B')) AS number, trim(product, ' ') AS product,
         CAST(SUM(profit) AS BIGINT) AS profit_sum, COUNT(*) AS sale_count
  FROM sale_records
  WHERE lower(month) IN ('january', 'february', 'march', 'april', 'may', 'june', 'july', 'august',
                         'september', 'october', 'november', 'december')
    AND product IS NOT NULL AND profit IS NOT NULL
  GROUP BY ALL),
ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY number ORDER BY profit_sum DESC, product) AS INT) AS rank
  FROM totals)
SELECT monthname(make_date(2000, r.number, 1)) AS month, r.rank, r.product, r.profit_sum, r.sale_count,
       p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.product = r.product AND p.number % 12 + 1 = r.number
WHERE r.rank <= 10
"""


CATEGORY_MONTH_PROFIT_SQL = """
SELECT month, SUM(profit) AS sum1
FROM sale_records
WHERE category = :category
GROUP BY month
ORDER BY sum1 ASC NULLS FIRST, month ASC NULLS FIRST
"""


def category_month_profit_sql(spark: SparkSession, tables_dir: str,
                              category: str = "Category5") -> DataFrame:
    """The same monthly totals as a parameterised SQL query over the named table."""
    register_table(spark, tables_dir, SALES)
    return spark.sql(CATEGORY_MONTH_PROFIT_SQL, args={"category": category})


def sales_profit_by_month_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit total and sale count for every (month, category) present."""
    return (read_table(spark, tables_dir, SALES)
            .groupBy("month", "category")
            .agg(F.sum("profit").cast("long").alias("profit_sum"),
                 F.count(F.lit(1)).alias("sale_count")))


def sales_daily_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit per sale day, from strictly parsed ``dd-MM-yyyy`` dates.

    Rows whose date does not parse are skipped; a wrong but real year stays.
    """
    sales = read_table(spark, tables_dir, SALES)
    day = parse_day_first_date("sale_date")
    return (sales.select(day.alias("sale_day"), "profit")
            .filter(F.col("sale_day").isNotNull())
            .groupBy("sale_day")
            .agg(F.sum("profit").cast("long").alias("profit_sum"),
                 F.count(F.lit(1)).alias("sale_count")))


def sales_month_running_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final content of the per-month running state table.

    The streaming form upserts these rows as sales arrive; over the whole
    feed the table converges to this aggregate.
    """
    return (counted_sales(spark, tables_dir).groupBy("month")
            .agg(F.count(F.lit(1)).alias("sale_count"),
                 F.sum("profit").cast("long").alias("profit_sum"),
                 F.min("profit").alias("profit_min"),
                 F.max("profit").alias("profit_max"),
                 F.max("seq").alias("last_seq")))


# --- running jobs: one output row per counted sale ------------------------

@dataclass(frozen=True)
class RunningMeasure:
    """Running aggregates per month and the columns that a job makes of them."""

    aggs: dict[str, Running]
    columns: list[Column | str]


def running_measure(name: str, arrival: tuple[str, ...] = ("seq",)) -> RunningMeasure:
    """One of the running measures of profit per month.

    sum, min, max and reduce carry the category and product of the month's
    first sale. min_by and max_by give the whole sale with the lowest or
    highest profit; the earliest wins a tie. ``arrival`` are the columns that
    say which sale came first, ending in ``seq``.
    """
    first = running_min(F.struct(*arrival, "category", "product"))
    total = running_sum(F.col("profit").cast("long"))
    carried = ["month", *[F.col(f"__first.{c}").alias(c) for c in ("category", "product")]]
    sale = ["month", "category", "product", "profit"]
    best = ["seq", F.col("__best.seq").alias("best_seq"),
            *[F.col(f"__best.{c}").alias(c) for c in sale]]
    # Negated positions make the larger struct the earlier sale among equal profits.
    backwards = [(-F.col(c)).alias(f"neg_{c}") for c in arrival]
    measures = {
        "sum": ({"__first": first, "profit_sum": total}, ["seq", *carried, "profit_sum"]),
        "min": ({"__first": first, "profit_min": running_min("profit")},
                ["seq", *carried, "profit_min"]),
        "max": ({"__first": first, "profit_max": running_max("profit")},
                ["seq", *carried, "profit_max"]),
        "min_by": ({"__best": running_min(F.struct("profit", *arrival, *sale[:3]))}, best),
        "max_by": ({"__best": running_max(F.struct("profit", *backwards, "seq", *sale[:3]))}, best),
        "average": ({"__sum": total, "__n": running_count()},
                    ["seq", "month",
                     (F.col("__sum").cast("double") / F.col("__n")).alias("avg_profit")]),
        "reduce": ({"__first": first, "profit_sum": total, "sale_count": running_count()},
                   ["seq", *carried, "profit_sum", "sale_count"]),
    }
    return RunningMeasure(*measures[name])


def _running(spark, tables_dir, name, rows_per_bucket):
    measure = running_measure(name)
    return running_aggregate(counted_sales(spark, tables_dir), ["month"], ["seq"], measure.aggs,
                             rows_per_bucket=rows_per_bucket).select(*measure.columns)


def sales_running_sum(spark: SparkSession, tables_dir: str,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running profit sum per month, carrying the month's first sale's fields."""
    return _running(spark, tables_dir, "sum", rows_per_bucket)


def sales_running_min(spark: SparkSession, tables_dir: str,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running minimum profit per month, carrying the first sale's fields."""
    return _running(spark, tables_dir, "min", rows_per_bucket)


def sales_running_max(spark: SparkSession, tables_dir: str,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running maximum profit per month, carrying the first sale's fields."""
    return _running(spark, tables_dir, "max", rows_per_bucket)


def sales_running_min_by(spark: SparkSession, tables_dir: str,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The whole sale with the lowest profit so far; the earliest wins a tie."""
    return _running(spark, tables_dir, "min_by", rows_per_bucket)


def sales_running_max_by(spark: SparkSession, tables_dir: str,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The whole sale with the highest profit so far; the earliest wins a tie."""
    return _running(spark, tables_dir, "max_by", rows_per_bucket)


def sales_running_average(spark: SparkSession, tables_dir: str,
                          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running mean profit per month: exact 64-bit sum over count, unrounded."""
    return _running(spark, tables_dir, "average", rows_per_bucket)


def sales_running_reduce(spark: SparkSession, tables_dir: str,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per month, the keyed reducer's output for each sale.

    The reducer adds profit and a count of one per sale and keeps the other
    fields of the month's first sale, so each row carries that sale's
    category and product, the running profit sum and the running count.
    """
    return _running(spark, tables_dir, "reduce", rows_per_bucket)


def every_nth_sale(reduced: DataFrame, n: int) -> DataFrame:
    """The month's summary at every n-th counted sale, from rows of the reduce measure."""
    return reduced.filter(F.col("sale_count") % n == 0).select(
        "month", "sale_count", "category", "product", "profit_sum")


def sales_count_trigger_totals(spark: SparkSession, tables_dir: str, n: int = 5,
                               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Cumulative month summary at every n-th counted sale; never resets."""
    return every_nth_sale(_running(spark, tables_dir, "reduce", rows_per_bucket), n)


# --- processing-time windows ----------------------------------------------

def window_aggs() -> dict[str, Column]:
    """What a window or session reports of its sales, in a form that can be merged."""
    return {"first": F.min(F.struct("seq", "category", "product")),
            "profit_sum": F.sum(F.col("profit").cast("long")),
            "sale_count": F.count(F.lit(1))}


def merge_aggs() -> dict[str, Column]:
    return {"first": F.min("first"), "profit_sum": F.sum("profit_sum"),
            "sale_count": F.sum("sale_count")}


def window_columns(kind: str = "window") -> list[Column | str]:
    """The columns of a finished window (or session)."""
    return ["month", f"{kind}_start", f"{kind}_end", F.col("first.category").alias("category"),
            F.col("first.product").alias("product"), "profit_sum", "sale_count"]


def session_spans(sales: DataFrame, gap_seconds: float, rows_per_bucket: int,
                  open_spans: DataFrame | None = None) -> DataFrame:
    """Sessions per month as spans of time, continuing ``open_spans``."""
    spans = gap_cells(sales, ["month"], "arrival_ts", gap_seconds, window_aggs())
    if open_spans is not None:
        spans = open_spans.unionByName(spans)
    return merge_spans(spans, ["month"], gap_seconds, merge_aggs(), rows_per_bucket)


def session_rows(spans: DataFrame, gap_seconds: float) -> DataFrame:
    """Sessions as reported: the end is the last arrival plus the gap."""
    gap_us = int(round(gap_seconds * 1_000_000))
    return spans.select("*", F.col("first_ts").alias("session_start"), F.timestamp_micros(
        F.unix_micros("last_ts") + F.lit(gap_us)).alias("session_end")).select(
            *window_columns("session"))


def sales_tumbling_window_totals(spark: SparkSession, tables_dir: str,
                                 size: str = "2 seconds") -> DataFrame:
    """Per month, epoch-aligned processing-time windows of ``size``.

    Each window reports the category and product of its lowest-seq sale,
    its profit sum and count. Windows still open at the end are included.
    """
    out = window_summary(counted_sales(spark, tables_dir), ["month"], "arrival_ts",
                         size, None, window_aggs())
    return out.select(*window_columns())


def sales_sliding_window_totals(spark: SparkSession, tables_dir: str,
                                size: str = "2 seconds", slide: str = "1 second") -> DataFrame:
    """Per month, windows of ``size`` every ``slide``; each sale is in size/slide."""
    out = window_summary(counted_sales(spark, tables_dir), ["month"], "arrival_ts",
                         size, slide, window_aggs(), merge_aggs())
    return out.select(*window_columns())


def sales_session_totals(spark: SparkSession, tables_dir: str, gap_seconds: float = 1.0,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per month, processing-time sessions that close after ``gap_seconds``.

    session_end is the last arrival plus the gap.
    """
    spans = session_spans(counted_sales(spark, tables_dir), gap_seconds, rows_per_bucket)
    return session_rows(spans, gap_seconds)


# --- equivalent SQL (DuckDB), for the tests -------------------------------

_COUNTED = "(SELECT * FROM sale_records WHERE month IS NOT NULL AND profit IS NOT NULL)"
_RUN = "OVER (PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_FIRST = ("OVER (PARTITION BY month ORDER BY seq "
          "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)")

CATEGORY_MONTH_PROFIT_TOTALS_SQL = """
SELECT month, CAST(SUM(profit) AS BIGINT) AS profit_sum FROM sale_records
WHERE category = 'Category5' GROUP BY month
ORDER BY profit_sum ASC NULLS FIRST, month ASC NULLS FIRST
"""

CATEGORY_MONTH_PROFIT_SUM1_SQL = """
SELECT month, CAST(SUM(profit) AS BIGINT) AS sum1 FROM sale_records
WHERE category = 'Category5' GROUP BY month
ORDER BY sum1 ASC NULLS FIRST, month ASC NULLS FIRST
"""

SALES_PROFIT_BY_MONTH_CATEGORY_SQL = """
SELECT month, category, CAST(SUM(profit) AS BIGINT) AS profit_sum, COUNT(*) AS sale_count
FROM sale_records GROUP BY month, category
"""

SALES_DAILY_PROFIT_SQL = """
SELECT sale_day, CAST(SUM(profit) AS BIGINT) AS profit_sum, COUNT(*) AS sale_count FROM (
  SELECT CAST(try_strptime(sale_date, '%d-%m-%Y') AS DATE) AS sale_day, profit
  FROM sale_records WHERE regexp_full_match(sale_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
) WHERE sale_day IS NOT NULL GROUP BY sale_day
"""

SALES_MONTH_RUNNING_STATE_SQL = f"""
SELECT month, COUNT(*) AS sale_count, CAST(SUM(profit) AS BIGINT) AS profit_sum,
       MIN(profit) AS profit_min, MAX(profit) AS profit_max, MAX(seq) AS last_seq
FROM {_COUNTED} GROUP BY month
"""

SALES_RUNNING_SUM_SQL = f"""
SELECT seq, month, first_value(category) {_FIRST} AS category,
       first_value(product) {_FIRST} AS product,
       CAST(SUM(profit) {_RUN} AS BIGINT) AS profit_sum
FROM {_COUNTED}
"""

SALES_RUNNING_MIN_SQL = f"""
SELECT seq, month, first_value(category) {_FIRST} AS category,
       first_value(product) {_FIRST} AS product, MIN(profit) {_RUN} AS profit_min
FROM {_COUNTED}
"""

SALES_RUNNING_MAX_SQL = f"""
SELECT seq, month, first_value(category) {_FIRST} AS category,
       first_value(product) {_FIRST} AS product, MAX(profit) {_RUN} AS profit_max
FROM {_COUNTED}
"""

SALES_RUNNING_MIN_BY_SQL = f"""
WITH c AS {_COUNTED},
r AS (SELECT seq, MIN({{'p': profit, 's': seq}}) {_RUN} AS b FROM c)
SELECT r.seq, c.seq AS best_seq, c.month, c.category, c.product, c.profit
FROM r JOIN c ON c.seq = r.b.s
"""

SALES_RUNNING_MAX_BY_SQL = f"""
WITH c AS {_COUNTED},
r AS (SELECT seq, MAX({{'p': profit, 'ns': -seq}}) {_RUN} AS b FROM c)
SELECT r.seq, c.seq AS best_seq, c.month, c.category, c.product, c.profit
FROM r JOIN c ON c.seq = -r.b.ns
"""

SALES_RUNNING_AVERAGE_SQL = f"""
SELECT seq, month,
       CAST(SUM(profit) {_RUN} AS DOUBLE) / COUNT(*) {_RUN} AS avg_profit
FROM {_COUNTED}
"""

SALES_RUNNING_REDUCE_SQL = f"""
SELECT seq, month, first_value(category) {_FIRST} AS category,
       first_value(product) {_FIRST} AS product,
       CAST(SUM(profit) {_RUN} AS BIGINT) AS profit_sum, COUNT(*) {_RUN} AS sale_count
FROM {_COUNTED}
"""

SALES_COUNT_TRIGGER_TOTALS_SQL = f"""
SELECT month, sale_count, category, product, profit_sum FROM (
  SELECT month, COUNT(*) {_RUN} AS sale_count,
         first_value(category) {_FIRST} AS category,
         first_value(product) {_FIRST} AS product,
         CAST(SUM(profit) {_RUN} AS BIGINT) AS profit_sum
  FROM {_COUNTED}) WHERE sale_count % 5 = 0
"""


def _window_sql(size_us: int, slide_us: int) -> str:
    per = size_us // slide_us
    return f"""
WITH c AS (SELECT *, epoch_us(arrival_ts) AS us FROM {_COUNTED}),
k AS (SELECT c.*, (us // {slide_us} - i) * {slide_us} AS start_us
      FROM c, range(0, {per}) t(i))
SELECT month, to_timestamp(start_us / 1000000.0) AS window_start,
       to_timestamp((start_us + {size_us}) / 1000000.0) AS window_end,
       MIN({{'s': seq, 'c': category, 'p': product}}).c AS category,
       MIN({{'s': seq, 'c': category, 'p': product}}).p AS product,
       CAST(SUM(profit) AS BIGINT) AS profit_sum, COUNT(*) AS sale_count
FROM k GROUP BY month, start_us
"""


SALES_TUMBLING_WINDOW_TOTALS_SQL = _window_sql(2_000_000, 2_000_000)
SALES_SLIDING_WINDOW_TOTALS_SQL = _window_sql(2_000_000, 1_000_000)

SALES_SESSION_TOTALS_SQL = f"""
WITH c AS (SELECT *, epoch_us(arrival_ts) AS us FROM {_COUNTED}),
g AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY month ORDER BY us, seq) <= 1000000
                     THEN 0 ELSE 1 END AS new_session FROM c),
s AS (SELECT *, SUM(new_session) OVER (PARTITION BY month ORDER BY us, seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT month, to_timestamp(MIN(us) / 1000000.0) AS session_start,
       to_timestamp((MAX(us) + 1000000) / 1000000.0) AS session_end,
       MIN({{'s': seq, 'c': category, 'p': product}}).c AS category,
       MIN({{'s': seq, 'c': category, 'p': product}}).p AS product,
       CAST(SUM(profit) AS BIGINT) AS profit_sum, COUNT(*) AS sale_count
FROM s GROUP BY month, sid
"""
