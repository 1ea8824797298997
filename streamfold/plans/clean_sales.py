"""The sales feed as a clean table that every report can use.

Dates, months, categories and products are repaired, never guessed: what a sale or the other sales
don't tell stays null. Sales without a profit or a month are set aside with the reason.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions.evaluation import evaluate_once
from streamfold.functions.parsing import parse_day_first_date
from streamfold.plans.sales import MONTHS, SALES
from streamfold.session import scratch_path
from streamfold.sources.tables import read_table

#: The 29th of February is missing for up to eight years in a row.
LEAP_GAP = 8
COLUMNS = ["seq", "arrival_ts", "sale_day", "month", "category", "product", "profit"]


def _arrival_day() -> Column:
    """The UTC day of arrival, whatever the session's time zone."""
    return F.expr("date_from_unix_date(cast((unix_micros(arrival_ts) - "
                  "pmod(unix_micros(arrival_ts), 86400000000)) div 86400000000 AS int))")


def _in_latest_year() -> Column:
    """``day`` in the latest year that has such a day not after ``arrival``."""
    # Moving the 29th of February to a year without it gives the 28th.
    return F.expr(f"""array_max(filter(
        transform(sequence(0, {LEAP_GAP}), back -> add_months(day, -12 * (year(day) - year(arrival) + back))),
        moved -> moved <= arrival AND day(moved) = day(day)))""")


def _folded(column: str) -> Column:
    return F.translate(column, ascii_uppercase, ascii_lowercase)


def _stored(table: DataFrame, name: str) -> DataFrame:
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def repaired_sales(sales: DataFrame) -> DataFrame:
    """Every sale with its fields repaired, usable or not.

    A sale date after the year of arrival moves to the latest year possible. The month follows from the
    date, and only without one from the month column. Spellings of a category that differ in case
    become the most frequent one, and a missing category the most frequent of its product. Ties go
    to the first by code point. Both tables of frequencies hold one row per category or product.
    """
    iso = F.when(F.col("sale_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                 F.try_to_date("sale_date", "yyyy-MM-dd"))
    read = evaluate_once(sales, {"day": F.coalesce(parse_day_first_date("sale_date"), iso),
                                 "arrival": _arrival_day()})
    dated = evaluate_once(read, {"sale_day": F.when(
        F.year("day") > F.year("arrival"), _in_latest_year()).otherwise(F.col("day"))})
    names = F.array(*[F.lit(m) for m in MONTHS])
    known = F.array(*[F.lit(m.lower()) for m in MONTHS])
    number = F.coalesce(F.month("sale_day"), F.array_position(known, F.lower("month")).cast("int"))
    rows = dated.select("seq", "arrival_ts", "sale_day", F.get(names, number - 1).alias("month"),
                        _folded("category").alias("folded"), F.trim("product").alias("product"), "profit")

    # Stored, these tables have a known size. If they are small, they go to the sales, which then stay
    # where they are read.
    counts = _stored(sales.filter("category IS NOT NULL").groupBy(
        F.trim("product").alias("product"), "category").count(), "category-counts")
    most_frequent = F.min(F.struct(-F.col("count"), "category"))["category"]
    spellings = _stored(counts.groupBy("category").agg(F.sum("count").alias("count")).groupBy(
        _folded("category").alias("folded")).agg(most_frequent.alias("category")), "category-spellings")
    usual = _stored(counts.filter("product IS NOT NULL").groupBy(
        "product", _folded("category").alias("folded")).agg(F.sum("count").alias("count")).join(
        spellings, "folded").groupBy("product").agg(most_frequent.alias("usual")), "product-categories")
    return rows.join(spellings, "folded", "left").join(usual, "product", "left").withColumn(
        "category", F.coalesce("category", "usual")).select(*COLUMNS)


def write_clean_sales(sales: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Write all sales, parted by ``usable``; ``reason`` says what makes a sale unusable.

    Returns the usable sales and the others. Running it again replaces the table.
    """
    reason = F.when(F.col("profit").isNull(), "no profit").when(F.col("month").isNull(), "no month")
    checked = repaired_sales(sales).withColumn("reason", reason)
    # Writing both parts at once would make every task sort its sales by part.
    for usable, part in (("true", "reason IS NULL"), ("false", "reason IS NOT NULL")):
        checked.filter(part).write.mode("overwrite").parquet(f"{target}/usable={usable}")
    # With its schema given, a table without rows can be read too.
    columns = checked.withColumn("usable", F.lit(True)).schema
    written = sales.sparkSession.read.schema(columns).parquet(target)
    return written.filter("usable").select(*COLUMNS), written.filter("NOT usable").drop("usable")


def sales_clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean sales table, written to the session's scratch folder."""
    return write_clean_sales(read_table(spark, tables_dir, SALES), scratch_path(spark, "clean-sales"))[0]


_MONTH_LIST = "[" + ", ".join(f"'{m}'" for m in MONTHS) + "]"

SALES_CLEAN_TABLE_SQL = rf"""
WITH read AS (
  SELECT *, CAST(arrival_ts AS DATE) AS arrival, CAST(CASE
    WHEN regexp_full_match(sale_date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN try_strptime(sale_date, '%d-%m-%Y')
    WHEN regexp_full_match(sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(sale_date, '%Y-%m-%d')
    END AS DATE) AS day, trim(product, ' ') AS item,
    translate(category, '{ascii_uppercase}', '{ascii_lowercase}') AS folded FROM sale_records),
dated AS (
  SELECT *, CASE WHEN year(day) > year(arrival) THEN list_max(list_filter(list_transform(range(9),
      lambda b: TRY_CAST(printf('%04d', year(arrival) - b) || strftime(day, '-%m-%d') AS DATE)), lambda d: d <= arrival))
    ELSE day END AS sale_day FROM read),
spellings AS (
  SELECT folded, category AS spelling FROM (SELECT folded, category, COUNT(*) AS n FROM read
    WHERE category IS NOT NULL GROUP BY ALL)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY folded ORDER BY n DESC, category) = 1),
usual AS (
  SELECT item, spelling AS usual FROM (SELECT item, spelling, COUNT(*) AS n FROM read JOIN spellings USING (folded)
    WHERE item IS NOT NULL GROUP BY ALL)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY item ORDER BY n DESC, spelling) = 1),
months AS (
  SELECT *, {_MONTH_LIST}[COALESCE(month(sale_day), list_position(
    list_transform({_MONTH_LIST}, lambda m: lower(m)), lower(month)))] AS month_name FROM dated)
SELECT seq, arrival_ts, sale_day, month_name AS month, COALESCE(spelling, usual) AS category, item AS product, profit
FROM months LEFT JOIN spellings USING (folded) LEFT JOIN usual USING (item)
WHERE profit IS NOT NULL AND month_name IS NOT NULL
"""
