"""Small made-up feeds that pin down the semantics of the keyed jobs."""

from __future__ import annotations

import datetime as dt
import os

from streamfold.plans import people, sales

T0 = dt.datetime(2026, 6, 1)
SALES_SCHEMA = ("seq long, arrival_ts timestamp, sale_date string, month string, "
                "category string, product string, profit int")


def _sales_dir(spark, tmp_path, rows):
    path = str(tmp_path / "feeds")
    spark.createDataFrame(rows, SALES_SCHEMA).write.parquet(os.path.join(path, "sale_records.parquet"))
    return path


def _sale(seq, month, category, product, profit):
    return (seq, T0 + dt.timedelta(seconds=seq), None, month, category, product, profit)


def test_min_keeps_first_fields_but_min_by_keeps_the_winner(spark, tmp_path):
    rows = [_sale(0, "June", "Category5", "Bat", 12), _sale(1, "June", "Category4", "Perfume", 10),
            _sale(2, "June", "Category1", "Pen", 10)]
    tables = _sales_dir(spark, tmp_path, rows)
    running_min = {r["seq"]: tuple(r)[1:] for r in sales.sales_running_min(spark, tables).collect()}
    min_by = {r["seq"]: tuple(r)[1:] for r in sales.sales_running_min_by(spark, tables).collect()}
    assert running_min[1] == ("June", "Category5", "Bat", 10)
    assert min_by[1] == (1, "June", "Category4", "Perfume", 10)
    assert min_by[2] == (1, "June", "Category4", "Perfume", 10)  # the earlier sale keeps a tie


def test_count_trigger_fires_at_every_fifth_sale_without_reset(spark, tmp_path):
    sizes = {"June": 82, "July": 81, "August": 95}
    rows, seq = [], 0
    for i in range(max(sizes.values())):
        for month, n in sizes.items():
            if i < n:
                rows.append(_sale(seq, month, "Category1", f"P{seq}", 1))
                seq += 1
    fired = sales.sales_count_trigger_totals(spark, _sales_dir(spark, tmp_path, rows)).collect()
    per_month = {m: sorted(r["sale_count"] for r in fired if r["month"] == m) for m in sizes}
    assert {m: len(v) for m, v in per_month.items()} == {"June": 16, "July": 16, "August": 19}
    assert per_month["August"][-1] == 95 and len(fired) == 51
    assert all(r["profit_sum"] == r["sale_count"] for r in fired)


def test_full_join_keeps_both_unmatched_sides(spark, tmp_path):
    path = str(tmp_path / "feeds")
    spark.createDataFrame([(i, f"Name{i}") for i in (1, 2, 3, 4, 5)],
                          "person_id long, name string").write.parquet(f"{path}/people.parquet")
    spark.createDataFrame([(i, f"S{i}") for i in (1, 2, 4, 6, 7, 8)],
                          "person_id long, state string").write.parquet(f"{path}/places.parquet")
    full = {r["person_id"]: (r["name"], r["state"])
            for r in people.people_places_full_join(spark, path).collect()}
    assert sorted(full) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert full[3] == ("Name3", "NULL") and full[7] == ("NULL", "S7")
    left = people.people_places_left_join(spark, path).count()
    right = people.people_places_right_join(spark, path).count()
    inner = people.people_places_inner_join(spark, path).count()
    assert (inner, left, right) == (3, 5, 6)


def test_category_totals_are_ordered_by_total(spark, tmp_path):
    rows = [_sale(i, month, "Category5", "Bat", profit) for i, (month, profit) in enumerate(
        [("July", 800), ("June", 300), ("August", 500), ("July", 59), ("June", 39),
         ("August", 62), ("June", 5)])] + [_sale(99, "June", "category5", "Bat", 1000)]
    tables = _sales_dir(spark, tmp_path, rows)
    got = [tuple(r) for r in sales.category_month_profit_table(spark, tables).collect()]
    assert got == [("June", 344), ("August", 562), ("July", 859)]
    assert [tuple(r) for r in sales.category_month_profit_sql(spark, tables).collect()] == got


def test_daily_bars_of_a_few_trades(spark, tmp_path):
    from streamfold.plans import trades

    rows = [(2, "AAAA", "02/03/2026", "09:00:00", 10.0, 1), (1, "AAAA", "02/03/2026", "09:00:00", 12.0, 3),
            (3, "AAAA", "02/03/2026", "10:00:00", 8.0, 4), (4, "AAAA", "04/03/2026", "09:00:00", 10.0, 5),
            (5, "AAAA", "04/03/2026", "09:30:00", 0.0, 5), (6, "AAAA", "04/03/2026", "09:30:00", 9.0, 0)]
    spark.createDataFrame(rows, "trade_id long, symbol string, trade_date string, trade_time string, "
                          "price double, volume int").write.parquet(str(tmp_path / "trade_prints.parquet"))
    bars = sorted(tuple(r)[2:] for r in trades.trade_daily_bars(spark, str(tmp_path)).collect())
    assert bars == [(10.0, 10.0, 10.0, 10.0, 1, 5, 10.0, 25.0), (12.0, 12.0, 8.0, 8.0, 3, 8, 9.75, 0.0)]


def test_a_post_cut_inside_an_emoji_passes(spark):
    from streamfold.functions.json import post_fields

    # A made-up payload that ends half of a surrogate pair.
    payload = '{"text":"cut \\ud83d","user":{"lang":"en"}}'
    row = spark.createDataFrame([(payload,)], "p string").select(post_fields("p").alias("f")).first().f
    assert (row.valid, row.lang, row.text) == (True, "en", "cut �")


def test_rows_with_a_null_condition_are_iterated_too(spark):
    from pyspark.sql import functions as F

    from streamfold.operators.iterate import iterate_until

    seeds = spark.createDataFrame([(1,), (None,), (9,)], "v int")
    out = iterate_until(seeds, lambda df: df.withColumn("v", F.coalesce(F.col("v") + 1, F.lit(8))),
                        lambda df: F.col("v") >= 9)
    assert sorted((r.v, r.steps) for r in out.collect()) == [(9, 0), (9, 2), (9, 8)]
