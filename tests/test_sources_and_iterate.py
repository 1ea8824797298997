"""Text and CSV readers, text sinks and iteration."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from streamfold.operators.iterate import iterate_until
from streamfold.sources.files import scan_csv_table, scan_text_lines, sequence_source
from streamfold.sources.sinks import sink_delimited, sink_routes


def test_text_lines_keep_file_order(spark, tmp_path):
    path = tmp_path / "names.txt"
    lines = [f"N{i:05d}" if i % 3 else "" for i in range(5000)]
    path.write_text("\n".join(lines))
    df = scan_text_lines(spark, str(path))
    assert [r[0] for r in df.orderBy("order").select("value").collect()] == lines


def test_csv_table_is_registered(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text("01-06-2018,June,Category5,Bat,12\n02-06-2018,July,Category4,Pen,10\n")
    schema = "date string, month string, category string, product string, profit int"
    scan_csv_table(spark, str(path), schema, "sales_csv")
    got = spark.sql("SELECT month, SUM(profit) FROM sales_csv GROUP BY month ORDER BY 1").collect()
    assert [tuple(r) for r in got] == [("July", 10), ("June", 12)]


def test_sequence_includes_both_ends(spark):
    assert [r[0] for r in sequence_source(spark, 0, 5).collect()] == [0, 1, 2, 3, 4, 5]


def test_delimited_sink_writes_exact_lines(spark, tmp_path):
    df = spark.createDataFrame([(1, " Ann ", None), (2, "a,b", "DC")],
                               "id long, name string, state string")
    out = str(tmp_path / "out")
    sink_delimited(df, out, sep="|")
    text = sorted(r[0] for r in spark.read.text(out).collect())
    assert text == ["1| Ann |NULL", "2|a,b|DC"]


def test_routes_in_one_pass(spark, tmp_path):
    df = spark.createDataFrame([(0,), (-3,), (4,), (4,), (-2147483648,)], "n int")
    df = df.withColumn("route", F.when(F.col("n") % 2 == 0, "even").otherwise("odd"))
    out = str(tmp_path / "routes")
    sink_routes(df, "route", out, F.col("n").cast("string"))
    even = sorted(r[0] for r in spark.read.text(os.path.join(out, "route=even")).collect())
    odd = [r[0] for r in spark.read.text(os.path.join(out, "route=odd")).collect()]
    assert even == sorted(["0", "4", "4", "-2147483648"]) and odd == ["-3"]


def test_iterate_until_counts_steps(spark):
    seeds = spark.createDataFrame([(s,) for s in (0, 3, 10, 5, 9)], "v long")
    out = iterate_until(seeds, lambda df: df.withColumn("v", F.col("v") + 1),
                        lambda df: F.col("v") >= 10)
    assert sorted((r["v"], r["steps"]) for r in out.collect()) == [
        (10, 0), (10, 1), (10, 5), (10, 7), (10, 10)]


def test_a_long_iteration_computes_every_step_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def one_more(rows):
        for row in rows:
            calls.add(len(row))
            yield row.assign(v=row.v + 1)

    seeds = spark.createDataFrame([(0,), (20,)], "v long").coalesce(1)
    step = lambda df: df.mapInPandas(one_more, df.schema)
    out = iterate_until(seeds, step, lambda df: F.col("v") >= 40)
    assert sorted((r.v, r.steps) for r in out.collect()) == [(40, 20), (40, 40)]
    assert calls.value == 60
    assert out._jdf.queryExecution().executedPlan().toString().count("Scan") == 1
    with pytest.raises(RuntimeError):
        iterate_until(seeds, step, lambda df: F.col("v") >= 40, max_iterations=3)


def test_message_log_load_is_idempotent(spark, tmp_path):
    import datetime as dt

    from streamfold.plans.messages import load_message_log

    t = dt.datetime(2026, 3, 1)
    rows = [("words-a", 0, 1, t, None, "a b"), ("words-a", 0, 1, t, None, "a b"),
            ("words-a", 1, 1, t, "k", None), ("words-b", 0, 1, t, None, "")]
    feeds = tmp_path / "feeds"
    spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, "
                          "key string, value string").write.parquet(str(feeds / "message_log.parquet"))
    table = str(tmp_path / "loaded")
    first = sorted(tuple(r) for r in load_message_log(spark, str(feeds), table).collect())
    second = sorted(tuple(r) for r in load_message_log(spark, str(feeds), table).collect())
    assert first == second and len(first) == 3


def test_outputs_render_job_rows(spark, tmp_path):
    from streamfold.plans import outputs

    totals = spark.createDataFrame([("June", 339), ("August", 562), ("July", 859)],
                                   "month string, profit_sum long").orderBy("profit_sum")
    outputs.write_month_totals(totals, str(tmp_path / "totals"))
    lines = "".join(part.read_text() for part in sorted((tmp_path / "totals").glob("part-*")))
    assert lines.split() == ["June,339", "August,562", "July,859"]

    running = spark.createDataFrame([("June", "Category5", "Bat", 12)],
                                    "m string, c string, p string, v long")
    outputs.write_tuples(running, str(tmp_path / "running"))
    assert spark.read.text(str(tmp_path / "running")).first()[0] == "(June,Category5,Bat,12)"

    names = spark.createDataFrame([("Noman", 12)], "line string, line_count long")
    outputs.write_name_counts(names, str(tmp_path / "names"))
    assert spark.read.text(str(tmp_path / "names")).first()[0] == "Noman 12"


def test_job_writers_round_trip(spark, tmp_path):
    from streamfold.plans import numbers, outputs, people, trades
    from tests.conftest import scale_dir

    tables = scale_dir("sf0.001")
    joined = people.people_places_full_join(spark, tables)
    outputs.write_joined_rows(joined, str(tmp_path / "joined"))
    lines = spark.read.text(str(tmp_path / "joined")).collect()
    expected = sorted("|".join("NULL" if v is None else str(v) for v in r) for r in joined.collect())
    assert sorted(r[0] for r in lines) == expected

    routed = numbers.numbers_parity_split(spark, tables)
    outputs.write_parity_routes(routed, str(tmp_path / "routes"))
    back = spark.read.text(str(tmp_path / "routes"))
    assert back.count() == routed.count()
    assert sorted(r["route"] for r in back.select("route").distinct().collect()) == ["even", "odd"]

    report = trades.trade_change_report_lines(spark, tables)
    outputs.write_lines(report, str(tmp_path / "report"))
    assert sorted(r[0] for r in spark.read.text(str(tmp_path / "report")).collect()) == \
        sorted(r["line"] for r in report.collect())
