"""Strict parsing of reading lines, trade times and sale dates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamfold.functions.parsing import (parse_day_first_date, parse_day_first_timestamp,
                                          parse_key_value)

LINES = [
    (" 147 , 49 ", 147, 49, None),
    ("5,9,x", 5, 9, None),
    ("5,9,,", 5, 9, None),
    ("+5,-0", 5, 0, None),
    ("7\t,\t8\r", 7, 8, None),
    ("9223372036854775807,1", 9223372036854775807, 1, None),
    ("9223372036854775808,1", None, None, "bad key"),
    ("123", None, None, "missing field"),
    ("", None, None, "missing field"),
    ("7,", None, None, "missing field"),
    (",5", None, None, "bad key"),
    ("abc,1", None, None, "bad key"),
    ("7,1.5", None, None, "bad value"),
    ("7,1e3", None, None, "bad value"),
    ("7,--3", None, None, "bad value"),
    ("7,NaN", None, None, "bad value"),
    ("7, ", None, None, "bad value"),
    ("7,,3", None, None, "bad value"),
    ("7,１", None, None, "bad value"),
]


def test_parse_key_value(spark):
    df = spark.createDataFrame([(line,) for line, *_ in LINES], "line string")
    got = [tuple(r) for r in parse_key_value(df, "line").select("key", "value", "reason").collect()]
    assert got == [tuple(x[1:]) for x in LINES]


def test_day_first_timestamp(spark):
    rows = [("02/03/2026", "09:01:17", dt.datetime(2026, 3, 2, 9, 1, 17)),
            ("31/12/2026", "23:59:59", dt.datetime(2026, 12, 31, 23, 59, 59)),
            ("30/02/2026", "09:00:00", None), ("2026-03-04", "09:00:00", None),
            ("02/03/2026", "24:00:01", None), ("02/03/2026", "noon", None),
            ("2/3/2026", "9:5:1", None), ("", "", None), (None, "09:00:00", None),
            ("02/03/2026 ", "09:00:00", None), ("02/03/2026", "09:00:60", None)]
    df = spark.createDataFrame([r[:2] for r in rows], "d string, t string")
    got = [r[0] for r in df.select(parse_day_first_timestamp("d", "t")).collect()]
    assert got == [r[2] for r in rows]


def test_day_first_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("02/03/2026", "09:00:00")], "d string, t string")
        micros = df.select(F.unix_micros(parse_day_first_timestamp("d", "t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2026, 3, 2, 9, tzinfo=dt.timezone.utc).timestamp()) * 10**6


@pytest.mark.parametrize("text,expected", [
    ("01-06-2026", dt.date(2026, 6, 1)), ("31-05-2062", dt.date(2062, 5, 31)),
    ("2026-06-01", None), ("31-06-2026", None), ("1-6-2026", None), (None, None),
    ("01-06-2026x", None)])
def test_day_first_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(parse_day_first_date("d")).first()[0] == expected


def test_parse_delimited_by_position(spark):
    from streamfold.functions.parsing import parse_delimited

    rows = [("01-06-2018,June,Category5,Bat,12",), ("02-06-2018,June,Category4,Pen, 10 ,x",),
            ("03-06-2018,July,Category5,Bat",), ("04-06-2018,July,Category5,Bat,1.5",),
            ("05-06-2018,July,Category5,Bat,2147483648",)]
    df = spark.createDataFrame(rows, "value string")
    out = parse_delimited(df, "value", [("date", "string"), ("month", "string"),
                                        ("category", "string"), ("product", "string"),
                                        ("profit", "int")])
    got = [(r["month"], r["profit"], r["reason"]) for r in out.collect()]
    assert got == [("June", 12, None), ("June", 10, None), ("July", None, "missing field"),
                   ("July", None, "bad profit"), ("July", None, "bad profit")]
