"""Report and alert lines against a Python rendering of the typed rows."""

from __future__ import annotations

import datetime as dt

from streamfold.functions.formatting import format_change_alert
from streamfold.plans import trades
from tests.conftest import scale_dir


def _time(ts: dt.datetime) -> str:
    return ts.strftime("%d/%m/%Y:%H:%M:%S")


def test_alert_line_format(spark):
    ts = dt.datetime(2026, 3, 2, 9, 5, 30)
    df = spark.createDataFrame([(10.28, 80.85, 89.15, ts), (-0.001, 1.0, 0.99999, ts)],
                               "c double, p double, m double, t timestamp")
    got = [r[0] for r in df.select(format_change_alert("c", "p", "m", "t")).collect()]
    assert got == ["Large Change Detected of 10.28% (80.85 - 89.15) at  02/03/2026:09:05:30",
                   "Large Change Detected of -0.00% (1.0 - 0.99999) at  02/03/2026:09:05:30"]


def test_report_lines_follow_report_rows(spark):
    tables_dir = scale_dir("sf0.001")
    report = trades.trade_minute_change_report(spark, tables_dir).collect()
    lines = {(r["symbol"], r["window_start"]): r["line"]
             for r in trades.trade_change_report_lines(spark, tables_dir).collect()}
    assert len(lines) == len(report)
    for r in report:
        expected_prefix = (f"{_time(r['first_ts'])} - {_time(r['last_ts'])}, {r['max_price']}, "
                           f"{r['min_price']}, ")
        line = lines[(r["symbol"], r["window_start"])]
        assert line.startswith(expected_prefix)
        parts = line[len(expected_prefix):].split(", ")
        assert abs(float(parts[0]) - r["price_change_pct"]) <= 0.005 + 1e-9
        assert (int(parts[1]), int(parts[2])) == (r["max_volume"], r["min_volume"])
        assert abs(float(parts[3]) - r["volume_change_pct"]) <= 0.005 + 1e-9


def test_rendered_times_are_utc_in_any_session_zone(spark):
    ts = dt.datetime(2026, 3, 2, 9, 5, 30)
    df = spark.createDataFrame([(1.0, 2.0, 3.0, ts)], "c double, p double, m double, t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        line = df.select(format_change_alert("c", "p", "m", "t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert line.endswith("at  02/03/2026:09:05:30")


def _half_up(x: float) -> str:
    # Java's %.2f rounds the decimal expansion half up; Python's decimal does the same here.
    import decimal
    return str(decimal.Decimal(repr(x)).quantize(decimal.Decimal("0.01"),
                                                 rounding=decimal.ROUND_HALF_UP))


def test_alert_lines_follow_alert_rows(spark):
    tables_dir = scale_dir("sf0.01")
    alerts = trades.trade_large_change_alerts(spark, tables_dir).collect()
    lines = {(r["symbol"], r["window_start"]): r["line"]
             for r in trades.trade_change_alert_lines(spark, tables_dir).collect()}
    assert len(lines) == len(alerts) > 0
    for a in alerts:
        change = _half_up(a["change_pct"])
        change = "-" + change.lstrip("-") if a["change_pct"] < 0 else change
        expected = (f"Large Change Detected of {change}% ({a['prev_max_price']} - "
                    f"{a['max_price']}) at  {_time(a['max_ts'])}")
        assert lines[(a["symbol"], a["window_start"])] == expected
