"""Streaming jobs fed in several deliveries, with a restart before each one.

Every result must equal the batch job over all rows, with each output row
exactly once.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest

from streamfold.plans import readings, sales, trades
from streamfold.streaming import jobs, running
from streamfold.streaming.windows import SalesSessionJob, SalesWindowJob
from tests.conftest import plan_sources

T0 = dt.datetime(2026, 6, 1)


def _land(spark, df, landing, i):
    df.write.mode("overwrite").parquet(os.path.join(landing, f"delivery={i:04d}"))


def _replay(spark, root, deliveries, schema, start):
    landing, ckpt, out = (os.path.join(root, d) for d in ("landing", "ckpt", "out"))
    for i, rows in enumerate(deliveries):
        _land(spark, spark.createDataFrame(rows, schema), landing, i)
        start(landing, ckpt, out).awaitTermination()
    return landing, ckpt, out


def _table(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


SALES = [
    (i, T0 + dt.timedelta(seconds=i), "01-06-2026", month, "Category1", f"P{i}", profit)
    for i, (month, profit) in enumerate(
        [("June", 10), ("July", 5), ("June", 2_000_000_000), ("June", 2_000_000_000),
         ("JUNE", 7), (None, 3), ("July", None), ("June", -4), ("July", 9), ("June", 1)])
]


def test_running_sum_stream_survives_restarts(spark, tmp_path):
    schema = jobs.SALES_SCHEMA
    deliveries = [SALES[:3], SALES[3:4], SALES[4:]]
    _, _, out = _replay(spark, str(tmp_path / "s"), deliveries, schema,
                        lambda src, ckpt, sink: jobs.start_sales_running(
                            spark, src, ckpt, sink, "sum", available_now=True))
    got = _rows(jobs.read_rows(spark, out))
    batch_dir = _table(spark, str(tmp_path / "b"), "sale_records", SALES, schema)
    assert got == _rows(sales.sales_running_sum(spark, batch_dir, rows_per_bucket=2))
    # The month's last row holds its total, past 32 bits.
    assert max((r[0], r[4]) for r in got if r[1] == "June")[1] == 4_000_000_007


def test_month_state_table_is_upserted(spark, tmp_path):
    schema = jobs.SALES_SCHEMA
    root = str(tmp_path / "m")
    table = os.path.join(root, "table")
    deliveries = [SALES[:5], SALES[5:], SALES[8:]]  # the last delivery repeats rows
    _replay(spark, root, deliveries, schema,
            lambda src, ckpt, sink: jobs.start_month_state_upsert(
                spark, src, ckpt, table, available_now=True))
    got = _rows(jobs.read_month_state(spark, table))
    batch_dir = _table(spark, str(tmp_path / "b"), "sale_records", SALES, schema)
    assert got == _rows(sales.sales_month_running_state(spark, batch_dir))


def test_month_state_counts_sales_in_any_order_of_arrival(spark, tmp_path):
    table = str(tmp_path / "table")
    _replay(spark, str(tmp_path / "m"), [SALES[6:], SALES[2:7], SALES[:3]], jobs.SALES_SCHEMA,
            lambda src, ckpt, sink: jobs.start_month_state_upsert(
                spark, src, ckpt, table, available_now=True))
    batch_dir = _table(spark, str(tmp_path / "b"), "sale_records", SALES, jobs.SALES_SCHEMA)
    assert _rows(jobs.read_month_state(spark, table)) == _rows(
        sales.sales_month_running_state(spark, batch_dir))


def _readings():
    rows, seq = [], 0
    # Keys with 4, 5, 9 and 10 readings, interleaved, plus lines that fail to parse.
    for rnd in range(10):
        for key, n in ((1, 4), (2, 5), (3, 9), (4, 10)):
            if rnd < n:
                rows.append((seq, T0, f" {key} , {rnd * 10 + key} "))
                seq += 1
        rows.append((seq, T0, "bad,line"))
        seq += 1
    return rows


def test_group_sums_stream_restarts_mid_group(spark, tmp_path):
    rows = _readings()
    deliveries = [rows[:7], rows[7:23], rows[23:]]
    root = str(tmp_path / "r")
    _, ckpt, out = _replay(spark, root, deliveries, jobs.READINGS_SCHEMA,
                           lambda src, ckpt, sink: jobs.start_reading_group_sums(
                               spark, src, ckpt, sink, available_now=True))
    batch_dir = _table(spark, str(tmp_path / "b"), "reading_lines", rows, jobs.READINGS_SCHEMA)
    assert _rows(jobs.read_rows(spark, out)) == _rows(
        readings.readings_batch_of_five_sums(spark, batch_dir, rows_per_bucket=3))
    state = jobs.read_open_groups(spark, ckpt)
    assert _rows(state) == _rows(readings.readings_open_group_state(spark, batch_dir))


def test_group_sums_number_readings_once(spark, monkeypatch, tmp_path):
    written = {}

    def noting(name, write):
        def noted(rows, *where):
            written.setdefault(name, []).append(plan_sources(rows))
            write(rows, *where)
        return noted

    monkeypatch.setattr(running, "write_version", noting("sums", running.write_version))
    monkeypatch.setattr(running, "write_part", noting("totals", running.write_part))
    job = running.GroupSumsJob(str(tmp_path / "state"), str(tmp_path / "out"), ["seq"], jobs._readings, 5)
    # Made-up lines: missing and incomplete ones lie between the readings, some lines come twice, one batch is empty.
    lines = [(seq, line) for seq, _, line in _readings()] + [(901, None), (902, ""), (903, "1"), (904, "1,")]
    for batch, part in enumerate([lines[:9], [], lines[5:23], lines[20:]]):
        job(spark.createDataFrame(part, "seq long, line string"), batch)
    batch_dir = _table(spark, str(tmp_path / "b"), "reading_lines", [(seq, T0, line) for seq, line in lines],
                       jobs.READINGS_SCHEMA)
    assert _rows(jobs.read_rows(spark, str(tmp_path / "out"))) == _rows(
        readings.readings_batch_of_five_sums(spark, batch_dir))
    # The sums and the totals are both made from the groups of the batch, which are kept.
    for sources in written["sums"] + written["totals"]:
        assert [kind for kind, _ in sources] == ["InMemoryRelation"] and "group_no" in sources[0][1]


MESSAGES_SCHEMA = jobs.MESSAGES_SCHEMA


def test_word_counts_ignore_redelivered_records(spark, tmp_path):
    recs = [("words-a", p, o, T0 + dt.timedelta(seconds=o), None, v) for p, o, v in
            [(0, 1, "zebu ran"), (1, 1, " zebu  zebu "), (0, 2, ""), (0, 3, "   "),
             (1, 2, None), (0, 4, "Zebu\tran zebu")]]
    other = [("words-b", 0, 1, T0, None, "zebu")]
    deliveries = [recs[:2] + other, recs[2:4] + recs[:1], recs[4:] + recs[1:2]]
    _, _, out = _replay(spark, str(tmp_path / "w"), deliveries, MESSAGES_SCHEMA,
                        lambda src, ckpt, sink: jobs.start_word_running_counts(
                            spark, src, ckpt, sink, available_now=True))
    got = sorted(tuple(r) for r in jobs.read_rows(spark, out).collect())
    assert got == sorted([
        (0, 1, 0, "zebu", 1), (0, 1, 1, "ran", 1),
        (1, 1, 0, "", 1), (1, 1, 1, "zebu", 2), (1, 1, 2, "", 2), (1, 1, 3, "zebu", 3),
        (0, 2, 0, "", 3),
        (0, 4, 0, "Zebu\tran", 1), (0, 4, 1, "zebu", 4)])


def _trades():
    rows, tid = [], 0
    prices = {"AAAA": [10.0, 10.4, 11.0, 11.0, 9.0, 0.0, 5.0], "BBBB": [20.0, 20.0, 25.0, 1.0]}
    for minute in range(0, 40, 5):
        for sym, ps in prices.items():
            idx = minute // 5
            if idx < len(ps):
                rows.append((tid, sym, "02/03/2026", f"09:{minute:02d}:30", ps[idx], 10))
                tid += 1
    rows.append((tid, "AAAA", "02/03/2026", "09:01:00", 99.0, 1))  # late: window closed
    rows.append((tid + 1, "AAAA", "30/02/2026", "09:01:00", 99.0, 1))  # invalid date
    return rows


@pytest.mark.parametrize("cuts", [(3, 9), (1, 2)])
def test_trade_alerts_stream_matches_batch(spark, tmp_path, cuts):
    rows = _trades()
    deliveries = [rows[:cuts[0]], rows[cuts[0]:cuts[1]], rows[cuts[1]:]]
    root = str(tmp_path / "t")
    job = jobs.TradeAlertJob(spark, os.path.join(root, "state"), os.path.join(root, "out"),
                             rows_per_bucket=2)
    _replay(spark, root, deliveries, jobs.TRADES_SCHEMA,
            lambda src, ckpt, sink: jobs.start_trade_windows(spark, src, ckpt, job,
                                                            available_now=True))
    got = _rows(job.read(ended=True))
    batch_dir = _table(spark, str(tmp_path / "b"), "trade_prints", rows, jobs.TRADES_SCHEMA)
    expected = _rows(trades.trade_large_change_alerts(spark, batch_dir, rows_per_bucket=2))
    assert got == expected and len(got) >= 3


def test_trade_report_stream_matches_batch(spark, tmp_path):
    rows = _trades()
    deliveries = [rows[:4], rows[4:11], rows[11:]]
    root = str(tmp_path / "r")
    job = jobs.TradeReportJob(spark, os.path.join(root, "state"), os.path.join(root, "out"),
                              rows_per_bucket=2)
    _replay(spark, root, deliveries, jobs.TRADES_SCHEMA,
            lambda src, ckpt, sink: jobs.start_trade_windows(spark, src, ckpt, job,
                                                             available_now=True))
    batch_dir = _table(spark, str(tmp_path / "b"), "trade_prints", rows, jobs.TRADES_SCHEMA)
    expected = _rows(trades.trade_minute_change_report(spark, batch_dir, rows_per_bucket=2))
    assert _rows(job.read(ended=True)) == expected


WINDOW_JOBS = {
    "tumbling": (lambda *a, **k: SalesWindowJob(*a, **k), sales.sales_tumbling_window_totals),
    "sliding": (lambda *a, **k: SalesWindowJob(*a, slide="1 second", **k),
                sales.sales_sliding_window_totals),
    "session": (lambda *a, **k: SalesSessionJob(*a, rows_per_bucket=2, **k),
                sales.sales_session_totals),
}


def _replay_windows(spark, root, kind, deliveries, **options):
    job = WINDOW_JOBS[kind][0](spark, os.path.join(root, "state"), os.path.join(root, "out"), **options)
    for i in range(len(deliveries)):
        _land(spark, spark.createDataFrame(deliveries[i], jobs.SALES_SCHEMA),
              os.path.join(root, "landing"), i)
        jobs.start_sales_windows(spark, os.path.join(root, "landing"), os.path.join(root, "ckpt"),
                                 job, available_now=True).awaitTermination()
        job.read(ended=True).collect()  # a look at the results must not disturb the job
    return job


@pytest.mark.parametrize("kind", WINDOW_JOBS)
def test_window_streams_match_batch_in_any_order_of_arrival(spark, tmp_path, kind):
    # Some sales are delivered twice.
    job = _replay_windows(spark, str(tmp_path / kind), kind, [SALES[6:], SALES[2:7], SALES[:4]])
    batch_dir = _table(spark, str(tmp_path / "b"), "sale_records", SALES, jobs.SALES_SCHEMA)
    assert _rows(job.read(ended=True)) == _rows(WINDOW_JOBS[kind][1](spark, batch_dir))
    assert job.read_late().count() == 0


@pytest.mark.parametrize("kind", ["tumbling", "session"])
def test_sales_behind_the_clock_are_set_aside(spark, tmp_path, kind):
    job = _replay_windows(spark, str(tmp_path / kind), kind, [SALES[1:8], SALES[8:] + SALES[:1]],
                          delay_seconds=2.0)
    assert [r["seq"] for r in job.read_late().collect()] == [0]
    batch_dir = _table(spark, str(tmp_path / "b"), "sale_records", SALES[1:], jobs.SALES_SCHEMA)
    assert _rows(job.read(ended=True)) == _rows(WINDOW_JOBS[kind][1](spark, batch_dir))
    assert job.read().count() > 0


def test_running_sum_counts_sales_that_arrive_out_of_order(spark, tmp_path):
    _, _, out = _replay(spark, str(tmp_path / "o"), [SALES[6:], SALES[2:7], SALES[:3]],
                        jobs.SALES_SCHEMA, lambda src, ckpt, sink: jobs.start_sales_running(
                            spark, src, ckpt, sink, "sum", available_now=True))
    rows = jobs.read_rows(spark, out)
    assert [(r["seq"], r["product"], r["profit_sum"]) for r in rows.orderBy("seq").collect()] == [
        (0, "P7", 4_000_000_007), (1, "P8", 14), (2, "P7", 1_999_999_997), (3, "P7", 3_999_999_997),
        (4, "P4", 7), (7, "P7", -4), (8, "P8", 9), (9, "P7", -3)]


def test_tick_windows_drop_exactly_the_late_ticks(spark, tmp_path):
    from streamfold.plans import ticks
    from streamfold.streaming.ticks import TickWindowJob

    rng = random.Random(2)
    rows = [(i, 1_772_409_600_000 + i * 700 - rng.choice([0, 0, 0, 4000, 9000]), i % 100) for i in range(60)]
    root = str(tmp_path / "ticks")
    job = TickWindowJob(spark, os.path.join(root, "state"), os.path.join(root, "sink"), rows_per_bucket=7)
    _replay(spark, root, [rows[:25], rows[25:26], rows[26:]], jobs.TICKS_SCHEMA,
            lambda src, ckpt, sink: jobs.start_tick_windows(spark, src, ckpt, job, available_now=True))
    batch_dir = _table(spark, str(tmp_path / "b"), "tick_feed", rows, jobs.TICKS_SCHEMA)
    assert _rows(job.read(ended=True)) == _rows(ticks.ticks_event_time_window_sums(spark, batch_dir))
    assert _rows(job.read_late()) == _rows(ticks.tick_late_rows(spark, batch_dir))
    assert job.read_late().count() > 5


def test_rejected_trades_are_kept_with_the_reason(spark, tmp_path):
    prints = [(1, "QZXA", "02/03/2026", "09:00:00", 1.5, 3), (2, None, "02/03/2026", "09:00:00", 1.5, 3),
              (3, "QZXA", "30/02/2026", "09:00:00", 1.5, 3), (4, "QZXA", "02/03/2026", "noon", None, 3)]
    _, _, out = _replay(spark, str(tmp_path / "r"), [prints[:3], prints[3:]], jobs.TRADES_SCHEMA,
                        lambda src, ckpt, sink: jobs.start_trade_rejects(
                            spark, src, ckpt, sink, available_now=True))
    assert _rows(spark.read.parquet(out)) == Counter([
        (*prints[1], "null field"), (*prints[2], "bad date or time"), (*prints[3], "null field")])


def test_a_long_run_leaves_few_versions_of_its_state(spark, tmp_path, monkeypatch):
    from streamfold.streaming import versioned

    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 3)
    root = str(tmp_path / "state")
    one = lambda x: spark.createDataFrame([(x,)], "x long")
    versioned.write_version(one(0), root, "totals", 0)  # left by an earlier run
    for version in [0, 1, 2, 2, *range(3, 9)]:
        versioned.write_state(one(version), root, "totals", version)
    assert sorted(x for x in os.listdir(os.path.join(root, "totals")) if x.startswith("version")) == [
        "version=0", "version=6", "version=7", "version=8"]
    assert versioned.read_version(spark, root, "totals", 8, "x long").first().x == 8


def test_running_sums_can_be_text_lines(spark, tmp_path):
    _, _, out = _replay(spark, str(tmp_path / "t"), [SALES[:1], SALES[1:3]], jobs.SALES_SCHEMA,
                        lambda src, ckpt, sink: jobs.start_sales_running(
                            spark, src, ckpt, sink, "sum", available_now=True, text=True))
    lines = [r.value for r in spark.read.text(os.path.join(out, "rows")).collect()]
    assert sorted(lines) == ["(0,June,Category1,P0,10)", "(1,July,Category1,P1,5)",
                             "(2,June,Category1,P0,2000000010)"]


def test_text_lines_stream_to_tuple_lines(spark, tmp_path):
    from pyspark.sql import functions as F

    from streamfold.functions.text import has_prefix
    from streamfold.sources.sinks import stream_sink_text
    from streamfold.sources.streams import stream_text_lines

    landing = tmp_path / "landing"
    (landing / "d0").mkdir(parents=True)
    (landing / "d0" / "names.txt").write_text("Nerin\nnerin\n Nerin\nNoman\n\nNerin")
    lines = stream_text_lines(spark, str(landing))
    assert "arrival_ts" in lines.columns
    kept = lines.filter(has_prefix("value", "N")).select("value", F.lit(1).alias("n"))
    stream_sink_text(kept, str(tmp_path / "out"), str(tmp_path / "ckpt"),
                     trigger_once=True).awaitTermination()
    got = sorted(r[0] for r in spark.read.text(str(tmp_path / "out")).collect())
    assert got == ["(Nerin,1)", "(Nerin,1)", "(Noman,1)"]


def test_broker_records_are_decoded(spark):
    from streamfold.sources.streams import decode_broker_records

    # Records shaped like a broker source's output, made up for the test.
    df = spark.createDataFrame([("words-a", 0, 7, T0, b"k1", "zebu ran".encode())],
                               "topic string, partition int, offset long, timestamp timestamp, "
                               "key binary, value binary")
    row = decode_broker_records(df).first()
    assert (row["key"], row["value"], row["offset"]) == ("k1", "zebu ran", 7)


TIED_SALES = [
    (i, T0 + dt.timedelta(seconds=i), None, month, f"C{i}", f"P{i}", profit)
    for i, (month, profit) in enumerate(
        [("June", 10), ("June", 7), ("July", 3), ("June", 7), ("June", 12), ("June", 12),
         ("July", 3), ("June", 5), ("July", 9), ("June", 5), ("June", 4), ("July", 1)])
]


@pytest.mark.parametrize("measure,job", [
    ("min_by", sales.sales_running_min_by), ("max_by", sales.sales_running_max_by),
    ("average", sales.sales_running_average),
    ("count_trigger", sales.sales_count_trigger_totals)])
def test_running_measure_streams_match_batch(spark, tmp_path, measure, job):
    deliveries = [TIED_SALES[:3], TIED_SALES[3:8], TIED_SALES[8:]]
    _, _, out = _replay(spark, str(tmp_path / measure), deliveries, jobs.SALES_SCHEMA,
                        lambda src, ckpt, sink: jobs.start_sales_running(
                            spark, src, ckpt, sink, measure, available_now=True))
    batch_dir = _table(spark, str(tmp_path / "b"), "sale_records", TIED_SALES, jobs.SALES_SCHEMA)
    assert _rows(jobs.read_rows(spark, out)) == _rows(job(spark, batch_dir))


def test_name_running_counts_stream(spark, tmp_path):
    from streamfold.plans import names

    rows = [(i, line) for i, line in enumerate(
        ["Nerin", "nerin", "Nerin ", " Nerin", "Noman", "Nerin", "", "Nerin", "Noman"])]
    deliveries = [rows[:4], rows[4:7], rows[7:]]
    _, _, out = _replay(spark, str(tmp_path / "n"), deliveries, jobs.NAMES_SCHEMA,
                        lambda src, ckpt, sink: jobs.start_name_running_counts(
                            spark, src, ckpt, sink, available_now=True))
    batch_dir = _table(spark, str(tmp_path / "b"), "name_lines", rows, jobs.NAMES_SCHEMA)
    assert _rows(jobs.read_rows(spark, out)) == _rows(names.names_prefix_running_count(spark, batch_dir))


class _CrashOnce(jobs.TradeAlertJob):
    """Fails batch 1 once, after writing its alerts but before its state."""

    crashed = False

    def _close(self, merged, prev, high_us, version):
        if version == 1 and not _CrashOnce.crashed:
            _CrashOnce.crashed = True
            self.emit(merged, prev).write.mode("overwrite").parquet(
                os.path.join(self.sink, self.name, "version=1"))
            raise RuntimeError("simulated failure between output and state")
        super()._close(merged, prev, high_us, version)


def test_trade_alerts_survive_a_failure_inside_a_batch(spark, tmp_path):
    rows = _trades()
    deliveries = [rows[:3], rows[3:9], rows[9:]]
    root = str(tmp_path / "t")
    landing, ckpt = os.path.join(root, "landing"), os.path.join(root, "ckpt")
    job = _CrashOnce(spark, os.path.join(root, "state"), os.path.join(root, "out"),
                     rows_per_bucket=2)
    for i, part in enumerate(deliveries):
        _land(spark, spark.createDataFrame(part, jobs.TRADES_SCHEMA), landing, i)
        query = jobs.start_trade_windows(spark, landing, ckpt, job, available_now=True)
        try:
            query.awaitTermination()
        except Exception:
            # The batch did not commit; the restarted query replays it with the same id.
            jobs.start_trade_windows(spark, landing, ckpt, job, available_now=True) \
                .awaitTermination()
    assert _CrashOnce.crashed
    batch_dir = _table(spark, str(tmp_path / "b"), "trade_prints", rows, jobs.TRADES_SCHEMA)
    expected = _rows(trades.trade_large_change_alerts(spark, batch_dir, rows_per_bucket=2))
    assert _rows(job.read(ended=True)) == expected


def test_reading_rejects_stream_matches_batch(spark, tmp_path):
    rows = _readings() + [(1000, T0, "7"), (1001, T0, "7,1.5"), (1002, T0, "")]
    deliveries = [rows[:10], rows[10:]]
    _, _, out = _replay(spark, str(tmp_path / "rej"), deliveries, jobs.READINGS_SCHEMA,
                        lambda src, ckpt, sink: jobs.start_reading_rejects(
                            spark, src, ckpt, sink, available_now=True))
    batch_dir = _table(spark, str(tmp_path / "b"), "reading_lines", rows, jobs.READINGS_SCHEMA)
    assert _rows(spark.read.parquet(out)) == _rows(readings.reading_lines_rejects(spark, batch_dir))


def test_parity_routes_stream_writes_both_sides_once(spark, tmp_path):
    from pyspark.sql import functions as F

    rows = [(i, n) for i, n in enumerate([0, -3, 4, 4, None, -2147483648, 2147483647, 7])]
    deliveries = [rows[:3], rows[3:]]
    _, _, out = _replay(spark, str(tmp_path / "p"), deliveries, jobs.NUMBERS_SCHEMA,
                        lambda src, ckpt, sink: jobs.start_parity_routes(
                            spark, src, ckpt, sink, available_now=True))
    got = spark.read.text(out).select("route", F.col("value").cast("int").alias("n")).collect()
    assert sorted((r["route"], r["n"]) for r in got) == sorted(
        ("even" if n % 2 == 0 else "odd", n) for _, n in rows if n is not None)


def test_english_posts_stream_with_quarantine(spark, tmp_path):
    from streamfold.plans import posts

    # Made-up post payloads, including truncated and non-object ones.
    payloads = ['{"text": "hi there", "user": {"lang": "en"}}', '{"text": null, "user": {"lang": "en"}}',
                '{"text": "hola", "user": {"lang": "es"}}', '{"text": "cut', '[1, 2]',
                '{"delete": {"id": 3}}', '{"text": "again", "user": {"lang": "en"}} x',
                '{"text": "hi there", "user": {"lang": "en"}}']
    rows = [(i, T0 + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    deliveries = [rows[:4], rows[4:]]
    _, _, out = _replay(spark, str(tmp_path / "posts"), deliveries, jobs.POSTS_SCHEMA,
                        lambda src, ckpt, sink: jobs.start_english_posts(
                            spark, src, ckpt, sink, available_now=True))
    texts, rejects = jobs.read_english_posts(spark, out)
    batch_dir = _table(spark, str(tmp_path / "b"), "post_feed", rows, jobs.POSTS_SCHEMA)
    assert _rows(texts) == _rows(posts.english_post_texts(spark, batch_dir))
    assert _rows(rejects) == _rows(posts.post_feed_rejects(spark, batch_dir))
