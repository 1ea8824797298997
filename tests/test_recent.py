"""Values far outside the recent ones of their key, correlations, and lookups of the latest event."""

from __future__ import annotations

import os
import random
from statistics import correlation

from streamfold.operators.correlation import pair_correlations
from streamfold.operators.lookups import latest_before
from streamfold.operators.recent import recent_outliers
from streamfold.session import scratch_path
from streamfold.streaming import jobs, running, versioned
from tests.conftest import plan_sources

N, LIMIT = 5, 2


def far(rows):
    """The outliers of (seq, key, value) rows by their definition, in whole numbers."""
    held, found = {}, set()
    for seq, key, value in rows:
        last = held.setdefault(key, [])[-N:]
        total, squares = sum(last), sum(x * x for x in last)
        if len(last) == N and (N * value - total) ** 2 > LIMIT ** 2 * (N * squares - total ** 2):
            found.add(seq)
        held[key].append(value)
    return found


def made_up_readings():
    rng = random.Random(4)
    extremes = [2**63 - 1, -2**63, 2**62, -1, 0, 2**32, 2**32 - 1]
    pick = {1: lambda: 7 if rng.random() < 0.8 else 8, 2: lambda: rng.randrange(100),
            3: lambda: rng.choice(extremes), 4: lambda: 10**17 + rng.randrange(3),
            # Five values with a deviation of 2 around 2^40: 2^40 + 4 lies exactly at the limit.
            5: lambda: 2**40 + rng.choice([-2, 2, 4, 5])}
    return [(seq, key, pick[key]()) for seq in range(900) for key in [rng.choice([1, 1, 1, 2, 3, 4, 5])]]


def test_outliers_match_whole_numbers(spark):
    rows = made_up_readings()
    frame = spark.createDataFrame(rows, "seq long, key long, value long").repartition(3)
    for size in (6, 10_000):
        found = recent_outliers(frame, "key", "seq", "value", N, LIMIT, size).collect()
        assert {r.seq for r in found} == far(rows) and len(found) == len(far(rows)) > 20
    assert any(r.key == 3 for r in found)


def test_spikes_go_on_after_a_restart(spark):
    rows = made_up_readings()
    root = scratch_path(spark, "spikes")
    parts = [rows[:2], rows[2:300], rows[250:600], [(600, 1, None)], rows[600:]]
    for i, part in enumerate(parts):  # some readings are delivered twice
        lines = [(seq, f"{key},{value}") for seq, key, value in part]
        spark.createDataFrame(lines, "seq long, line string").selectExpr(
            "seq", "timestamp_seconds(seq) AS arrival_ts", "line").write.parquet(
            os.path.join(root, "in", f"delivery={i}"))
        jobs.start_reading_spikes(spark, os.path.join(root, "in"), os.path.join(root, "ckpt"),
                                  os.path.join(root, "out"), N, LIMIT, available_now=True
                                  ).awaitTermination()
    found = [r.seq for r in jobs.read_rows(spark, os.path.join(root, "out")).collect()]
    # Line 600 came first as an invalid one, so its valid copy is a redelivery.
    assert sorted(found) == sorted(far([r for r in rows if r[0] != 600]))


def test_spikes_parse_lines_and_look_up_earlier_values_once(spark, monkeypatch):
    written = []

    def write(rows, *where):
        written.append(plan_sources(rows))
        versioned.write_version(rows, *where)

    monkeypatch.setattr(running, "write_version", write)
    root = scratch_path(spark, "spikes")
    job = running.OutlierJob(os.path.join(root, "state"), os.path.join(root, "out"), ["seq"],
                             jobs._readings, N, LIMIT)
    # Made-up lines: missing, incomplete and wrong ones lie between the readings; one batch is empty.
    odd = [(1001, None), (1002, ""), (1003, "1"), (1004, "x,1"), (1005, "1,"), (1006, "1,99999999999999999999")]
    rows = made_up_readings()
    for batch, part in enumerate([rows[:300], [], rows[200:500], rows[500:]]):
        lines = [(seq, f"{key},{value}") for seq, key, value in part]
        job(spark.createDataFrame(lines + odd * bool(part), "seq long, line string"), batch)
    found = [r.seq for r in jobs.read_rows(spark, os.path.join(root, "out")).collect()]
    assert sorted(found) == sorted(far(rows))
    for sources in written:  # nothing but what the batch holds: no stored totals, no text
        assert {kind for kind, _ in sources} <= {"InMemoryRelation", "LocalRelation"}
        assert not any("line" in columns for _, columns in sources)


def test_correlations_do_not_depend_on_blocks(spark):
    rng = random.Random(8)
    series = {f"s{i}": {h: rng.random() for h in range(40) if rng.random() < 0.7} for i in range(9)}
    series["flat"] = {h: 0.1 for h in range(40)}
    series["twin"] = {h: 1e6 + x for h, x in series["s1"].items()}
    rows = [(name, h, x) for name, held in series.items() for h, x in held.items()]
    frame = spark.createDataFrame(rows, "name string, at long, value double")
    for size in (3, 100):
        found = {(r.a, r.b): r for r in pair_correlations(frame, "name", "at", "value", 20, size).collect()}
        for a in series:
            for b in series:
                both = sorted(set(series[a]) & set(series[b]))
                if a < b and len(both) >= 20:
                    row = found.pop((a, b))
                    assert row.n == len(both)
                    if "flat" in (a, b):
                        assert row.correlation is None
                    else:
                        expected = correlation([series[a][h] for h in both], [series[b][h] for h in both])
                        assert abs(row.correlation - expected) < 1e-8
        assert not found


def test_the_latest_event_before_a_time(spark):
    events = spark.createDataFrame([("a", 5, 1, 10.0), ("a", 5, 2, 20.0), ("a", 9, 1, 30.0), (None, 1, 1, 5.0)],
                                   "k string, ts long, id long, price double")
    times = spark.createDataFrame([("a", 5), ("a", 6), ("a", 6), ("a", 9), ("a", 10), ("b", 10)], "k string, ts long")
    for size in (1, 100):
        found = latest_before(events, times, "k", "ts", "id", "price", rows_per_bucket=size).collect()
        assert sorted((r.k, r.ts, r.latest and r.latest.price) for r in found if r.ts != 5 and r.k == "a") == [
            ("a", 6, 20.0), ("a", 6, 20.0), ("a", 9, 20.0), ("a", 10, 30.0)]
        assert all(r.latest is None for r in found if r.ts == 5 or r.k == "b") and len(found) == 6
