"""Stream state that is kept as merged parts. All rows are made up for these tests."""

from __future__ import annotations

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from streamfold.operators.running import running_count, running_sum
from streamfold.session import scratch_path
from streamfold.streaming import merged, versioned
from streamfold.streaming.running import TotalsJob


def test_parts_hold_every_batch_once_and_stay_few():
    held = {}
    for batch in range(1000):
        before = merged.parts_before(batch)
        assert sorted(x for part in before for x in held[part]) == list(range(batch))
        assert len(before) <= 10
        taken = [part for part in before if merged._taken_in_by(part) == batch]
        held[batch] = [batch] + [x for part in taken for x in held[part]]


def test_many_small_batches_leave_few_files_and_count_each_row_once(spark, monkeypatch):
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 1)
    monkeypatch.setattr(merged, "BLOCK_BITS", 3)
    rng = random.Random(5)
    state = scratch_path(spark, "state")
    job = TotalsJob(state, state, ["part", "seq"], lambda rows: rows, ["word"],
                    {"n": running_count(), "total": running_sum("value")})
    seen, expected = set(), {}
    for batch in range(9):
        rows = []
        for _ in range(rng.randrange(12)):
            part, seq = rng.randrange(2), rng.randrange(-20, 40)
            rows.append((part, seq, [None, "a", "b", "c"][(part + seq) % 4], seq * 3))
        frame = spark.createDataFrame(rows, "part int, seq long, word string, value long")
        job(frame, batch)
        if batch == 3:
            job(frame, batch)  # a batch that failed late runs again
        for part, seq, word, value in rows:
            if (part, seq) not in seen:
                seen.add((part, seq))
                n, total = expected.get(word, (0, 0))
                expected[word] = (n + 1, total + value)
    totals = merged.read_merged(spark, state, "totals", job.merge).collect()
    assert {r.word: (r.n, r.total) for r in totals} == expected and len(totals) == len(expected)
    for name in ("totals", "consumed"):
        assert len([x for x in os.listdir(os.path.join(state, name)) if x.startswith("version")]) <= 5
    ranges = merged.read_merged(spark, state, "consumed", merged.merge_ranges).select(
        "part", F.explode(F.sequence("low", "high")).alias("seq")).collect()
    assert Counter(map(tuple, ranges)) == Counter(seen)


def test_ids_in_a_row_become_one_range_a_block(spark):
    ids = spark.range(-70_000, 140_000).select(F.col("id").alias("low"), F.col("id").alias("high"))
    ranges = sorted(map(tuple, merged.merge_ranges(ids.union(ids)).collect()))
    assert ranges == [(-70_000, -65_537), (-65_536, -1), (0, 65_535), (65_536, 131_071), (131_072, 139_999)]
