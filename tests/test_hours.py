"""Hourly words of a stream: each hour once, when it is complete. The posts are made up for the test."""

from __future__ import annotations

from streamfold.operators.trends import hourly_counts, rising_words
from streamfold.session import scratch_path
from streamfold.streaming.hours import HourlyWordsJob, RisingWordsJob


def test_an_hour_is_written_once_when_it_is_complete(spark):
    hour = 3600
    batches = [
        [(10, "a", "1"), (20, "a", "2"), (20, "b", "2")],
        [(30, "a", "1"), (hour + 700, "a", "3")],          # a repeated delivery, then the next hour
        [(40, "b", "9"), (hour + 800, "c", "4")],          # the first one comes after its hour
        [],
        [(26 * hour + 900, "a", "5"), (26 * hour + 900, "c", "6"), (27 * hour, "c", "7")],
    ]
    uses = lambda df: df.selectExpr("timestamp_seconds(s) AS ts", "s div 3600 AS hour", "word", "id")
    frames = [spark.createDataFrame(rows, "s long, word string, id string") for rows in batches]
    jobs = [kind(spark, scratch_path(spark, "state"), scratch_path(spark, "out"), uses)
            for kind in (HourlyWordsJob, RisingWordsJob)]
    written = []
    for number, frame in enumerate(frames):
        for job in jobs:
            job(frame, number)
            if number == 1:
                job(frame, number)  # a batch that failed late runs again
        written.append(sorted(map(tuple, jobs[0].read().collect())))
    first, second = [(0, "a", 2), (0, "b", 1)], [(1, "a", 1), (1, "c", 1)]
    assert written == [[], first, first, first, first + second]
    ended = sorted(map(tuple, jobs[0].read(ended=True).collect()))
    assert ended == first + second + [(26, "a", 1), (26, "c", 1), (27, "c", 1)]
    late = spark.read.parquet(jobs[0].sink + "/late").collect()
    assert [(r.hour, r.word, r.id) for r in late] == [(0, "b", "9")]
    on_time = [r for rows in batches for r in rows if r != (40, "b", "9")]
    whole = rising_words(hourly_counts(uses(spark.createDataFrame(on_time, frames[0].schema))))
    assert sorted(map(tuple, jobs[1].read(ended=True).collect())) == sorted(map(tuple, whole.collect()))
