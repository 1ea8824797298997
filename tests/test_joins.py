"""Equi-joins with repeated and null keys, empty sides and a literal "NULL"."""

from __future__ import annotations

from collections import Counter

import pytest

from streamfold.operators.joins import join_full, join_inner, join_left, join_right

PEOPLE = [(1, "Ann"), (2, "Bo"), (2, "Bea"), (3, None), (None, "Nul"), (5, "NULL")]
PLACES = [(1, "DC"), (2, "NY"), (4, "CA"), (4, None), (None, "TX"), (6, "NULL")]


def _frames(spark, people=PEOPLE, places=PLACES):
    return (spark.createDataFrame(people, "person_id long, name string"),
            spark.createDataFrame(places, "person_id long, state string"))


def _expected(how, people, places):
    out = []
    for pid, name in people:
        matches = [s for q, s in places if pid is not None and q == pid]
        out += [(pid, name, s) for s in matches]
        if not matches and how in ("left", "full"):
            out.append((pid, name, "NULL"))
    if how in ("right", "full"):
        for qid, state in places:
            if not any(qid is not None and p == qid for p, _ in people):
                out.append((qid, "NULL", state))
    return Counter(out)


JOINS = {"inner": join_inner, "left": join_left, "right": join_right, "full": join_full}


@pytest.mark.parametrize("how", list(JOINS))
@pytest.mark.parametrize("sides", ["both", "no_places", "no_people"])
def test_join(spark, how, sides):
    people = [] if sides == "no_people" else PEOPLE
    places = [] if sides == "no_places" else PLACES
    a, b = _frames(spark, people, places)
    df = JOINS[how](a, b, "person_id") if how == "inner" else JOINS[how](a, b, "person_id", "NULL")
    got = Counter(tuple(r) for r in df.select("person_id", "name", "state").collect())
    assert got == _expected(how, people, places)
