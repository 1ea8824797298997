"""Word splitting and JSON post fields."""

from __future__ import annotations

import pytest

from streamfold.functions.json import post_fields, post_fields_row
from streamfold.functions.text import has_prefix, space_tokens

TOKENS = [
    ("a b", ["a", "b"]), ("  a", ["", "", "a"]), ("a  b", ["a", "", "b"]), ("a b  ", ["a", "b"]),
    ("", [""]), ("   ", []), ("a\tb c", ["a\tb", "c"]), ("Zebu zebu", ["Zebu", "zebu"]),
    (None, None),
]


def test_space_tokens(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKENS], "v string")
    got = [r[0] for r in df.select(space_tokens("v")).collect()]
    assert got == [e for _, e in TOKENS]


def test_prefix_is_exact(spark):
    df = spark.createDataFrame([("Nerin",), ("nerin",), (" Nerin",), ("",), ("Nerin Tal",)], "v string")
    assert [r[0] for r in df.filter(has_prefix("v", "N")).collect()] == ["Nerin", "Nerin Tal"]


# Payloads below are made up for the test.
PAYLOADS = [
    ('{"text": "hi", "user": {"lang": "en"}}', (True, "en", True, True, "hi")),
    (' {"text": null, "user": {"lang": "en"}} ', (True, "en", True, False, "null")),
    ('{"text": 1.50, "user": {"lang": "EN"}}', (True, "EN", True, False, "1.50")),
    ('{"text": [1], "user": {"lang": 5}}', (True, None, True, False, "")),
    ('{"text": true, "user": "x"}', (True, None, True, False, "true")),
    ('{"user": {"lang": "en-gb"}}', (True, "en-gb", False, False, None)),
    ('{"delete": {"id": 1}}', (True, None, False, False, None)),
    ('{"text": "caf\\u00e9"}', (True, None, True, True, "café")),
    ('{"text": "a"} x', (False, None, False, False, None)),
    ('{"text": "a"}{"b": 1}', (False, None, False, False, None)),
    ('{"text": "tru', (False, None, False, False, None)),
    ('[{"text": "a"}]', (False, None, False, False, None)),
    ('"text"', (False, None, False, False, None)),
    ('{"n": NaN}', (False, None, False, False, None)),
    ("", (False, None, False, False, None)),
]


@pytest.mark.parametrize("payload,expected", PAYLOADS)
def test_post_fields_row(payload, expected):
    assert post_fields_row(payload) == expected


def test_post_fields_udf_matches_rows(spark):
    df = spark.createDataFrame([(p,) for p, _ in PAYLOADS], "payload string")
    got = [tuple(r[0]) for r in df.select(post_fields("payload")).collect()]
    assert got == [e for _, e in PAYLOADS]
