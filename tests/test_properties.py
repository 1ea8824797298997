"""Generated inputs against plain-Python statements of the same rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from streamfold.functions.parsing import parse_key_value
from streamfold.functions.text import space_tokens

INT64 = (-(1 << 63), (1 << 63) - 1)


def split_like_jvm(text: str) -> list[str]:
    """Split at every space; drop empty tokens at the end only."""
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def parse_like_rule(line: str):
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 2:
        return (None, None, "missing field")

    def number(text):
        text = text.strip(" \t\r")
        body = text[1:] if text[:1] in "+-" else text
        if not body or any(c not in "0123456789" for c in body):
            return None
        value = int(text)
        return value if INT64[0] <= value <= INT64[1] else None

    key, value = number(fields[0]), number(fields[1])
    if key is None:
        return (None, None, "bad key")
    if value is None:
        return (None, None, "bad value")
    return (key, value, None)


texts = st.lists(st.text(alphabet=" ab\tZ\n\r\u2028", max_size=8), min_size=1, max_size=60)
lines = st.lists(st.one_of(
    st.text(alphabet="0123456789+-, \t\rx.", max_size=12),
    st.builds(lambda a, b: f"{a},{b}", st.integers(-(1 << 64), 1 << 64),
              st.integers(-(1 << 64), 1 << 64))), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_space_tokens_match_jvm_split(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(space_tokens("v")).collect()]
    assert got == [split_like_jvm(v) for v in values]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=lines)
def test_key_value_parse_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "line string")
    got = [tuple(r) for r in parse_key_value(df, "line").select("key", "value", "reason").collect()]
    assert got == [parse_like_rule(v) for v in values]
