"""Field extraction from JSON post payloads.

A payload counts only when the whole string, apart from surrounding white
space, is exactly one JSON value and that value is an object. Spark's JSON
readers stop after the first value and accept trailing text, so validation
runs in an Arrow-batched pandas UDF around the standard library's strict
parser. It is a small per-row helper; grouping and counting stay in Spark.
"""

from __future__ import annotations

import json as _json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

# Ship this module's code with the UDF, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POST_FIELDS = StructType([
    StructField("valid", BooleanType(), False),
    StructField("lang", StringType(), True),
    StructField("has_text", BooleanType(), False),
    StructField("text_is_string", BooleanType(), False),
    StructField("text", StringType(), True),
])


class _Number(str):
    """A JSON number kept in its original spelling."""


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _scalar_text(value) -> str:
    if value is None:
        return "null"
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, (dict, list)):
        return ""
    return str(value)


def _whole(text: str | None) -> str | None:
    """Text with each half of a cut surrogate pair replaced, since it has no UTF-8 form."""
    return text and text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def post_fields_row(payload: str | None) -> tuple:
    """(valid, lang, has_text, text_is_string, text) for one payload."""
    if payload is None:
        return (False, None, False, False, None)
    try:
        doc = _json.loads(payload, parse_int=_Number, parse_float=_Number,
                          parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return (False, None, False, False, None)
    if not isinstance(doc, dict):
        return (False, None, False, False, None)
    user = doc.get("user")
    lang = user.get("lang") if isinstance(user, dict) else None
    lang = _whole(lang) if isinstance(lang, str) and not isinstance(lang, _Number) else None
    if "text" not in doc:
        return (True, lang, False, False, None)
    text = doc["text"]
    is_string = isinstance(text, str) and not isinstance(text, _Number)
    return (True, lang, True, is_string, _whole(text if is_string else _scalar_text(text)))


@F.pandas_udf(POST_FIELDS)
def _post_fields(payload: pd.Series) -> pd.DataFrame:
    rows = [post_fields_row(p) for p in payload]
    return pd.DataFrame(rows, columns=[f.name for f in POST_FIELDS.fields])


def post_fields(payload: Column | str) -> Column:
    """Struct of validity, user language and text of a JSON post payload."""
    return _post_fields(F.col(payload) if isinstance(payload, str) else payload)
