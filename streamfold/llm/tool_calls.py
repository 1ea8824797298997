"""Linking of tool calls with their results, for training on tool use."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .chunks import materialize

KINDS = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None),
         "number": (int, float), "integer": int}


def fault_of(value, schema: dict, at: str = "$") -> str | None:
    """The first place where a value breaks a JSON schema; None if it fits.

    Understands type, enum, required, properties, additionalProperties (true or false),
    items, minimum and maximum.
    """
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, KINDS[k]) and (k == "boolean" or not isinstance(value, bool))
                         for k in kinds):
        return f"{at}: not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not an allowed value"
    if isinstance(value, (int, float)) and not (
            schema.get("minimum", value) <= value <= schema.get("maximum", value)):
        return f"{at}: out of range"
    if isinstance(value, list) and "items" in schema:
        return next((x for i, v in enumerate(value)
                     if (x := fault_of(v, schema["items"], f"{at}[{i}]"))), None)
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            if name in known:
                if found := fault_of(value[name], known[name], f"{at}.{name}"):
                    return found
            elif schema.get("additionalProperties") is False:
                return f"{at}.{name}: unknown"
    return None


def canonical_json(value) -> str:
    """One spelling for equal values: sorted keys, no spaces, non-ASCII text as it is."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False,
                      allow_nan=False)


def call_steps(calls: DataFrame) -> DataFrame:
    """The step of each (conv_id, call_id): 0, or one more than that of the call it follows.

    Every round doubles the distance that is looked back, so long chains need few rounds and
    no conversation has to fit into one task. Calls in or behind a circle get no step. A call
    that follows an unknown one starts at 0.
    """
    key = ["conv_id", "call_id"]
    nodes = calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(key).agg(
        F.min("after").alias("back"))
    known = nodes.select("conv_id", F.col("call_id").alias("back"), F.lit(True).alias("known"))
    nodes = materialize(nodes.join(known, ["conv_id", "back"], "left").select(
        *key, F.when(F.col("known"), F.col("back")).alias("back"),
        F.when(F.col("known"), 1).otherwise(0).cast("long").alias("step")), "steps")
    for _ in range(nodes.count().bit_length() + 1):
        if nodes.where("back IS NOT NULL").isEmpty():
            break
        further = nodes.select("conv_id", F.col("call_id").alias("back"),
                               F.col("back").alias("next"), F.col("step").alias("more"))
        nodes = materialize(nodes.join(further, ["conv_id", "back"], "left").select(
            *key, F.col("next").alias("back"),
            (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")), "steps")
    return nodes.select(*key, F.when(F.col("back").isNull(), F.col("step")).alias("step"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Join calls with their results and write each pair as canonical JSON.

    ``calls`` has (conv_id, turn, call_id, name, arguments, after): arguments is JSON text and
    ``after`` names the call whose result this one builds on, or is null. ``results`` has
    (conv_id, turn, call_id, content). ``schemas`` has the JSON schema of each tool's arguments.

    Returns a row per call, and one per result id without a call: conv_id, step, turn,
    call_id, n_results, fault and record. Ordered by step within a conversation, a call comes
    after all it builds on. The earliest result by turn is the one in the record (of several
    in one turn, the lowest text); n_results says how many there were. ``fault`` is null for a
    valid pair, otherwise it says what is wrong: no id, no call, a circle, unknown tool,
    arguments that are no JSON or break the schema, or no result. Rows without ids are never
    joined. Repeated calls are all kept.
    """
    key = ["conv_id", "call_id"]
    named = "conv_id IS NOT NULL AND call_id IS NOT NULL"
    content = F.min(F.struct("turn", "content"))
    found = results.where(named).groupBy(key).agg(content.alias("result"), F.count("*").alias("n_results"))
    found = found.unionByName(results.where(f"NOT ({named})").select(
        *key, F.struct("turn", "content").alias("result"), F.lit(1).cast("long").alias("n_results")))
    columns = ["turn", "name", "arguments"]
    pairs = calls.select(*key, *columns, F.lit(True).alias("called")).join(found, key, "full").join(
        call_steps(calls), key, "left").select(
        *key, "step", F.coalesce("turn", "result.turn").cast("long").alias("turn"), "name", "arguments",
        F.coalesce("called", F.lit(False)).alias("called"), F.col("result.content").alias("content"),
        F.coalesce("n_results", F.lit(0)).cast("long").alias("n_results"))

    def write(row: dict) -> tuple[str | None, str]:
        fault, arguments = None, row["arguments"]
        try:
            arguments = json.loads(arguments or "")
            canonical_json(arguments).encode()
        except (ValueError, RecursionError):
            arguments, fault = row["arguments"], "arguments: not JSON"
        if not row["called"]:
            fault = "no call"
        elif row["conv_id"] is None or row["call_id"] is None:
            fault = "no id"
        elif row["step"] is None:
            fault = "circle"
        elif row["name"] not in schemas:
            fault = "unknown tool"
        elif not fault:
            fault = fault_of(arguments, schemas[row["name"]]) or (
                None if row["n_results"] else "no result")
        return fault, canonical_json({"id": row["call_id"], "name": row["name"],
                                      "arguments": arguments, "result": row["content"]})

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            written = [write(row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch[x] for x in kept), pa.array([x for x, _ in written], pa.string()),
                 pa.array([x for _, x in written], pa.string())], [*kept, "fault", "record"])

    kept = ["conv_id", "step", "turn", "call_id", "n_results"]
    return pairs.mapInArrow(serialise, StructType([
        *(pairs.schema[x] for x in kept), StructField("fault", StringType()),
        StructField("record", StringType())]))
