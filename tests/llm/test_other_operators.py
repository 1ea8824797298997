"""Archives, code search and tool calls. All rows are made up for these tests."""

from __future__ import annotations

import hashlib
import json
import random

import numpy as np

from streamfold.llm.archives import index_archives, merge_runs, write_archives
from streamfold.llm.code_search import nearest_codes
from streamfold.llm.tool_calls import fault_of, link_tool_calls
from streamfold.session import scratch_path


def test_archives_give_back_every_payload(spark):
    long, mark = "é" * 80, "\r\n\r\nWARC/1.1\r\n\r\n" * 9
    pages = [(5, "http://www.b.example/x y", long), (3, "http://b.example/%20?q#f", long), (8, None, long),
             (1, "https://a.example:8080/", "short"), (2, "https://a.example:8080/", "short"),
             (9, "line\r\nbreak", mark), (4, "http://[bad", None), (None, "http://c.example", long),
             (None, "http://c.example", ""), (3, "http://b.example/%20?q#f", long)]
    path = scratch_path(spark, "warc")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, records_per_file=3)
    rows = index_archives(spark, path).collect()
    expected = []
    for page, url, html in pages:
        data = (html or "").encode()
        first = min(p for p, _, h in pages if h == html and p) if len(data) >= 100 else page
        expected.append((page, url, len(data), hashlib.sha256(data).hexdigest(),
                         *(("response", None) if page == first else ("revisit", first))))
    assert sorted(((r.page_id, r.url, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                   for r in rows), key=repr) == sorted(expected, key=repr)
    rows.sort(key=lambda r: (r["range"], r["rank"]))
    keys = [(r.url_key, r.captured, r.file, r.place) for r in rows]
    assert keys == sorted(keys)


def test_no_pages_give_no_captures(spark):
    path = scratch_path(spark, "warc")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert index_archives(spark, path).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    for count in range(1, 10):
        entry = lambda: {"url_key": str(rng.randrange(5)), "captured": "", "file": "", "place": rng.randrange(9)}
        key = lambda x: (x["url_key"], x["place"])
        runs = [sorted((entry() for _ in range(rng.randrange(6))), key=key) for _ in range(count)]
        merged = list(merge_runs([iter(x) for x in runs]))
        assert merged == sorted(merged, key=key) and len(merged) == sum(map(len, runs))


def test_nearest_codes_match_a_full_scan(spark):
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 2, (300, 24))
    codes[50:120] = codes[7]  # many equal codes
    rows = [(i, x.tolist()) for i, x in enumerate(codes)] + [(None, [1] * 24), (900, None), (901, [1, 0])]
    table = spark.createDataFrame(rows, "id long, code array<int>")
    found = nearest_codes(table, table.where("id % 50 = 0"), 9, part_rows=40).collect()
    for query in range(0, 300, 50):
        away = (codes != codes[query]).sum(1)
        best = np.lexsort((np.arange(300), away))[:9]
        assert sorted((r["rank"], r.id, r.distance) for r in found if r.query_id == query) == [
            (i + 1, int(x), int(away[x])) for i, x in enumerate(best)]
    assert [(r.query_id, r.id) for r in found if r.query_id > 300] == []
    assert nearest_codes(table.where("id < 0"), table, 3).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    schemas = {"find": {"type": "object", "required": ["q"], "additionalProperties": False,
                        "properties": {"q": {"type": "string"}, "n": {"type": "integer", "minimum": 1}}}}
    good = '{"q": "é", "n": 2}'
    calls = [(1, 1, "a", "find", good, None), (1, 3, "b", "find", '{"n":0,"q":""}', "a"),
             (1, 5, "c", "find", "{", "b"), (1, 7, "x", "find", good, "y"), (1, 7, "y", "find", good, "x"),
             (2, 1, "a", "other", good, "gone"), (2, 2, None, "find", good, None), (3, 1, "a", "find", good, None)]
    calls += [(4, i, f"s{i}", "find", good, f"s{i - 1}") for i in range(40)]
    results = [(1, 2, "a", "first"), (1, 4, "a", "second"), (1, 4, "b", None), (1, 6, "c", "r"), (9, 1, "a", "lost"),
               (1, 8, "x", "r"), (1, 8, "y", "r"), (2, 3, "a", "r"), (2, 3, None, "r")]
    results += [(4, i, f"s{i}", "r") for i in range(40)]
    found = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, after string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"), schemas).collect()
    rows = {(r.conv_id, r.call_id, r.turn): r for r in found}
    assert len(rows) == len(found) == len(calls) + 2
    assert rows[1, "a", 1].record == '{"arguments":{"n":2,"q":"é"},"id":"a","name":"find","result":"first"}'
    assert (rows[1, "a", 1].fault, rows[1, "a", 1].n_results) == (None, 2)
    faults = {k: r.fault for k, r in rows.items() if r.fault}
    assert faults == {(1, "b", 3): "$.n: out of range", (1, "c", 5): "arguments: not JSON",
                      (1, "x", 7): "circle", (1, "y", 7): "circle", (2, "a", 1): "unknown tool",
                      (2, None, 2): "no id", (2, None, 3): "no call", (3, "a", 1): "no result", (9, "a", 1): "no call"}
    assert [rows[4, f"s{i}", i].step for i in range(40)] == list(range(40))
    assert all(json.loads(r.record) for r in found)


def test_schema_faults_name_the_place():
    schema = {"type": "object", "properties": {"a": {"type": "array", "items": {"enum": [1, "x"]}}}}
    assert fault_of({"a": [1, "x"], "b": 0}, schema) is None
    assert fault_of({"a": [1, 2]}, schema) == "$.a[1]: not an allowed value"
    assert fault_of({"a": True}, schema) == "$.a: not of type array"
    assert fault_of(True, {"type": "integer"}) == "$: not of type integer"
