"""Tool calls: linking, order, validation and JSON, on calls made up for these tests."""

from __future__ import annotations

import json

import pytest

from marquee.llm import tool_calls

CALLS = "conv_id bigint, turn bigint, call_id string, tool string, arguments string, needs array<string>, level int"
RESULTS = "conv_id bigint, turn bigint, call_id string, result string"
FIELDS = [("find", "query", "string", True), ("find", "limit", "integer", False), ("find", "exact", "boolean", False)]


@pytest.fixture(scope="module")
def schemas(spark):
    return spark.createDataFrame(FIELDS, "tool string, name string, type string, required boolean")


def test_calls_are_linked_ordered_and_validated(spark, schemas):
    calls = [
        (1, 1, "a", "find", '{"query": "x", "limit": 3}', [], 9),
        (1, 2, "a", "find", '{"query": "second use of the id"}', [], 9),
        (1, 3, "b", "find", '{"limit":"3", "other":1}', ["a"], 9),
        (1, 4, "c", "find", '{"query":"é\\"", "exact":true}', ["a", "b", "b"], 9),
        (1, 5, "d", "fly", "{}", ["nowhere"], 9),
        (2, 1, "a", "find", "[1]", ["b"], 9),
        (2, 2, "b", "find", None, ["a"], 9),
        (2, 3, "c", "find", '{"query":""}', ["b"], 9),
        (None, 1, "a", "find", "{}", None, 9),
    ]
    results = [(1, 6, "a", "late"), (1, 2, "a", 'first "one"'), (3, 1, "a", "orphan")]
    calls, results = spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS)
    found = {(r.conv_id, r.call_id): r for r in tool_calls.link_calls(calls, results, schemas).collect()}
    assert {k: r.level for k, r in found.items()} == {
        (1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "d"): 0, (2, "a"): None, (2, "b"): None, (2, "c"): None}
    assert {k: r.errors for k, r in found.items()} == {
        (1, "a"): [], (1, "b"): ["missing query", "unknown other", "wrong type limit"], (1, "c"): [],
        (1, "d"): ["unknown tool", "missing call"], (2, "a"): ["no object", "circular"], (2, "b"): ["no object", "circular"], (2, "c"): ["circular"]}
    assert found[1, "a"].json == '{"arguments":{"limit":3,"query":"x"},"id":"a","name":"find","result":"first \\"one\\""}'
    for row in found.values():
        assert row.json == json.dumps(json.loads(row.json), sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    assert [r.result for r in tool_calls.orphan_results(calls, results).collect()] == ["orphan"]


def test_empty_tables(spark, schemas):
    none = tool_calls.link_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), schemas)
    assert none.count() == 0


def test_results_without_a_call_have_rows(spark, schemas):
    calls = spark.createDataFrame([(1, 1, "a", "find", '{"query":"x"}', [], 9)], CALLS)
    results = spark.createDataFrame([(1, 2, "a", "found"), (1, 3, "b", 'no "call"'), (2, 1, "a", "other"), (1, 4, None, "no id")], RESULTS)
    found = {(r.conv_id, r.call_id): r for r in tool_calls.link_all(calls, results, schemas).collect()}
    assert {k: (r.level, r.turn, r.tool, r.errors) for k, r in found.items()} == {
        (1, "a"): (0, 1, "find", []), (1, "b"): (None, 3, None, ["no call"]), (2, "a"): (None, 1, None, ["no call"]), (1, None): (None, 4, None, ["no call"])}
    assert found[1, "b"].json == '{"arguments":null,"id":"b","name":null,"result":"no \\"call\\""}'


def test_conversations_may_have_text_ids(spark, schemas):
    columns = CALLS.replace("conv_id bigint", "conv_id string")
    calls = spark.createDataFrame([("c-1", 1, "a", "find", "{}", [], 9), ("c-1", 2, "b", "find", "{}", ["a"], 9)], columns)
    results = spark.createDataFrame([("c-1", 3, "a", "found")], RESULTS.replace("conv_id bigint", "conv_id string"))
    assert sorted((row.conv_id, row.call_id, row.level) for row in tool_calls.link_calls(calls, results, schemas).collect()) == [("c-1", "a", 0), ("c-1", "b", 1)]
