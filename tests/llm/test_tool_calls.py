"""Tool-call linking on made-up calls, results and schemas."""

from __future__ import annotations

from candlepath.llm.tool_calls import link_tool_calls

CALLS = "conv_id long, call_id string, turn long, after string, tool string, arguments string"


def test_calls_are_linked_ordered_and_checked(spark):
    # all of these calls and results are made up for the test
    calls = [
        (1, "c", 5, "b", "find", '{"q": "x", "n": 1.5}'),
        (1, "b", 3, "a", "find", '{"n": 2, "q": "é", "z": [1, {"b": 1, "a": 2}]}'),
        (1, "a", 1, None, "find", "{}"),
        (1, "a", 2, None, "find", "repeated later"),
        (1, "d", 7, "e", "none", "{}"),
        (1, "e", 8, "d", "find", "[1]"),
        (2, "a", 4, "gone", "find", None),
        (2, None, 4, None, "find", "{}"),
    ]
    results = [(1, "b", 4, "done"), (1, "b", 9, "again"), (1, "a", 0, None), (2, "x", 1, "lost"), (None, "a", 1, "left out")]
    schemas = [("find", "q", "string", True), ("find", "n", "integer", False), ("find", "q", "string", True)]
    found = link_tool_calls(
        spark.createDataFrame(calls, CALLS),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
        spark.createDataFrame(schemas, "tool string, name string, type string, required boolean"),
        spark,
    )
    got = {(r.conv_id, r.call_id): (r.depth, r.status, r.errors, r.json) for r in found.collect()}
    assert got == {
        (1, "a"): (0, "early", ["missing q"], '{"arguments":{},"id":"a","name":"find"}'),
        (1, "b"): (1, "linked", ["unknown z"], '{"arguments":{"n":2,"q":"é","z":[1,{"a":2,"b":1}]},"id":"b","name":"find","result":"done"}'),
        (1, "c"): (2, "unanswered", ["no integer: n"], '{"arguments":{"n":1.5,"q":"x"},"id":"c","name":"find"}'),
        (1, "d"): (None, "circular", ["unknown tool"], '{"arguments":{},"id":"d","name":"none"}'),
        (1, "e"): (None, "circular", ["no JSON object"], '{"arguments":[1],"id":"e","name":"find"}'),
        (2, "a"): (0, "unanswered", ["no JSON object"], '{"id":"a","name":"find"}'),
        (2, "x"): (None, "orphan", [], '{"id":"x","result":"lost"}'),
    }
