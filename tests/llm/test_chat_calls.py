"""Tool calls of chats and their results: statement and made-up conversations."""

from __future__ import annotations

import pandas as pd
import pytest
from compare import assert_same, duck

from candlepath.llm import chat_calls

MESSAGES = "conv_id long, turn int, role string, text string, tool_calls array<struct<call_id long, name string, arguments string>>, tool_call_id long, name string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_equals_statement(spark, data_dir, folder):
    con = duck(f"{data_dir}/{folder}")
    con.sql(f"create view tool_messages as select * from read_parquet('{data_dir}/{folder}/tool_messages.parquet')")
    assert assert_same(chat_calls.tool_call_links(spark, f"{data_dir}/{folder}"), con, chat_calls.TOOL_CALL_LINKS_SQL)


def test_results_answer_the_latest_earlier_call(spark, monkeypatch):
    monkeypatch.setattr(chat_calls, "TURNS", 2)
    # all of these messages are made up for the test
    messages = [
        (1, 0, "tool", "too early", None, 7, "x"),
        (1, 1, "assistant", None, [(7, "find", "{}"), (None, "find", "{}"), (7, "find", "[1]")], None, "x"),
        (1, 1, "assistant", None, [(7, "find", "{}"), (None, "find", "{}"), (7, "find", "[1]")], None, "x"),
        (1, 3, "tool", None, None, 7, "x"),
        (1, 4, "tool", "again", None, 7, "x"),
        (1, 5, "tool", "no id", None, None, "x"),
        (1, 6, "assistant", "retry", [(7, None, '{"a": 1}')], None, "x"),
        (1, 9, "tool", "done", None, 7, "x"),
        (2, 0, "tool", "elsewhere", None, 7, "x"),
        (2, 1, "user", "hello", [(7, "find", "{}")], None, "x"),
        (2, 2, "assistant", "", [], None, "x"),
    ]
    found = chat_calls.answer_calls(spark.createDataFrame(messages, MESSAGES)).orderBy("conv_id", "turn", "position").collect()
    assert [tuple(r) for r in found] == [
        (1, 0, 0, None, 7, None, None, False, 0, 0, "too early"),
        (1, 1, 1, 1, 7, "find", "{}", True, 0, None, None),
        (1, 1, 2, 2, None, "find", "{}", False, 0, None, None),
        (1, 1, 3, 3, 7, "find", "[1]", False, 2, 3, None),
        (1, 5, 0, None, None, None, None, False, 0, 5, "no id"),
        (1, 6, 1, 4, 7, None, '{"a": 1}', False, 1, 9, "done"),
        (2, 0, 0, None, 7, None, None, False, 0, 0, "elsewhere"),
    ]
    assert chat_calls.answer_calls(spark.createDataFrame([], MESSAGES)).isEmpty()


def test_only_one_json_object_is_valid():
    good = ["{}", ' \n{"a": [1, {"b": null}], "a": -0.5e3}\t', '{"n": ' + "9" * 5000 + "}"]
    bad = [None, "", "[1]", "{} {}", "{'a': 1}", '{"a": NaN}', '{"a": 1', '{"a": 1,}', '{"a": 01}', " {}", '{"a":' * 200_000]
    found = chat_calls.is_json_object.func(pd.Series(good + bad))
    assert found.tolist() == [True] * len(good) + [False] * len(bad)
