"""Tool calls of chats made up for the test."""

import random

import pytest

from spendlens.llm.tool_calls import format_tool_calls, schema_errors

CALLS = "conv_id long, turn long, call_id string, name string, arguments string, after array<string>, content string"
RESULTS = "conv_id long, call_id string, content string, answered int"
SCHEMAS = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}, "additionalProperties": False}}


@pytest.mark.parametrize("task_links", [100, 0])
def test_links_orders_and_validates(spark, task_links):
    calls = [
        (1, 5, "a", "add", '{"x": 1}', ["b", "gone"], "-"), (1, 6, "b", "add", '{ "x" :true, "y":"é"}', ["c"], None), (1, 7, "c", "add", "{", None, None),
        (2, 1, "a", "none", '{"b":1,"a":[2]}', ["b"], None), (2, 2, "b", "add", None, ["a"], None), (None, None, None, None, None, None, None),
    ]
    results = [(1, "a", "z", 0), (1, "a", "ok", 0), (1, "b", None, 0), (3, "a", "other chat", 0)]
    rows = format_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), SCHEMAS, task_links).collect()
    got = {(r.conv_id, r.call_id): (r.position, r.errors, r.message) for r in rows}
    assert len(rows) == 6
    assert got[1, "a"] == (2, [], '{"arguments":{"x":1},"id":"a","name":"add","result":"ok"}')
    assert got[1, "b"][:2] == (1, ["$.y: unknown", "$.x: not of type integer"])
    assert got[1, "c"][:2] == (0, ["arguments are not JSON", "no result"])
    assert got[2, "a"] == (None, ["unknown tool", "no result"], '{"arguments":{"a":[2],"b":1},"id":"a","name":"none","result":null}')
    assert got[None, None][0] is None


def test_turns_are_the_order_of_a_long_chat(spark):
    calls = [(1, t, str(t), "add", '{"x": 1}', [str(t - 1)], None) for t in range(300)]
    calls += [(2, 3, "a", "add", '{"x": 1}', ["b"], None), (2, 3, "b", "add", '{"x": 1}', [], None), (3, None, "a", "add", '{"x": 1}', ["b"], None), (3, 1, "b", "add", '{"x": 1}', [], None)]
    rows = format_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame([], RESULTS), SCHEMAS).collect()
    assert len(rows) == 304
    assert {r.position for r in rows if r.conv_id == 1} == {0}
    assert {(r.conv_id, r.call_id): r.position for r in rows if r.conv_id > 1} == {(2, "a"): 1, (2, "b"): 0, (3, "a"): 1, (3, "b"): 0}


def test_empty_tables(spark):
    none = format_tool_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), SCHEMAS)
    assert none.count() == 0
    assert schema_errors([1, "a"], {"items": {"enum": [1]}}) == ["$[1]: not an allowed value"]


def test_no_call_comes_before_one_it_waits_for(spark):
    """Random chats without cycles, whose calls run in another order than their turns; one is far longer than the rest."""
    rng, calls = random.Random(5), []
    for chat, n in enumerate([3000, *[12] * 40]):
        turns = rng.sample(range(n), n)
        calls += [(chat, turns[k], str(k), "add", '{"x": 1}', [str(rng.randrange(k)) for _ in range(min(k, 2))], None) for k in range(n)]
    rows = format_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame([], RESULTS), SCHEMAS).collect()
    place = {(r.conv_id, r.call_id): (r.position, r.turn) for r in rows}
    assert len(place) == len(calls)
    assert all(place[chat, before] < place[chat, call] for chat, _, call, _, _, after, _ in calls for before in after)
    assert max(r.position for r in rows) > 5
