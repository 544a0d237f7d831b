"""Tests for linking, ordering and validating tool calls. All chat turns are synthetic."""

import json
import random
from decimal import Decimal
from graphlib import TopologicalSorter

import pytest
from pyspark.sql.functions import array_sort, col, lit, parse_json

from tallyhouse.llm.json_schema import canonical_json, schema_violations
from tallyhouse.llm.tool_calls import CALLS_SCHEMA, link_tool_calls, build_transcripts
from tests.comparison import rows

MESSAGE_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {CALLS_SCHEMA}, tool_call_id string"
FORECAST_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 9, "pattern": "^[A-Z]"},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", 0]},
        "stops": {"type": "array", "items": {"type": "object", "required": ["at"]}},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"forecast": FORECAST_SCHEMA, "any": {}}


def call(call_id, *dependencies, name="any", arguments=None):
    references = json.dumps(
        {"inputs": [{"$ref": dependency} for dependency in dependencies]}
    )
    return {"id": call_id, "name": name, "arguments": arguments or references}


def make_tool_call_message(turn, *calls, conv_id=1):
    return conv_id, turn, "assistant", None, list(calls), None


def result(turn, call_id, conv_id=1):
    return conv_id, turn, "tool", f"about {call_id}", None, call_id


def test_serializes_conversation_as_canonical_json(frame):
    forecast_call = call(
        "w", name="forecast", arguments='{ "days": 2.0,\n "city": {"$ref": "c"} }'
    )
    messages = frame(
        MESSAGE_SCHEMA,
        (1, 0, "user", 'Rain in "Zürich"?\n', None, None),
        make_tool_call_message(1, forecast_call, call("c", arguments="{}")),
        result(2, "w"),
        (1, 3, "assistant", "No.", [], None),
        result(4, "c"),
    )
    expected = [
        {"role": "user", "content": 'Rain in "Zürich"?\n'},
        {
            "role": "assistant",
            "tool_calls": [
                {"id": "c", "name": "any", "arguments": {}},
                {
                    "id": "w",
                    "name": "forecast",
                    "arguments": {"days": 2, "city": {"$ref": "c"}},
                },
            ],
        },
        {"role": "tool", "name": "any", "tool_call_id": "c", "content": "about c"},
        {"role": "tool", "name": "forecast", "tool_call_id": "w", "content": "about w"},
        {"role": "assistant", "content": "No."},
    ]

    def serialize(part):
        json_options = {
            "sort_keys": True,
            "separators": (",", ":"),
            "ensure_ascii": False,
        }
        return json.dumps({"messages": part}, **json_options)

    assert rows(
        build_transcripts(link_tool_calls(messages, TOOLS), messages_per_part=3)
    ) == [(1, 0, serialize(expected[:3]), True), (1, 1, serialize(expected[3:]), True)]


def test_orders_calls_by_dependency_with_cycles_last(frame):
    calls = [
        call("d", "b", "c"),
        call("x", "y"),
        call("c", "a"),
        call("y", "x"),
        call("b", "a"),
    ]
    responses = [result(2, call_id) for call_id in "abcdxy"]
    linked = link_tool_calls(
        frame(MESSAGE_SCHEMA, make_tool_call_message(1, *calls, call("a")), *responses),
        TOOLS,
    )
    (_, assistant_json, problems), *results = rows(
        linked, "position", "json", "problems"
    )
    assert [
        tool_call["id"] for tool_call in json.loads(assistant_json)["tool_calls"]
    ] == list("acbdxy")
    assert [json.loads(row[1])["tool_call_id"] for row in results] == list("acbdxy")
    assert problems == ["x: waits on a cycle", "y: waits on a cycle"]


def test_invalid_messages_are_kept_and_flagged(frame):
    messages = frame(
        MESSAGE_SCHEMA,
        make_tool_call_message(
            1,
            call("a", "later", "nowhere"),
            call("b", arguments="{"),
            call(None, name="?"),
        ),
        *(
            result(2, "a"),
            result(3, "a"),
            result(4, "stray"),
            result(5, "b", conv_id=2),
        ),
        make_tool_call_message(6, call("a"), call("later", "a", name="forecast")),
        result(7, "later"),
    )
    problems = dict(rows(link_tool_calls(messages, TOOLS), "turn", "problems"))
    assert problems == {
        1: [
            "a: refers to no earlier call later",
            "a: refers to no earlier call nowhere",
            "a: several results",
            "b: malformed arguments",
            "b: no result",
            "call without an id",
            "unknown tool",
        ],
        4: ["stray: result without a call"],
        5: ["b: result without a call"],
        6: [
            "a: id used before",
            "later: $.city: required",
            "later: $: additionalProperties",
        ],
        **dict.fromkeys([2, 3, 7], []),
    }


def test_validates_each_json_schema_keyword(frame):
    expected = {
        '{"city": "Oslo", "days": null, "unit": 0, "stops": [{"at": 1}]}': [],
        '{"city": "o", "days": 1.5}': [
            "$.city: minLength",
            "$.city: pattern",
            "$.days: type",
        ],
        '{"city": "Bad Homburg", "days": 0}': ["$.city: maxLength", "$.days: minimum"],
        '{"city": 5, "days": "3", "unit": "0"}': [
            "$.city: type",
            "$.days: type",
            "$.unit: enum",
        ],
        '{"days": 8, "more": 1}': [
            "$.city: required",
            "$.days: maximum",
            "$: additionalProperties",
        ],
        '{"city": null, "stops": [{}, 3]}': [
            "$.city: type",
            "$.stops[].at: required",
            "$.stops[]: type",
        ],
        "[true]": ["$: type"],
    }
    texts = frame("text string", *zip(expected))
    violations_df = texts.select(
        "text", array_sort(schema_violations(parse_json("text"), FORECAST_SCHEMA))
    )
    assert dict(violations_df.collect()) == expected
    with pytest.raises(ValueError, match="oneOf"):
        schema_violations(lit(None), {"oneOf": []})


def test_canonical_json_normalizes_values_and_returns_null_for_invalid_input(frame):
    texts = [
        '{"b": [1.50, {"z": 1, "y": "\\u00e9"}], "a": null}',
        '{"a": 1, "a": 2}',
        "{",
        None,
    ]
    actual = (
        frame("text string", *zip(texts)).select(canonical_json(col("text"))).collect()
    )
    assert [row[0] for row in actual] == [
        '{"a":null,"b":[1.5,{"y":"é","z":1}]}',
        None,
        None,
        None,
    ]


def test_handles_edge_case_rows_column_collisions_and_empty_input(frame):
    long_message = (1, 5, "user", "x" * 300_000, [None], None)
    edge_cases = [
        long_message,
        long_message,
        (1, 5, "user", "", None, None),
        (1, None, "tool", None, None, None),
    ]
    long_conversation = [
        (2, turn * 7, "user", "hi", None, None) for turn in range(-300, 300)
    ]
    messages = frame(
        MESSAGE_SCHEMA, *edge_cases, *long_conversation, (None,) * 6
    ).selectExpr("*", "1 AS json", "2 AS at")
    linked = rows(
        link_tool_calls(messages, TOOLS), "conv_id", "position", "turn", "json"
    )
    assert [row[:3] for row in linked] == [
        (None, 1, None),
        (1, 1, None),
        (1, 2, 5),
        (1, 3, 5),
        *(
            (2, position, row[1])
            for position, row in enumerate(long_conversation, start=1)
        ),
    ]
    assert linked[0][3] == "{}" and max(len(row[3]) for row in linked) > 300_000
    assert link_tool_calls(messages.limit(0), TOOLS).collect() == []


def test_large_dependency_graph_order_matches_topological_sort(frame):
    rng = random.Random(0)
    dependencies = {
        f"{n}": {f"{max(n - rng.randint(1, 4), 0)}" for _ in range(2)}
        for n in range(1, 400)
    }
    dependencies["0"] = set()
    call_ids = rng.sample(list(dependencies), len(dependencies))
    sorter = TopologicalSorter(dependencies)
    expected = []
    sorter.prepare()
    while ready := sorter.get_ready():
        expected += sorted(ready, key=call_ids.index)
        sorter.done(*ready)
    responses = (result(turn, call_id) for turn, call_id in enumerate(call_ids, 1))
    messages = frame(
        MESSAGE_SCHEMA,
        make_tool_call_message(
            0, *(call(call_id, *dependencies[call_id]) for call_id in call_ids)
        ),
        *responses,
    )
    linked = rows(
        link_tool_calls(messages, {"any": {}}), "position", "json", "problems"
    )
    assistant_message, *results = (
        json.loads(text) for _, text, problems in linked if not problems
    )
    assert [
        tool_call["id"] for tool_call in assistant_message["tool_calls"]
    ] == expected
    assert [response["tool_call_id"] for response in results] == expected


def test_canonicalizes_numbers_without_precision_loss(frame):
    literals_by_canonical = {
        "100": ["100", "100.0", "1e2", "0.001E+5", "10000e-2"],
        "0": ["0", "-0.0", "0e9"],
        "-0.015": ["-0.0150", "-15e-3"],
        "1.25": ["1.25", "125e-2"],
        "1e400": ["1e400", "1" + "0" * 400],
        "-1.5e-400": ["-15e-401"],
        "1234567" * 6: ["1234567" * 6, "1234567" * 6 + ".000"],
        "0." + "3" * 50: ["0." + "3" * 50],
    }
    cases = [
        (literal, canonical)
        for canonical, literals in literals_by_canonical.items()
        for literal in literals
    ]
    assert all(Decimal(literal) == Decimal(canonical) for literal, canonical in cases)
    input_json = '{"z": "n1e2 \\"s\\\\", "a": [%s, true]}' % ", ".join(
        literal for literal, _ in cases
    )
    expected_json = '{"a":[%s,true],"z":"n1e2 \\"s\\\\"}' % ",".join(
        canonical for _, canonical in cases
    )
    overflow_call = call(
        "b", name="forecast", arguments='{"city": 1e400, "days": 1e400, "unit": 0e0}'
    )
    message = frame(
        MESSAGE_SCHEMA,
        make_tool_call_message(0, call("a", arguments=input_json), overflow_call),
    )
    (row,) = link_tool_calls(message, TOOLS).collect()
    assert f'"arguments":{expected_json},' in row.json
    assert {problem for problem in row.problems if "$" in problem} == {
        "b: $.city: type",
        "b: $.days: maximum",
        "b: $.days: type",
    }
