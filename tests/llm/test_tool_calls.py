"""Tests for linking, ordering, validating and serialising tool calls. All chat turns are synthetic."""

import json
from graphlib import TopologicalSorter
from random import Random

import pytest
from pyspark.sql.functions import col, lit, parse_json

from logspike.llm.argument_schemas import find_schema_violation
from logspike.llm.tool_calls import CALLS_SCHEMA, format_conversations
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import get_executed_plan, records

MESSAGES_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {CALLS_SCHEMA}, tool_call_id string"
SEARCH = {
    "type": "object",
    "properties": {
        "query": {"type": "string", "minLength": 2, "pattern": "^[a-z]"},
        "limit": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "order": {"enum": ["new", 1]},
        "tags": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": "object", "required": ["k"]},
        },
        "flags": {"additionalProperties": {"type": "boolean"}},
    },
    "required": ["query"],
    "additionalProperties": False,
}
TOOLS = {"search": SEARCH, "any": {}}

ARGUMENTS = {
    '{"query": "ab", "limit": 2.0, "order": 1, "tags": [{"k": null}], "flags": {"a": true}}': None,
    '{"query": "ab", "limit": null, "flags": 3}': None,
    "[]": "$: type",
    "null": "$: type",
    "{}": "$: required query",
    '{"query": "ab", "Query": 1}': "$: additionalProperties",
    '{"query": 12}': "$.query: type",
    '{"query": null}': "$.query: type",
    '{"query": "a"}': "$.query: minLength",
    '{"query": "AB"}': "$.query: pattern",
    '{"query": "ab", "limit": "3"}': "$.limit: type",
    '{"query": "ab", "limit": 1.5}': "$.limit: type",
    '{"query": "ab", "limit": 1e3}': "$.limit: maximum",
    '{"query": "ab", "order": "1"}': "$.order: enum",
    '{"query": "ab", "tags": [{}, {}, {}]}': "$.tags: maxItems",
    '{"query": "ab", "tags": [{"k": 1}, {}]}': "$.tags[*]: required k",
    '{"query": "ab", "flags": {"a": 0}}': "$.flags.*: type",
}


def make_tool_call(call_id, *depends_on, name="any", arguments="{}") -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def text_message(conv_id, turn, text="Hello.", role="user") -> tuple:
    return conv_id, turn, role, text, None, None


def tool_call_message(conv_id, turn, *calls) -> tuple:
    return conv_id, turn, "assistant", None, list(calls), None


def tool_result_message(conv_id, turn, call_id, text="Done.") -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def run_format_conversations(spark, rows, **options) -> list[dict]:
    return records(
        format_conversations(make_df(spark, rows, MESSAGES_SCHEMA), TOOLS, **options)
    )


def test_arguments_are_validated_against_each_schema_keyword(spark):
    arguments_df = make_df(spark, zip(ARGUMENTS), "text string")
    validated_df = arguments_df.withColumn(
        "broken", find_schema_violation(parse_json("text"), SEARCH)
    )
    assert dict(collect_sorted_rows(validated_df)) == ARGUMENTS


def test_rejects_unsupported_schema_keyword(spark):
    with pytest.raises(ValueError, match=r"\$\.a: oneOf"):
        find_schema_violation(col("value"), {"properties": {"a": {"oneOf": []}}})


def test_conversation_is_serialised_as_canonical_json(spark):
    raw_arguments = '{ "z": [1.50, {"b": null, "a": "\\u00e9"}],\n "a": true }'
    rows = [
        tool_result_message(1, 9, "first", "One."),
        text_message(1, 5, 'Still "there"?\n😀'),
        tool_result_message(1, 0, "second", "Two."),
        tool_call_message(
            1,
            2,
            make_tool_call("second", "first"),
            make_tool_call("first", arguments=raw_arguments),
        ),
    ]
    expected_calls = [
        {"id": "first", "name": "any", "arguments": json.loads(raw_arguments)},
        {"id": "second", "name": "any", "arguments": {}, "depends_on": ["first"]},
    ]
    expected_messages = [
        {"role": "assistant", "content": "", "tool_calls": expected_calls},
        {"role": "tool", "content": "One.", "tool_call_id": "first"},
        {"role": "tool", "content": "Two.", "tool_call_id": "second"},
        {"role": "user", "content": 'Still "there"?\n😀'},
    ]
    [record] = run_format_conversations(spark, rows * 2)
    canonical_options = {
        "sort_keys": True,
        "separators": (",", ":"),
        "ensure_ascii": False,
    }
    assert record["json"] == json.dumps(
        {"messages": expected_messages}, **canonical_options
    )
    assert [
        record[name] for name in ("n_messages", "n_calls", "n_linked", "valid")
    ] == [4, 2, 2, 1]


def test_calls_with_random_dependencies_are_topologically_sorted(spark):
    rows, expected = [], {}
    for conv_id in range(25):
        rng, call_ids = Random(conv_id), [f"c{i}" for i in range(conv_id + 1)]
        dependencies = {
            call_id: rng.sample(call_ids[:i], min(i, i % 3))
            for i, call_id in enumerate(call_ids)
        }
        rng.shuffle(call_ids)
        rows.append(
            tool_call_message(
                conv_id,
                0,
                *(
                    make_tool_call(call_id, *dependencies[call_id])
                    for call_id in call_ids
                ),
            )
        )
        rows += [
            tool_result_message(conv_id, rng.randrange(50), call_id)
            for call_id in call_ids
        ]
        sorter, expected[conv_id] = TopologicalSorter(dependencies), []
        sorter.prepare()
        while ready := sorter.get_ready():
            expected[conv_id] += sorted(ready, key=call_ids.index)
            sorter.done(*ready)
    actual = run_format_conversations(spark, rows)
    assert len(actual) == len(expected)
    for record in actual:
        assistant_message, *results = json.loads(record["json"])["messages"]
        assert [call["id"] for call in assistant_message["tool_calls"]] == expected[
            record["conv_id"]
        ]
        assert [result["tool_call_id"] for result in results] == expected[
            record["conv_id"]
        ]
        assert record["valid"]


def test_reports_validation_errors_without_dropping_messages(spark):
    def make_calls_with_results(conv_id, *calls):
        return [
            tool_call_message(conv_id, 0, *calls),
            *(tool_result_message(conv_id, 1, call["id"]) for call in calls),
        ]

    cases = {
        0: (
            make_calls_with_results(0, make_tool_call("a", name="other")),
            {"unknown tool"},
        ),
        1: (
            make_calls_with_results(
                1, make_tool_call("a", arguments='{"k": 1, "k": 2}')
            ),
            {"malformed arguments"},
        ),
        2: (
            make_calls_with_results(2, make_tool_call("a", name="search")),
            {"invalid arguments at $: required query"},
        ),
        3: (
            make_calls_with_results(
                3,
                make_tool_call("a", "b"),
                make_tool_call("b", "a"),
                make_tool_call("c"),
            ),
            {"dependency cycle"},
        ),
        4: (
            make_calls_with_results(4, make_tool_call("a", "absent")),
            {"dependency not called before"},
        ),
        5: ([tool_call_message(5, 0, make_tool_call("a"))], {"call without result"}),
        6: ([tool_result_message(6, 0, "a")], {"result without call"}),
        7: (
            [
                *make_calls_with_results(7, make_tool_call("a")),
                tool_result_message(7, 2, "a"),
            ],
            {"repeated result"},
        ),
        8: (
            [
                *make_calls_with_results(8, make_tool_call("a")),
                tool_call_message(8, 2, make_tool_call("a")),
            ],
            {"repeated identifier"},
        ),
        9: (
            [
                *make_calls_with_results(9, make_tool_call("a")),
                tool_call_message(9, 2, make_tool_call("b", "a")),
                tool_result_message(9, 3, "b"),
            ],
            set(),
        ),
        10: (
            [tool_call_message(10, 0, None)],
            {"malformed arguments", "call without result"},
        ),
        11: ([text_message(11, None, None, None)], {"no turn", "no role"}),
        12: ([text_message(12, 0, "long " * 200_000), text_message(12, 0, "")], set()),
        None: ([text_message(None, 0)], {"no conv_id"}),
    }
    actual = run_format_conversations(
        spark, [row for rows, _ in cases.values() for row in rows]
    )
    assert len(actual) == len(cases)
    for record in actual:
        rows, expected_problems = cases[record["conv_id"]]
        assert {problem["what"] for problem in record["problems"]} == expected_problems
        assert record["valid"] == (not expected_problems)
        assert len(json.loads(record["json"])["messages"]) == len(rows)


def test_oversized_conversations_and_turns_are_split_into_records(spark):
    rows = [text_message(1, turn) for turn in range(300)] + [
        tool_result_message(2, 0, "a", str(n)) for n in range(300)
    ]
    actual = run_format_conversations(spark, rows, turns_per_record=20)
    assert sum(record["n_messages"] for record in actual) == 600
    assert max(record["n_messages"] for record in actual) <= 40


def test_linking_calls_to_results_uses_shuffled_hash_joins(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    messages_df = make_df(
        spark,
        [
            tool_call_message(1, 0, make_tool_call("a", "b")),
            tool_result_message(1, 1, "a"),
        ],
        MESSAGES_SCHEMA,
    )
    plan = get_executed_plan(format_conversations(messages_df, TOOLS))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_tool_columns_are_optional_and_extra_columns_are_ignored(spark):
    messages_df = make_df(spark, [text_message(1, 0)], MESSAGES_SCHEMA).drop(
        "tool_calls", "tool_call_id"
    )
    messages_df = messages_df.withColumns(
        {name: lit("mine") for name in ("own", "part", "json", "call_id")}
    )
    result_df = format_conversations(messages_df, {})
    assert collect_sorted_rows(result_df, "json") == [
        ('{"messages":[{"content":"Hello.","role":"user"}]}',)
    ]
    assert "Python" not in get_executed_plan(result_df)
    assert format_conversations(messages_df.limit(0), TOOLS).isEmpty()
