"""Tests for tool call validation and linking. All chat turns, tools and results are synthetic."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stintwise.llm.json_values import parse_json, schema_violations
from stintwise.llm.tool_calls import link_tool_calls, build_transcripts

MESSAGE_SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    "tool_calls array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>, "
    "tool_call_id string"
)
ORDER_JSON_SCHEMA = {
    "type": "object",
    "properties": {
        "count": {"type": "integer", "minimum": 1, "exclusiveMaximum": 10},
        "size": {"enum": ["S", 2, None]},
        "note": {
            "anyOf": [
                {"type": "null"},
                {"type": "string", "maxLength": 3, "pattern": "^a"},
            ]
        },
        "lines": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": "object", "required": ["sku"]},
        },
        "flags": {"additionalProperties": {"type": ["boolean", "null"]}},
    },
    "required": ["count"],
    "additionalProperties": False,
}
TOOL_SCHEMAS = {"any": {}, "order": ORDER_JSON_SCHEMA}
EXPECTED_VIOLATIONS = {
    '{"count": 2.0, "size": null, "note": "ab", "lines": [{"sku": null}], "flags": {"a.b": true}}': [],
    '{"count": "2", "size": "2"}': ["$.count: type", "$.size: enum"],
    '{"count": 0.5}': ["$.count: type", "$.count: minimum"],
    '{"count": 10, "note": "abcd"}': ["$.count: exclusiveMaximum", "$.note: anyOf"],
    '{"count": null, "flags": {"a": 1}}': ["$.count: type", "$.flags.a: type"],
    '{"Count": 1}': ["$.count: required", "$.Count: additionalProperties"],
    '{"count": 1, "lines": [{}, 3, {"sku": 1}]}': [
        "$.lines: maxItems",
        "$.lines[0].sku: required",
        "$.lines[1]: type",
    ],
    "[]": ["$: type"],
}


def to_canonical_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def make_tool_call_message(turn, *calls, conv_id=1):
    return (
        conv_id,
        turn,
        "assistant",
        None,
        [(call_id, "any", "{}", depends_on) for call_id, *depends_on in calls],
        None,
    )


def result(turn, call_id, text="done", conv_id=1):
    return conv_id, turn, "tool", text, None, call_id


def test_validates_arguments_against_json_schema(spark):
    df = spark.createDataFrame([(text,) for text in EXPECTED_VIOLATIONS], "text string")
    assert (
        dict(
            df.select(
                "text", schema_violations(F.parse_json("text"), ORDER_JSON_SCHEMA)
            ).collect()
        )
        == EXPECTED_VIOLATIONS
    )
    with pytest.raises(ValueError, match=r"\$ref"):
        schema_violations(F.parse_json("text"), {"properties": {"a": {"$ref": "#"}}})


def test_supports_schema_references_and_composition(spark):
    schema = {
        "$defs": {
            "step": {"type": "number", "multipleOf": 0.1},
            "a/pair": {
                "prefixItems": [{"type": "string"}, {"$ref": "#/$defs/step"}],
                "items": False,
            },
        },
        "properties": {
            "pair": {"$ref": "#/$defs/a~1pair", "minItems": 2},
            "one": {"oneOf": [{"type": "integer"}, {"minimum": 5}]},
            "tags": {
                "allOf": [{"uniqueItems": True}, {"items": {"not": {"const": "x"}}}]
            },
            "$ref": True,
        },
        "minProperties": 1,
        "maxProperties": 3,
    }
    expected = {
        '{"pair": ["a", 0.3], "one": 5.5, "tags": [1, "1", null]}': [],
        "{}": ["$: minProperties"],
        '{"a": 1, "b": 2, "c": 3, "$ref": 4}': ["$: maxProperties"],
        '{"pair": [1]}': ["$.pair: minItems", "$.pair[0]: type"],
        '{"pair": ["a", 0.35, null]}': ["$.pair[1]: multipleOf", "$.pair[2]: not"],
        '{"one": 7}': ["$.one: oneOf"],
        '{"one": 0.5}': ["$.one: oneOf"],
        '{"tags": [{"a": 1, "b": 2}, "x", {"b": 2.0, "a": 1}]}': [
            "$.tags: uniqueItems",
            "$.tags[1]: not",
        ],
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(
            df.select("text", schema_violations(F.parse_json("text"), schema)).collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        (
            {"$defs": {"a": {"items": {"$ref": "#/$defs/a"}}}, "$ref": "#/$defs/a"},
            "recursive",
        ),
        ({"$ref": "other.json#/a"}, "outside"),
        ({"items": {"contains": {}}}, "contains"),
    ],
)
def test_rejects_unsupported_schema(spark, schema, complaint):
    with pytest.raises(ValueError, match=complaint):
        schema_violations(F.parse_json("text"), schema)


def test_parse_json_requires_exactly_one_valid_value(spark):
    texts = [
        None,
        "",
        "{",
        "{}}",
        "{} {}",
        "{},1",
        "1]",
        '{"a":1,"a":2}',
        "{'a':1}",
        " {} ",
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert df.filter(parse_json(col("text")).isNotNull()).collect() == [(" {} ",)]


def test_calls_are_ordered_linked_and_serialised(spark):
    arguments = '{ "z": [1.50, null], "a": {"y": "\\u00e9\\n", "b": null} }'
    calls = [
        ("c", "any", "{}", ["b", "a"]),
        ("b", "any", "{}", ["a"]),
        ("a", "any", arguments, None),
    ]
    request = 1, 1, "assistant", 'say "hi"', calls, None
    rows = [result(3, "c", "C"), request, result(4, "a", "A"), result(2, "b", None)]
    (actual,) = link_tool_calls(
        spark.createDataFrame(rows * 2, MESSAGE_SCHEMA).selectExpr("*", "1 AS id"),
        TOOL_SCHEMAS,
    ).collect()
    expected_calls = [
        {"id": "a", "name": "any", "arguments": json.loads(arguments)},
        {"id": "b", "name": "any", "arguments": {}, "depends_on": ["a"]},
        {"id": "c", "name": "any", "arguments": {}, "depends_on": ["a", "b"]},
    ]
    expected = [
        {"role": "assistant", "content": 'say "hi"', "tool_calls": expected_calls},
        {"role": "tool", "tool_call_id": "a", "name": "any", "content": "A"},
        {"role": "tool", "tool_call_id": "b", "name": "any"},
        {"role": "tool", "tool_call_id": "c", "name": "any", "content": "C"},
    ]
    assert tuple(actual) == (1, 1, "assistant", 3, 3, [], to_canonical_json(expected))


def test_reports_all_errors_without_dropping_messages(spark):
    invalid_calls = [
        ("f", "gone", "{}", None),
        ("g", "any", "{oops", None),
        (None, "order", "{}", None),
        None,
    ]
    rows = [
        *(
            result(0, "a"),
            make_tool_call_message(1, ["a"]),
            result(2, "a", "again"),
            result(3, "nobody"),
        ),
        *(
            make_tool_call_message(
                4, ["b", "c"], ["c", "b"], ["d", "a", "f", "x"], ["a"]
            ),
            *(result(5, call_id) for call_id in "bcd"),
        ),
        *(
            (1, 6, "assistant", None, invalid_calls, None),
            result(7, "f"),
            result(8, "g", conv_id=2),
        ),
        *(
            make_tool_call_message(9, ["a"], conv_id=None),
            result(None, "a", conv_id=None),
            (None,) * 6,
        ),
    ]
    rows_by_turn = {
        row.turn: row
        for row in link_tool_calls(
            spark.createDataFrame(rows, MESSAGE_SCHEMA), TOOL_SCHEMAS
        ).collect()
    }
    assert {turn: row.errors for turn, row in rows_by_turn.items()} == {
        1: ["a: result_before_call"],
        2: ["a: duplicate_result"],
        3: ["nobody: orphan_result"],
        4: [
            "a: duplicate_id",
            "b: cyclic_dependency",
            "c: cyclic_dependency",
            "d: later_dependency",
            "d: unknown_dependency",
        ],
        6: [
            "$.count: required",
            "f: unknown_tool",
            "g: malformed_arguments",
            "g: missing_result",
            "missing_id",
        ],
        8: ["g: orphan_result"],
        9: [],
        None: [],
    }
    assert [
        call["id"] for call in json.loads(rows_by_turn[4].json)[0]["tool_calls"]
    ] == ["a", "d", "b", "c"]
    assert (
        json.loads(rows_by_turn[6].json)[0]["tool_calls"][1]["arguments"] == "{oops"
        and rows_by_turn[None].json == "[{}]"
    )


def test_splits_long_conversations_without_tool_calls_into_parts(spark, any_size):
    texts = [f"turn {turn}" for turn in range(700)] + ["long " * 500_000]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    parts = build_transcripts(link_tool_calls(df, {}), 300).orderBy("part").collect()
    messages = [{"role": "user", "content": text} for text in texts]
    assert [row.json for row in parts] == [
        to_canonical_json({"messages": messages[n : n + 300]}) for n in (0, 300, 600)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        link_tool_calls(
            spark.createDataFrame([], MESSAGE_SCHEMA), TOOL_SCHEMAS
        ).collect()
        == []
    )
