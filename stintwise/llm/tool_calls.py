"""Format tool-use conversations: link calls to their results, then order, validate and serialise them.

This module uses only the DataFrame API. Joins are keyed by conversation and call, and aggregations are
per message, so no task has to hold a whole conversation, regardless of its length.

The input has one row per message, with `conv_id`, `turn`, `role` and `text`, and optionally:

- `tool_calls`, an array of structs with `id`, `name`, `arguments` (a JSON string) and optionally
  `depends_on`, the ids of the calls whose results it needs;
- `tool_call_id`, which marks the message as the result of that call.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    from_json,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from stintwise.llm.json_values import canonical_json, parse_json, schema_violations
from stintwise.llm.workspace import workspace
from stintwise.operators.running import total, with_running

_TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
_MESSAGE_KEYS = ["conv_id", "turn", "message_key"]
_CALL_KEYS = ["conv_id", "id"]
_IS_RESULT = "(tool_call_id IS NOT NULL AND size(tool_calls) = 0)"

# Topological sort (Kahn's algorithm) within a message: each pass appends the calls whose dependencies are all in `done`.
_CALL_ORDER_SQL = """
    aggregate(calls, CAST(array() AS array<int>), (done, unused) -> if(size(done) = size(calls), done, concat(done,
        filter(calls, call -> NOT array_contains(done, call.place)
                              AND size(array_except(call.waits_for, done)) = 0).place)))
"""
_NUMBERED_CALLS_SQL = """
    transform(tool_calls, (call, place) -> struct(
        place, call.id, call.name, call.arguments, array_distinct(array_compact(call.depends_on)) AS depends_on,
        if(size(call.depends_on) > 0,
           array_compact(transform(tool_calls, (other, at) -> if(array_contains(call.depends_on, other.id), at, NULL))),
           array()) AS waits_for))
"""


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Link tool calls to their results, with one row per exchange: a message followed by its calls' results.

    `tool_schemas` maps each tool name to the JSON Schema of its arguments.

    Returns `conv_id`, `turn`, `role`, `n_calls`, `n_results`, the sorted `errors`, and `json`: an array
    of the exchange's messages in canonical JSON. Calls are placed after their dependencies and otherwise
    keep their input order; results follow the order of their calls, regardless of where they were logged.

    Invalid records are flagged rather than dropped. The errors, each prefixed with its call id, are:

    - `unknown_tool`, `malformed_arguments` (kept as text), and `<path>: <keyword>` for a schema violation;
    - `missing_id`, and `duplicate_id` on all but the first call with an id (only the first gets the result);
    - `missing_result`, `result_before_call`, `duplicate_result` on all but the first result for an id, and
      `orphan_result` on a result with no call (duplicate and orphan results remain separate exchanges);
    - `unknown_dependency`, `later_dependency`, and `cyclic_dependency` (calls blocked by a cycle go last).

    Rows are deduplicated, and null fields are omitted from the JSON. Rows with a null `conv_id` form
    one conversation, and null turns sort first. Messages with the same turn are ordered by hash.
    Other columns are ignored, text is never truncated, and empty input gives empty output.
    """
    with workspace(messages.sparkSession) as ws:
        messages = ws.table(_normalise_messages(messages))
        calls = ws.table(_order_calls(messages, tool_schemas))
        results = messages.filter(_IS_RESULT).withColumnRenamed("tool_call_id", "id")
        first_calls = ws.table(
            _first_message_per_call(
                calls.filter("id IS NOT NULL"), "first_call", "place"
            )
        )
        first_results = ws.table(_first_message_per_call(results, "result", "text"))

        linked_calls = _link_calls(
            _null_safe_left_join(
                _null_safe_left_join(calls, first_calls, _CALL_KEYS),
                first_results,
                _CALL_KEYS,
            )
        )
        errors = _dependency_errors(calls, first_calls).union(
            _result_errors(results, first_calls, first_results)
        )
        message_aggregates = (
            linked_calls.unionByName(errors, allowMissingColumns=True)
            .groupBy(*_MESSAGE_KEYS)
            .agg(
                sort_array(collect_list("call")).alias("calls"),
                flatten(collect_list("errors")).alias("errors"),
            )
        )
        texts = messages.selectExpr("*", f"{_IS_RESULT} AS is_result").drop(
            "tool_calls"
        )
        exchanges = _null_safe_left_join(
            texts, ws.table(message_aggregates), _MESSAGE_KEYS
        ).filter("NOT is_result OR errors IS NOT NULL")
        return ws.result(_serialise_exchanges(exchanges))


def build_transcripts(exchanges: DataFrame, max_exchanges: int = 256) -> DataFrame:
    """Build training examples from `link_tool_calls` output, as `conv_id`, `part`, `errors` and `json`.

    The JSON is `{"messages":[...]}`, ordered by turn. Conversations longer than `max_exchanges` are
    split into multiple parts, without ever separating a call from its result.
    """
    numbered = with_running(
        exchanges, ["conv_id"], ["turn", "json"], number=total(lit(1))
    )
    content = expr(
        "struct(number, errors, substr(json, 2, length(json) - 2) AS messages)"
    )
    parts = numbered.groupBy(
        "conv_id", expr(f"(number - 1) DIV {max_exchanges} AS part")
    )
    return parts.agg(sort_array(collect_list(content)).alias("content")).selectExpr(
        "conv_id",
        "part",
        "flatten(content.errors) AS errors",
        """concat('{"messages":[', array_join(content.messages, ','), ']}') AS json""",
    )


def _normalise_messages(messages: DataFrame) -> DataFrame:
    dtypes = dict(messages.dtypes)
    calls = lit(None)
    if dtypes.get("tool_calls", "void") != "void":
        # Round-trip through JSON to match struct fields by name and fill missing ones with null.
        calls = from_json(to_json(array_compact("tool_calls")), _TOOL_CALLS_TYPE)
    deduplicated = messages.select(
        "conv_id",
        "turn",
        *(col(name).cast("string") for name in ("role", "text")),
        coalesce(calls.cast(_TOOL_CALLS_TYPE), array()).alias("tool_calls"),
        (col("tool_call_id") if "tool_call_id" in dtypes else lit(None))
        .cast("string")
        .alias("tool_call_id"),
    ).distinct()
    return deduplicated.withColumn("message_key", xxhash64(to_json(struct("*"))))


def _order_calls(messages: DataFrame, tool_schemas: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per call, with its topological `step` (0 if blocked by a cycle), JSON and validation errors."""
    calls = messages.filter("size(tool_calls) > 0").selectExpr(
        *_MESSAGE_KEYS, f"{_NUMBERED_CALLS_SQL} AS calls"
    )
    calls = calls.selectExpr("*", f"{_CALL_ORDER_SQL} AS steps").selectExpr(
        *_MESSAGE_KEYS, "steps", "inline(calls)"
    )
    calls = calls.withColumn("parsed", parse_json(col("arguments")))

    errors = when(col("parsed").isNull(), lit(["malformed_arguments"]))
    for name, schema in tool_schemas.items():
        errors = errors.when(
            col("name") == name, schema_violations(col("parsed"), schema)
        )
    call_json = canonical_json(
        id=col("id"),
        name=col("name"),
        arguments=coalesce("parsed", col("arguments").cast("variant")),
        depends_on=when(size("depends_on") > 0, sort_array("depends_on")),
    )
    return calls.select(
        *_MESSAGE_KEYS,
        *("place", "id", "name", "depends_on"),
        expr("array_position(steps, place) AS step"),
        call_json.alias("json"),
        errors.otherwise(lit(["unknown_tool"])).alias("faults"),
    )


def _link_calls(calls: DataFrame) -> DataFrame:
    is_first = expr("first_call <=> struct(turn, message_key, place)")
    calls = calls.withColumns(
        {"is_first": is_first, "result": when(is_first, col("result"))}
    )
    result_json = canonical_json(
        role=lit("tool"),
        tool_call_id=col("id"),
        name=col("name"),
        content=col("result.text"),
    )
    call = struct(
        expr("step = 0 AS is_cyclic"),
        *("step", "place", "json"),
        when(col("result").isNotNull(), result_json).alias("result_json"),
    )
    errors = _matching_condition_names(
        missing_id="id IS NULL",
        duplicate_id="id IS NOT NULL AND NOT is_first",
        missing_result="is_first AND result IS NULL",
        result_before_call="result.turn < turn",
        cyclic_dependency="step = 0",
    )
    return calls.select(
        *_MESSAGE_KEYS,
        call.alias("call"),
        _prefix_errors_with_call_id(concat("faults", errors), "id"),
    )


def _dependency_errors(calls: DataFrame, first_calls: DataFrame) -> DataFrame:
    dependencies = calls.selectExpr(
        *_MESSAGE_KEYS, "id AS caller", "explode(depends_on) AS id"
    )
    errors = _matching_condition_names(
        unknown_dependency="first_call IS NULL",
        later_dependency="struct(first_call.turn, first_call.message_key) > struct(turn, message_key)",
    )
    validated = _null_safe_left_join(dependencies, first_calls, _CALL_KEYS).select(
        *_MESSAGE_KEYS, _prefix_errors_with_call_id(errors, "caller")
    )
    return validated.filter("size(errors) > 0")


def _result_errors(
    results: DataFrame, first_calls: DataFrame, first_results: DataFrame
) -> DataFrame:
    first_result_keys = first_results.selectExpr(
        *_CALL_KEYS, "result.message_key AS first_key"
    )
    joined = _null_safe_left_join(
        _null_safe_left_join(results, first_calls, _CALL_KEYS),
        first_result_keys,
        _CALL_KEYS,
    )
    errors = _matching_condition_names(
        orphan_result="first_call IS NULL", duplicate_result="message_key != first_key"
    )
    return joined.select(
        *_MESSAGE_KEYS, _prefix_errors_with_call_id(errors, "id")
    ).filter("size(errors) > 0")


def _first_message_per_call(
    df: DataFrame, output_col: str, value_col: str
) -> DataFrame:
    """Return the earliest message for each call id, with its `value_col`, as a struct named `output_col`."""
    return df.groupBy(*_CALL_KEYS).agg(
        F.min(struct("turn", "message_key", value_col)).alias(output_col)
    )


def _serialise_exchanges(exchanges: DataFrame) -> DataFrame:
    calls = coalesce("calls", array())
    message_json = canonical_json(
        role=col("role"),
        content=col("text"),
        tool_call_id=col("tool_call_id"),
        tool_calls=when(
            size(calls) > 0, transform(calls["json"], lambda call: F.parse_json(call))
        ),
    )
    results = array_compact(calls["result_json"])
    return exchanges.select(
        *("conv_id", "turn", "role"),
        size(calls).alias("n_calls"),
        size(results).alias("n_results"),
        sort_array(array_distinct(coalesce("errors", array()))).alias("errors"),
        concat(lit("["), concat_ws(",", message_json, results), lit("]")).alias("json"),
    )


def _null_safe_left_join(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Left join on null-safe key equality, using a shuffle hash join. `right` must have one row per key."""
    key_aliases = {key: f"matched_{key}" for key in join_keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(
        right.withColumnsRenamed(key_aliases).hint("shuffle_hash"),
        join_condition,
        "left",
    ).drop(*key_aliases.values())


def _matching_condition_names(**conditions: str) -> Column:
    """Return an array of the names of the SQL `conditions` that evaluate to true."""
    return array_compact(
        array(*(when(expr(condition), name) for name, condition in conditions.items()))
    )


def _prefix_errors_with_call_id(errors: Column, call_id_col: str) -> Column:
    return transform(errors, lambda error: concat_ws(": ", call_id_col, error)).alias(
        "errors"
    )
