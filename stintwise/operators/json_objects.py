"""Strict parsing of strings that must contain exactly one JSON object.

`from_json` alone is too lenient, in two ways.

It stops at the end of the first value, so it accepts '{"a": 1} junk' or two concatenated messages as
valid. To detect this, the input is parsed as the first element of an array whose second element is a
sentinel holding the input's hash. The sentinel only matches if exactly one value precedes it.

It also skips schema fields that it cannot parse, whether due to a type mismatch or malformed JSON.
To tell these apart, the few records flagged as corrupt are reparsed with only the sentinel in the schema.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

_SENTINEL_FIELD = "_seal string"
_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                  'columnNameOfCorruptRecord', 'problem')"""


def with_json_struct(
    df: DataFrame, json_column: str, fields: list[str], output_column: str
) -> DataFrame:
    """Parse `json_column` into a struct of `fields`, or null if it is not exactly one JSON object."""
    return _with_single_json_object(
        df,
        json_column,
        f"struct<{', '.join([*fields, _SENTINEL_FIELD])}>",
        output_column,
    )


def with_json_map(df: DataFrame, json_column: str, output_column: str) -> DataFrame:
    """Parse `json_column` into a map of all its keys to variants, or null if it is not exactly one JSON object."""
    return _with_single_json_object(
        df, json_column, "map<string, variant>", output_column
    )


def _with_single_json_object(
    df: DataFrame, json_column: str, object_type: str, output_column: str
) -> DataFrame:
    sentinel_sql = f"string(xxhash64({json_column}))"

    def build_parse_sql(item_type: str) -> str:
        wrapped_sql = f"""concat('{{"items":[', {json_column}, ',{{"_seal":"', {sentinel_sql}, '"}}]}}')"""
        return f"from_json({wrapped_sql}, 'items array<{item_type}>, problem string', {_JSON_OPTIONS})"

    def has_sentinel(parsed_sql: str) -> str:
        return f"string(get({parsed_sql}.items, 1)['_seal']) = {sentinel_sql}"

    is_valid = f"IF(parsed.problem IS NULL, {has_sentinel('parsed')}, {has_sentinel(build_parse_sql(f'struct<{_SENTINEL_FIELD}>'))})"
    object_array_sql = f"transform(array({build_parse_sql(object_type)}), parsed -> IF({is_valid}, get(parsed.items, 0), NULL))"
    # Using a generator (explode) stops the optimiser from inlining the parse into every downstream filter.
    return df.withColumn(output_column, explode(expr(object_array_sql)))
