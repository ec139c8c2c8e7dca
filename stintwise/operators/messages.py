"""Wire format of the lap topic: one JSON object per lap, using the source feed's field names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    inline,
    struct,
    to_json,
    when,
)

from stintwise.functions.clocks import format_clock, format_wall_time
from stintwise.functions.numbers import is_malformed_number, parse_number
from stintwise.operators.conversion import cast_laps, cast_session_laps
from stintwise.operators.deliveries import find_documents_missing_keys
from stintwise.operators.json_objects import with_json_map, with_json_struct
from stintwise.schema import (
    LAP_COLUMNS,
    MESSAGE_KEYS,
    NUMERIC_COLUMNS,
    STORED_TYPES,
    TEXT_COLUMNS,
)

_INVALID_REASON_SQL = (
    r"IF(coalesce(payload, '') RLIKE r'\A\s*\z', 'empty', 'malformed')"
)


def encode_laps(sessions: DataFrame) -> DataFrame:
    """Serialise each downloaded lap as a (`race_id`, `payload`) message. Nulls are encoded as empty strings."""
    laps = cast_session_laps(sessions).withColumns(
        {
            "session_time": format_clock("session_time"),
            "lap_start_date": format_wall_time("lap_start_date"),
        }
    )
    # A struct field has a single type, but a JSON value may be a number or "". Each key is therefore
    # listed once per form, and `ignoreNullFields` omits whichever is null.
    fields_sql = ", ".join(
        f"'{key}', {c}, '{key}', IF({c} IS NULL, '', NULL)"
        for c, key in MESSAGE_KEYS.items()
    )
    payload = to_json(expr(f"named_struct({fields_sql})"), {"ignoreNullFields": "true"})
    return laps.select("race_id", payload.alias("payload"))


def decode_messages(
    messages: DataFrame, columns: Sequence[str] = LAP_COLUMNS
) -> DataFrame:
    """Parse each message, adding `is_lap` and the requested lap `columns` in their storage types.

    A message is a lap if its payload is exactly one JSON object. Requesting fewer columns is faster.
    """
    schema_fields = [
        f"`{MESSAGE_KEYS[column]}` {STORED_TYPES[column]}" for column in columns
    ]
    field_exprs = [f"{_raw_field_sql(column)} AS {column}" for column in columns]
    parsed = with_json_struct(messages, "payload", schema_fields, "lap")
    return parsed.selectExpr(
        *messages.columns, "lap IS NOT NULL AS is_lap", *field_exprs
    )


def extract_laps(
    messages: DataFrame, columns: Sequence[str] = LAP_COLUMNS
) -> DataFrame:
    """Extract typed laps from `messages`, keeping their `msg_offset` and `race_id`."""
    laps = decode_messages(messages, columns).filter("is_lap")
    return cast_laps(laps.select("msg_offset", "race_id", *columns))


def to_lap_documents(decoded: DataFrame) -> DataFrame:
    """Convert decoded lap messages to store documents, using the message offset as `doc_id`."""
    return decoded.filter("is_lap").selectExpr(
        "msg_offset AS doc_id", "race_id", *LAP_COLUMNS
    )


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return messages that cannot be parsed as laps, with a `reason` of 'empty' or 'malformed'."""
    invalid = decode_messages(messages, columns=[]).filter("NOT is_lap")
    return invalid.selectExpr(
        "msg_offset", "race_id", f"{_INVALID_REASON_SQL} AS reason", "payload"
    )


def find_invalid_or_keyless_messages(messages: DataFrame) -> DataFrame:
    """Like `find_invalid_messages`, but also report laps missing a driver or lap number as 'no_lap_key'."""
    keyless = find_documents_missing_keys(
        decode_messages(messages, ["driver", "lap_number"])
    )
    reason_sql = f"IF(is_lap, 'no_lap_key', {_INVALID_REASON_SQL})"
    return keyless.selectExpr(
        "msg_offset", "race_id", f"{reason_sql} AS reason", "payload"
    )


def find_message_errors(messages: DataFrame) -> DataFrame:
    """Return messages that are invalid or would lose values, each with the first applicable `reason`.

    For 'bad_number', `bad_fields` lists the keys whose value is neither blank nor a number.
    """
    sorted_columns = sorted(NUMERIC_COLUMNS, key=MESSAGE_KEYS.get)
    checks = struct(
        (expr("coalesce(driver, '') = ''") | parse_number("lap_number").isNull()).alias(
            "keyless"
        ),
        concat_ws(
            ",",
            *(
                when(is_malformed_number(column), MESSAGE_KEYS[column])
                for column in sorted_columns
            ),
        ).alias("junk_keys"),
    )
    # Using a generator (inline) prevents the checks from being re-evaluated in the filter below.
    checked = decode_messages(messages, ["driver", *NUMERIC_COLUMNS]).select(
        "*", inline(array(checks))
    )
    reason_sql = f"CASE WHEN NOT is_lap THEN {_INVALID_REASON_SQL} WHEN keyless THEN 'no_lap_key' ELSE 'bad_number' END"
    return checked.filter("keyless OR junk_keys <> ''").selectExpr(
        "msg_offset",
        "race_id",
        f"{reason_sql} AS reason",
        "IF(keyless, NULL, junk_keys) AS bad_fields",
        "payload",
    )


def profile_message_fields(messages: DataFrame) -> DataFrame:
    """Count the lap messages containing each top-level key, broken down by value type."""
    entries = with_json_map(messages, "payload", "lap").selectExpr(
        "map_keys(lap) AS keys",
        "size(array_distinct(map_keys(lap))) < size(lap) AS repeats_keys",
        "lap",
    )
    entries = entries.selectExpr(
        "keys", "repeats_keys", "posexplode(lap) AS (position, field_name, value)"
    )
    # Deduplicate keys within a message, keeping the last value to match `decode_messages`.
    entries = entries.filter(
        "NOT (repeats_keys AND array_contains(slice(keys, position + 2, size(keys)), field_name))"
    )
    kind_sql = """CASE substring_index(json_type, '<', 1)
        WHEN 'STRING' THEN IF(string(value) = '', 'blanks', 'texts')
        WHEN 'BOOLEAN' THEN 'flags'
        WHEN 'VOID' THEN 'json_nulls'
        WHEN 'OBJECT' THEN 'nested'
        WHEN 'ARRAY' THEN 'nested'
        ELSE 'numbers' END"""
    typed_entries = entries.withColumn(
        "json_type", expr("coalesce(schema_of_variant(value), 'VOID')")
    )
    kinds = ["numbers", "texts", "blanks", "flags", "json_nulls", "nested"]
    return (
        typed_entries.selectExpr("field_name", f"{kind_sql} AS kind")
        .groupBy("field_name")
        .agg(
            expr("count(*) AS messages"),
            *(expr(f"count_if(kind = '{k}') AS {k}") for k in kinds),
        )
        .select(
            "field_name",
            col("field_name").isin(*MESSAGE_KEYS.values()).alias("is_known"),
            "messages",
            *kinds,
        )
    )


def _raw_field_sql(column: str) -> str:
    """Build the SQL expression that reads a field from the parsed `lap` struct.

    The parser normalises an unquoted 1.50 to '1.5', so text columns recover the original literal from the payload.
    """
    key = MESSAGE_KEYS[column]
    parsed_value = f"lap.`{key}`"
    if column not in TEXT_COLUMNS:
        return parsed_value
    raw_literal = rf"""regexp_extract(payload, r'"{key}"\s*:\s*(-?\d[\d.eE+-]*)')"""
    is_normalised = rf"{parsed_value} RLIKE r'\A-?\d+\.\d' AND try_cast({raw_literal} AS double) = try_cast({parsed_value} AS double)"
    return f"IF({is_normalised}, {raw_literal}, {parsed_value})"
