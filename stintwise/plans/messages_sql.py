"""DuckDB SQL equivalents of the jobs that decode, validate and profile lap messages."""

from stintwise.plans.common_sql import MESSAGE_TEXTS, SENT_LAPS, json_object, number
from stintwise.schema import MESSAGE_KEYS, NUMERIC_COLUMNS

DECODED_LAPS = SENT_LAPS

_INVALID_NUMBER_KEYS = ", ".join(
    f"CASE WHEN trim({c}, ' ') <> '' AND {number(c)} IS NULL THEN '{MESSAGE_KEYS[c]}' END"
    for c in NUMERIC_COLUMNS
)

MESSAGE_ERRORS = rf"""
    WITH checked AS (
        SELECT *, list_sort(list_filter([{_INVALID_NUMBER_KEYS}], lambda k: k IS NOT NULL)) AS junk FROM ({MESSAGE_TEXTS})),
    judged AS (
        SELECT *, CASE WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'empty'
                       WHEN NOT is_lap THEN 'malformed'
                       WHEN driver IS NULL OR driver = '' OR {number("lap_number")} IS NULL THEN 'no_lap_key'
                       WHEN len(junk) > 0 THEN 'bad_number' END AS reason
        FROM checked)
    SELECT msg_offset, race_id, reason,
           CASE WHEN reason = 'bad_number' THEN array_to_string(junk, ',') END AS bad_fields, payload
    FROM judged WHERE reason IS NOT NULL"""

FIRST_MESSAGES = f"""
    SELECT msg_offset, race_id, is_lap, driver, compound,
           {number("lap_number")} AS lap_number, {number("lap_time")} AS lap_time
    FROM ({MESSAGE_TEXTS}) ORDER BY msg_offset LIMIT 1000"""

MESSAGE_FIELD_PROFILE = f"""
    WITH laps AS (SELECT {json_object("payload")} AS lap FROM lap_messages),
    fields AS (SELECT lap, unnest(json_keys(lap)) AS field_name FROM laps),
    typed AS (
        SELECT field_name, json_type(lap, '/' || field_name) AS kind, lap ->> ('/' || field_name) AS content
        FROM fields)
    SELECT field_name, field_name IN {tuple(MESSAGE_KEYS.values())} AS is_known, count(*) AS messages,
           count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers,
           count(*) FILTER (kind = 'VARCHAR' AND content <> '') AS texts,
           count(*) FILTER (kind = 'VARCHAR' AND content = '') AS blanks,
           count(*) FILTER (kind = 'BOOLEAN') AS flags,
           count(*) FILTER (kind = 'NULL') AS json_nulls,
           count(*) FILTER (kind IN ('OBJECT', 'ARRAY')) AS nested
    FROM typed GROUP BY field_name"""
