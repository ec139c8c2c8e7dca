"""DuckDB SQL shared by the `*_sql` modules. Each input table must be registered as a view with the same name."""

from stintwise.schema import FLAG_COLUMNS, MESSAGE_KEYS, NUMERIC_COLUMNS


def number(expr: str) -> str:
    """Return SQL that parses `expr` as a finite double, or yields null if it is not one."""
    return (
        rf"CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') "
        f"AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"
    )


def json_object(expr: str) -> str:
    """Return SQL that yields `expr` if it is a single valid JSON object, and null otherwise."""
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def compute_group_mode(source_sql: str, group_keys: str, column: str) -> str:
    """Return SQL for the most frequent non-null value of `column` per group, choosing the smallest on ties."""
    return f"""
        SELECT {group_keys}, {column} FROM ({source_sql}) WHERE {column} IS NOT NULL GROUP BY {group_keys}, {column}
        QUALIFY row_number() OVER (PARTITION BY {group_keys} ORDER BY count(*) DESC, {column}) = 1"""


def get_latest_laps(laps_sql: str, version_column: str) -> str:
    """Return SQL that deduplicates laps by highest `version_column`, with each lap's row count as `copies`."""
    return f"""
        SELECT *, count(*) OVER (PARTITION BY race_id, driver, lap_number) AS copies
        FROM ({laps_sql}) WHERE driver IS NOT NULL AND lap_number IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY race_id, driver, lap_number ORDER BY {version_column} DESC) = 1"""


def compute_boxplot_stats(
    source_sql: str, key: str, column: str, count_name: str
) -> str:
    """Return SQL for the quartiles, whiskers and outlier count of `column`, grouped by `key`."""
    return f"""
        WITH sample AS (SELECT {key}, {column} AS x FROM ({source_sql}) WHERE {key} IS NOT NULL AND {column} IS NOT NULL),
        box AS (
            SELECT {key}, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
            FROM sample GROUP BY {key}),
        fenced AS (
            SELECT *, x >= q1 - 1.5 * (q3 - q1) - 1e-9 AND x <= q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
            FROM sample JOIN box USING ({key}))
        SELECT {key}, count(*) AS {count_name}, q1, median, q3, min(x) FILTER (inside) AS whisker_low,
               max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
        FROM fenced GROUP BY {key}, q1, median, q3"""


def _extract_message_field(column: str, key: str) -> str:
    if column in FLAG_COLUMNS:
        return f"CASE WHEN json_type(lap, '$.{key}') = 'BOOLEAN' THEN (lap ->> '$.{key}') = 'true' END AS {column}"
    return f"lap ->> '$.{key}' AS {column}"


_NUMERIC_CASTS = ", ".join(
    f"{number(column)} AS {column}" for column in NUMERIC_COLUMNS
)

STORED_LAPS = f"SELECT * REPLACE ({_NUMERIC_CASTS}) FROM lap_docs"

MESSAGE_TEXTS = f"""
    SELECT msg_offset, race_id, payload, lap IS NOT NULL AS is_lap,
           {", ".join(_extract_message_field(column, key) for column, key in MESSAGE_KEYS.items())}
    FROM (SELECT *, {json_object("payload")} AS lap FROM lap_messages)"""

SENT_LAPS = f"SELECT * EXCLUDE (payload, is_lap) REPLACE ({_NUMERIC_CASTS}) FROM ({MESSAGE_TEXTS}) WHERE is_lap"
