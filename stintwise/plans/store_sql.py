"""DuckDB SQL equivalents of the lap store maintenance jobs."""

from stintwise.plans.common_sql import SENT_LAPS, STORED_LAPS, get_latest_laps, number
from stintwise.schema import FLAG_COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS

_LATEST_STORED = get_latest_laps(STORED_LAPS, "doc_id")
_LATEST_SENT = get_latest_laps(SENT_LAPS, "msg_offset")

FIELD_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, '{kind}' AS kind, count(*) AS total_rows,
           count(*) - count(x) AS null_count, count(*) FILTER (trim(x, ' ') = '') AS blank_count,
           count(*) FILTER ('{kind}' = 'numeric' AND trim(x, ' ') <> '' AND {number("x")} IS NULL) AS junk_count,
           total_rows - null_count - blank_count - junk_count AS usable_count
    FROM (SELECT {column}::VARCHAR AS x FROM lap_docs)"""
    for kind, columns in {
        "numeric": NUMERIC_COLUMNS,
        "flag": FLAG_COLUMNS,
        "text": TEXT_COLUMNS,
    }.items()
    for column in columns
)

RUNNABLE_ANALYSES = """
    WITH lacking AS (
        SELECT race_id, count(*) AS documents,
               CASE WHEN count(compound) = 0 THEN 'compound' END AS c,
               CASE WHEN count(driver) = 0 THEN 'driver' END AS d,
               CASE WHEN count(lap_number) = 0 THEN 'lap_number' END AS n,
               CASE WHEN count(lap_time) = 0 THEN 'lap_time' END AS t,
               CASE WHEN count(pit_in_time) = 0 THEN 'pit_in_time' END AS i,
               CASE WHEN count(pit_out_time) = 0 THEN 'pit_out_time' END AS o,
               CASE WHEN count(stint) = 0 THEN 'stint' END AS s
        FROM lap_docs GROUP BY race_id),
    analyses AS (
        SELECT race_id, documents,
               unnest(['lap_time_model', 'race_order', 'stint_degradation', 'pit_strategy']) AS analysis,
               unnest([concat_ws(',', t), concat_ws(',', d, n, t, s), concat_ws(',', c, d, n, t, s),
                       concat_ws(',', c, d, n, t, i, o, s)]) AS missing_fields
        FROM lacking)
    SELECT race_id, analysis, missing_fields, missing_fields = '' AS can_run, documents FROM analyses"""

DUPLICATE_DELIVERIES = f"""
    WITH per_lap AS (
        SELECT race_id, driver IS NOT NULL AND lap_number IS NOT NULL AS keyed, count(*) AS copies,
               count(DISTINCT coalesce(lap_time, 'inf'::DOUBLE)) AS times
        FROM ({STORED_LAPS}) GROUP BY race_id, driver, lap_number)
    SELECT race_id, sum(copies)::BIGINT AS documents, coalesce(sum(copies) FILTER (NOT keyed), 0)::BIGINT AS keyless,
           count(*) FILTER (keyed) AS laps, count(*) FILTER (keyed AND copies > 1) AS repeated_laps,
           documents - keyless - laps AS surplus, count(*) FILTER (keyed AND times > 1) AS conflicting_laps
    FROM per_lap GROUP BY race_id"""

MISSING_LAP_RANGES = f"""
    WITH seen AS (
        SELECT DISTINCT race_id, driver, lap_number::BIGINT AS lap FROM ({STORED_LAPS})
        WHERE driver IS NOT NULL AND lap_number BETWEEN 1 AND 1000000 AND lap_number = floor(lap_number)),
    expected AS (
        SELECT race_id, driver, unnest(generate_series(1, max(lap))) AS lap FROM seen GROUP BY race_id, driver),
    absent AS (
        SELECT *, lap - row_number() OVER (PARTITION BY race_id, driver ORDER BY lap) AS run
        FROM (SELECT * FROM expected EXCEPT SELECT * FROM seen))
    SELECT race_id, driver, min(lap) AS first_missing, max(lap) AS last_missing, count(*) AS missing_laps
    FROM absent GROUP BY race_id, driver, run"""

RECONCILIATION = f"""
    SELECT race_id, count(*) FILTER (doc_id IS NULL) AS only_in_topic,
           count(*) FILTER (msg_offset IS NULL) AS only_in_store,
           count(doc_id + msg_offset) FILTER (sent.lap_time IS NOT DISTINCT FROM kept.lap_time) AS matching,
           count(doc_id + msg_offset) FILTER (sent.lap_time IS DISTINCT FROM kept.lap_time) AS differing
    FROM ({_LATEST_SENT}) sent FULL JOIN ({_LATEST_STORED}) kept USING (race_id, driver, lap_number)
    GROUP BY race_id"""

UNIQUE_LAPS = f"SELECT race_id, driver, lap_number, doc_id, stint, compound, lap_time, copies FROM ({_LATEST_STORED})"

MERGED_LAPS = f"""
    WITH sent AS ({_LATEST_SENT}), kept AS ({_LATEST_STORED})
    SELECT race_id, driver, lap_number, sent.stint, sent.compound, sent.lap_time,
           CASE WHEN doc_id IS NULL THEN 'inserted' ELSE 'replaced' END AS origin
    FROM sent LEFT JOIN kept USING (race_id, driver, lap_number)
    UNION ALL
    SELECT race_id, driver, lap_number, stint, compound, lap_time, 'kept'
    FROM kept ANTI JOIN sent USING (race_id, driver, lap_number)"""
