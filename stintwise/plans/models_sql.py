"""DuckDB SQL equivalents of the model preprocessing and evaluation steps."""

from stintwise.plans.cleaning_sql import SECTOR_RATIO_EXPRS
from stintwise.plans.common_sql import SENT_LAPS, STORED_LAPS
from stintwise.schema import SECTOR_RATIOS

_Z_SCORES = ", ".join(
    f"({c} - avg({c}) OVER ()) / coalesce(nullif(stddev_pop({c}) OVER (), 0), 1) AS {c}_z"
    for c in ["lap_number", "stint", "tyre_life", *SECTOR_RATIOS]
)

STANDARDISED_FEATURES = f"SELECT doc_id, {_Z_SCORES} FROM (SELECT *, {SECTOR_RATIO_EXPRS} FROM ({STORED_LAPS}))"

CATEGORY_INDICES = f"""
    WITH slots AS (
        SELECT *, row_number() OVER (ORDER BY feature, category)::INT - 1 AS slot
        FROM (SELECT 1 AS feature, driver AS category FROM lap_docs UNION SELECT 2, compound FROM lap_docs)
        WHERE category IS NOT NULL)
    SELECT msg_offset, driver, compound, d.slot AS driver_slot, c.slot AS compound_slot,
           (SELECT count(*) FROM slots)::INT AS width
    FROM ({SENT_LAPS})
    LEFT JOIN slots d ON d.feature = 1 AND d.category = driver
    LEFT JOIN slots c ON c.feature = 2 AND c.category = compound"""

BASELINE_ERRORS = f"""
    SELECT count(*) AS laps, avg(miss * miss) AS mse, avg(abs(miss)) AS mae,
           CASE WHEN var_pop(lap_time) = 0 THEN 1 ELSE 1 - mse / var_pop(lap_time) END AS r2
    FROM (SELECT lap_time, lap_time - avg(lap_time) OVER (PARTITION BY race_id, driver, compound) AS miss
          FROM ({STORED_LAPS}) WHERE driver IS NOT NULL AND compound IS NOT NULL AND lap_time IS NOT NULL)"""
