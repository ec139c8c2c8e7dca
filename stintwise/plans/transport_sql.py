"""DuckDB SQL equivalents of the transport jobs."""

from stintwise.plans.common_sql import SENT_LAPS

PUBLISHED_LAPS = """
    SELECT race_id, coalesce(driver, '') AS driver, coalesce(compound, '') AS compound,
           coalesce(deleted_reason, '') AS deleted_reason, if(isfinite(lap_number), lap_number, NULL) AS lap_number,
           lap_time / 1e6 AS lap_time, if(isfinite(speed_i1), speed_i1, NULL) AS speed_i1
    FROM session_laps"""

INGESTED_LAPS = f"SELECT msg_offset, race_id, driver, compound, lap_number, stint, lap_time FROM ({SENT_LAPS})"

LAP_COUNT_AUDIT = """
    SELECT race_id, count(*) AS source_laps, count(*) AS published, count(*) AS "stored",
           count(DISTINCT driver) FILTER (driver <> '') AS drivers, count(lap_time) AS timed_laps,
           min(lap_time) / 1e6 AS best_lap_time, sum(lap_time) / 1e6 AS total_lap_time
    FROM session_laps GROUP BY race_id"""

RACE_LAPS_OF_2023 = """
    SELECT race_id, event_name, driver, compound, if(isfinite(lap_number), lap_number, NULL) AS lap_number,
           lap_time / 1e6 AS lap_time, sector1_time / 1e6 AS sector1_time, sector2_time / 1e6 AS sector2_time,
           sector3_time / 1e6 AS sector3_time, lap_start_date
    FROM session_laps JOIN races USING (race_id) WHERE season = 2023 AND session_code = 'R'"""
