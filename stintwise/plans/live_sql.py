"""DuckDB SQL for the final state of the live tables after all input has been processed."""

from stintwise.plans.cleaning_sql import SECTOR_RATIO_EXPRS, with_team_and_ranks
from stintwise.plans.common_sql import SENT_LAPS, get_latest_laps
from stintwise.plans.forecast_sql import rank_by_average_lap_time
from stintwise.plans.strategy_sql import pit_stops, compute_stint_slopes
from stintwise.plans.weather_sql import FLAT_REPORTS, with_weather_impact

LATEST_LAPS = f"""
    SELECT race_id, driver, lap_number, msg_offset, stint, compound, lap_time
    FROM ({get_latest_laps(SENT_LAPS, "msg_offset")})"""

ENRICHED_LAPS = f"""
    SELECT msg_offset, race_id, circuit, driver, team, team_performance, driver_performance, lap_number, lap_time,
           {SECTOR_RATIO_EXPRS}
    FROM ({with_team_and_ranks(SENT_LAPS)}) LEFT JOIN races USING (race_id)"""

STINT_STATISTICS = f"""
    SELECT race_id, driver, stint, count(lap_number) AS stint_laps, max(lap_number) AS last_lap_number,
           avg(lap_time) AS stint_avg_lap_time, stddev_samp(lap_time) AS stint_lap_time_std,
           min(lap_time) AS stint_best_lap
    FROM ({SENT_LAPS}) WHERE driver IS NOT NULL AND stint IS NOT NULL GROUP BY race_id, driver, stint"""

PACE_WINDOWS = rf"""
    SELECT race_id, time_bucket(INTERVAL 5 MINUTES, try_cast(lap_start_date AS TIMESTAMP)) AS window_start,
           count(*) AS laps, count(lap_time) AS timed_laps, avg(lap_time) AS avg_lap_time,
           min(lap_time) AS best_lap_time
    FROM ({SENT_LAPS})
    WHERE regexp_full_match(lap_start_date, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?')
      AND window_start IS NOT NULL
    GROUP BY race_id, window_start"""

COMPLETED_PIT_STOPS = (
    f"SELECT * FROM ({pit_stops(SENT_LAPS, 'msg_offset')}) WHERE duration IS NOT NULL"
)

RACE_ORDER = f"SELECT * EXCLUDE (best_lap_time, lap_time_consistency) FROM ({rank_by_average_lap_time(SENT_LAPS)})"

STINT_RATES = compute_stint_slopes(SENT_LAPS)

CURRENT_WEATHER = f"""
    SELECT circuit, report_id, observed_at, temperature, humidity, wind_speed, precipitation, weather_condition,
           impact_per_lap
    FROM ({with_weather_impact(FLAT_REPORTS)}) WHERE NOT is_default
    QUALIFY row_number() OVER (PARTITION BY circuit ORDER BY observed_at DESC, report_id DESC) = 1"""
