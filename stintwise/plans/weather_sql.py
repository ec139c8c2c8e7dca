"""DuckDB SQL for the results of the weather jobs."""

from stintwise.plans.cleaning_sql import VALID_LAPS
from stintwise.plans.common_sql import json_object


def with_weather_impact(weather_sql: str) -> str:
    """Return SQL that adds per-lap weather impact columns to `weather_sql`."""
    return f"""
        SELECT own.*,
               CASE WHEN temperature < 10 THEN (10 - temperature) * 0.02
                    WHEN temperature > 30 THEN (temperature - 30) * 0.015 ELSE 0 END AS temperature_impact,
               CASE WHEN precipitation > 0 THEN least(precipitation * 10, 15) ELSE 0 END AS rain_impact,
               wind_speed * 0.03 AS wind_impact,
               CASE WHEN humidity > 80 THEN (humidity - 80) * 0.01 ELSE 0 END AS humidity_impact,
               coalesce(weather_sensitivity, 1) AS sensitivity,
               (temperature_impact + rain_impact + wind_impact + humidity_impact) * sensitivity AS impact_per_lap
        FROM ({weather_sql}) own LEFT JOIN circuits USING (circuit)"""


def _extract_json_number(path: str) -> str:
    is_number = f"json_type(answer, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN (answer ->> '{path}')::DOUBLE END"


FLAT_REPORTS = f"""
    WITH answers AS (SELECT DISTINCT *, {json_object("body")} AS answer FROM weather_reports),
    readings AS (
        SELECT *, {_extract_json_number("/main/temp")} AS t, {_extract_json_number("/main/humidity")} AS h,
               {_extract_json_number("/main/pressure")} AS p, {_extract_json_number("/wind/speed")} AS w,
               {_extract_json_number("/clouds/all")} AS c, coalesce({_extract_json_number("/rain/1h")}, 0) AS r,
               coalesce(http_status = 200 AND t + h + p + w + c IS NOT NULL
                        AND json_type(answer, '$.weather[0].main') = 'VARCHAR', false) AS usable
        FROM answers)
    SELECT report_id, circuit, observed_at, if(usable, t, 20) AS temperature, if(usable, h, 60) AS humidity,
           if(usable, p, 1013) AS pressure, if(usable, w, 10) AS wind_speed, if(usable, c, 0) AS clouds,
           if(usable, r, 0) AS precipitation, if(usable, answer ->> '$.weather[0].main', 'Clear') AS weather_condition,
           NOT usable AS is_default
    FROM readings"""

REPORT_IMPACTS = f"""
    SELECT report_id, circuit, temperature_impact, rain_impact, wind_impact, humidity_impact, sensitivity,
           impact_per_lap
    FROM ({with_weather_impact(FLAT_REPORTS)})"""

_RESOLVED_WEATHER = f"""
    WITH usable AS (SELECT * FROM ({FLAT_REPORTS}) SEMI JOIN circuits USING (circuit) WHERE NOT is_default)
    SELECT race_id, races.circuit, report_id, coalesce(hand.temperature, usable.temperature, 20) AS temperature,
           coalesce(hand.humidity, usable.humidity, 60) AS humidity,
           coalesce(hand.wind_speed, usable.wind_speed, 10) AS wind_speed,
           coalesce(hand.precipitation, usable.precipitation, 0) AS precipitation,
           coalesce(hand.weather_condition, usable.weather_condition, 'Clear') AS weather_condition
    FROM races LEFT JOIN weather_overrides hand USING (race_id)
    LEFT JOIN usable ON usable.circuit = races.circuit AND observed_at <= starts_at
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY observed_at DESC, report_id DESC) = 1"""

RACE_WEATHER = f"""
    SELECT race_id, circuit, report_id, temperature, humidity, wind_speed, precipitation, weather_condition,
           impact_per_lap
    FROM ({with_weather_impact(_RESOLVED_WEATHER)})"""

PACE_BY_WEATHER = f"""
    SELECT circuit, weather_condition, count(DISTINCT race_id) AS races, count(*) AS laps,
           avg(lap_time) AS avg_lap_time, median(lap_time) AS median_lap_time, avg(impact_per_lap) AS avg_impact_per_lap
    FROM ({VALID_LAPS}) JOIN ({RACE_WEATHER}) USING (race_id)
    WHERE circuit IS NOT NULL GROUP BY circuit, weather_condition"""

RACE_DAY_EPOCHS = r"""
    SELECT race_id, coalesce(epoch(midnight)::BIGINT, 1735689600) AS epoch_seconds, midnight IS NULL AS used_fallback
    FROM (SELECT race_id, CASE WHEN regexp_full_match(race_date, '\d{4}-\d{1,2}-\d{1,2}')
                               THEN try_strptime(race_date, '%Y-%m-%d') END AS midnight
          FROM races)"""
