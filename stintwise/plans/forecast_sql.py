"""DuckDB SQL equivalents of the forecast jobs."""

from stintwise.plans.cleaning_sql import (
    PARSED_CLOCKS,
    VALID_LAPS,
    impute_laps,
    with_team_and_ranks,
)
from stintwise.plans.common_sql import STORED_LAPS, get_latest_laps
from stintwise.plans.strategy_sql import (
    filter_below_cutoff,
    compute_lap_degradation_rates,
)
from stintwise.plans.weather_sql import RACE_WEATHER


def with_finishing_order(race_times_sql: str, decimals: int = 9) -> str:
    """Return SQL that adds each car's predicted position and gap to the leader, based on theoretical race time."""
    return f"""
        SELECT *,
               row_number() OVER (PARTITION BY race_id
                                  ORDER BY round(theoretical_race_time, {decimals}) NULLS LAST, driver)::INT
                   AS predicted_position,
               theoretical_race_time - min(theoretical_race_time) OVER (PARTITION BY race_id) AS gap_to_leader
        FROM ({race_times_sql})"""


def summarise_pace(laps_sql: str, rate: str = "degradation_rate") -> str:
    """Return SQL that aggregates pace statistics over each car's representative laps."""
    car_stats_sql = f"""
        SELECT race_id, driver, count(*) AS lap_time_count, avg(lap_time) AS lap_time_mean,
               min(lap_time) AS lap_time_min, stddev_samp(lap_time) AS lap_time_std,
               min(sector1_time) AS sector1_time_min, avg(sector1_time) AS sector1_time_mean,
               min(sector2_time) AS sector2_time_min, avg(sector2_time) AS sector2_time_mean,
               min(sector3_time) AS sector3_time_min, avg(sector3_time) AS sector3_time_mean,
               coalesce(list_sum([sector1_time_min, sector2_time_min, sector3_time_min]), 0) AS theoretical_best_lap,
               avg({rate}) AS degradation_rate_mean, first(team ORDER BY doc_id) FILTER (team IS NOT NULL) AS team
        FROM ({filter_below_cutoff("FROM given")}) JOIN ({compute_lap_degradation_rates("FROM given")}) USING (doc_id, race_id)
        WHERE driver IS NOT NULL GROUP BY race_id, driver"""
    return f"""
        WITH given AS ({laps_sql})
        SELECT * EXCLUDE (last_5_races) RENAME (team AS team_name) FROM ({with_team_and_ranks(car_stats_sql)})"""


def estimate_race_times(pace_sql: str) -> str:
    """Return SQL that adds each car's race time components and their total to a pace summary."""
    return f"""
        SELECT * EXCLUDE (n, per_lap), lap_time_mean * n AS base_time, n * per_lap AS weather_impact,
               degradation_rate_mean * n * (n + 1) / 4 AS degradation_impact,
               lap_time_std * n * 0.3 AS consistency_impact,
               (team_performance - 1) * 2::DOUBLE AS team_impact,
               (driver_performance - 1) * 1.5::DOUBLE AS driver_impact,
               base_time + weather_impact + degradation_impact + consistency_impact + team_impact + driver_impact
                   AS theoretical_race_time
        FROM (SELECT pace.*, coalesce(total_laps, 58) AS n, coalesce(impact_per_lap, 0) AS per_lap
              FROM ({pace_sql}) pace LEFT JOIN races USING (race_id) LEFT JOIN ({RACE_WEATHER}) USING (race_id))"""


def rank_by_average_lap_time(laps_sql: str, decimals: int = 9) -> str:
    """Return SQL that ranks the drivers in each race by average lap time."""
    return with_finishing_order(
        f"""
        SELECT race_id, driver, avg(lap_time) AS avg_lap_time, min(lap_time) AS best_lap_time,
               stddev_samp(lap_time) AS lap_time_consistency, max(lap_number) AS laps_completed,
               avg(lap_time) * max(max(lap_number)) OVER (PARTITION BY race_id) AS theoretical_race_time
        FROM ({laps_sql}) WHERE driver IS NOT NULL GROUP BY race_id, driver""",
        decimals,
    )


def _build_overlaid_forecast(pace_sql: str) -> str:
    return with_finishing_order(
        f"""
        WITH cars AS ({estimate_race_times(pace_sql)}),
        known AS (SELECT * FROM race_results WHERE finish_position BETWEEN 1 AND 10 AND isfinite(gap_seconds)),
        winners AS (
            SELECT race_id, driver AS winner, base_time AS winning_time
            FROM (SELECT race_id, min(driver) AS driver FROM known WHERE finish_position = 1 GROUP BY race_id)
            JOIN cars USING (race_id, driver))
        SELECT cars.* REPLACE (CASE WHEN driver = winner THEN winning_time
                                    ELSE coalesce(winning_time + gap_seconds, theoretical_race_time) END
                               AS theoretical_race_time),
               winning_time + gap_seconds IS NOT NULL AS from_result
        FROM cars LEFT JOIN winners USING (race_id) LEFT JOIN known USING (race_id, driver)"""
    )


PACE_SUMMARY = summarise_pace(STORED_LAPS)

FULL_FORECAST = with_finishing_order(estimate_race_times(PACE_SUMMARY))

FORECAST = f"""
    SELECT race_id, driver, team_name, base_time, weather_impact, degradation_impact, consistency_impact, team_impact,
           driver_impact, theoretical_race_time, predicted_position, gap_to_leader
    FROM ({FULL_FORECAST})"""

ORDER_BY_AVERAGE = (
    f"SELECT * EXCLUDE (gap_to_leader) FROM ({rank_by_average_lap_time(STORED_LAPS)})"
)

OVERLAID_FORECAST = f"""
    SELECT race_id, driver, theoretical_race_time, from_result, predicted_position, gap_to_leader
    FROM ({_build_overlaid_forecast(PACE_SUMMARY)})"""

LEGACY_FORECAST = f"""
    SELECT race_id, driver, lap_time_count, lap_time_mean, lap_time_min, theoretical_race_time, predicted_position,
           gap_to_leader
    FROM ({_build_overlaid_forecast(summarise_pace(impute_laps(["lap_time"], ["driver", "team"]), rate="0"))})"""

FORECAST_ACCURACY = f"""
    WITH forecast AS ({FORECAST})
    SELECT race_id, count(*) AS total, count(predicted_position) AS predicted,
           count(*) FILTER (predicted_position = finish_position) AS correct, 100 * correct / total AS accuracy_pct
    FROM race_results LEFT JOIN forecast USING (race_id, driver)
    WHERE finish_position BETWEEN 1 AND 6 AND race_id IN (SELECT race_id FROM forecast) GROUP BY race_id"""

POSITION_ERRORS = f"""
    SELECT race_id, count(*) AS cars, avg(abs(forecast.predicted_position - finish_position)) AS forecast_error,
           avg(abs(by_average.predicted_position - finish_position)) AS simple_order_error
    FROM race_results JOIN ({FORECAST}) forecast USING (race_id, driver)
    JOIN ({ORDER_BY_AVERAGE}) by_average USING (race_id, driver)
    WHERE finish_position IS NOT NULL GROUP BY race_id"""

RECENT_TEAM_FORM = """
    SELECT *, count(*) OVER recent::INT AS races_counted, avg(best_position) OVER recent AS recent_form
    FROM (SELECT team, race_id, starts_at, min(finish_position) AS best_position
          FROM race_results JOIN races USING (race_id)
          WHERE team IS NOT NULL AND finish_position IS NOT NULL AND starts_at IS NOT NULL GROUP BY ALL)
    WINDOW recent AS (PARTITION BY team ORDER BY starts_at, race_id ROWS 4 PRECEDING)"""

_RATING_ITERATION_CTES = ", ".join(
    f"""
    levels_{iteration} AS (
        SELECT race_id, avg(pace - rating) AS race_level FROM entries JOIN ratings_{iteration - 1} USING (driver)
        GROUP BY race_id),
    ratings_{iteration} AS (
        SELECT driver, count(*) AS races, avg(pace - race_level) AS rating
        FROM entries JOIN levels_{iteration} USING (race_id) GROUP BY driver)"""
    for iteration in range(1, 11)
)

PACE_RATINGS = f"""
    WITH entries AS MATERIALIZED (
        SELECT race_id, driver, avg(lap_time) AS pace FROM ({VALID_LAPS}) WHERE driver IS NOT NULL GROUP BY ALL),
    ratings_0 AS (SELECT DISTINCT driver, 0 AS rating FROM entries), {_RATING_ITERATION_CTES}
    SELECT driver, races, round(rating, 6) AS rating FROM ratings_10"""

PRERACE_FORECAST = f"""
    WITH dated AS (SELECT race_id, starts_at FROM races WHERE starts_at IS NOT NULL),
    history AS (
        SELECT *, median(lap_time_mean) OVER (PARTITION BY race_id) AS median_pace
        FROM ({PACE_SUMMARY}) JOIN dated USING (race_id) QUALIFY median_pace > 0),
    recent AS (
        SELECT entry.race_id, entry.driver, finish_position, lap_time_mean / median_pace AS pace
        FROM (FROM race_results JOIN dated USING (race_id)) entry
        LEFT JOIN history ON history.driver = entry.driver AND history.starts_at < entry.starts_at
        QUALIFY row_number() OVER (PARTITION BY entry.race_id, entry.driver
                                   ORDER BY history.starts_at DESC, history.race_id DESC) <= 5)
    SELECT race_id, driver, count(pace)::INT AS races_counted, avg(pace) AS expected_pace,
           row_number() OVER (PARTITION BY race_id ORDER BY round(avg(pace), 9) NULLS LAST, driver)::INT
               AS predicted_position,
           finish_position AS actual_position
    FROM recent GROUP BY race_id, driver, finish_position"""

LAP_CHART = f"""
    WITH chart AS (
        SELECT race_id, driver, lap_number, session_seconds, row_number() OVER field::INT AS running_position,
               session_seconds - first(session_seconds) OVER field AS gap_to_leader,
               session_seconds - lag(session_seconds) OVER field AS gap_to_ahead
        FROM ({get_latest_laps(STORED_LAPS, "doc_id")}) JOIN ({PARSED_CLOCKS}) USING (doc_id)
        WHERE session_seconds IS NOT NULL
        WINDOW field AS (PARTITION BY race_id, lap_number ORDER BY session_seconds, driver))
    SELECT lap.*, earlier.running_position - lap.running_position AS places_gained
    FROM chart lap LEFT JOIN chart earlier
    ON (earlier.race_id, earlier.driver, earlier.lap_number) = (lap.race_id, lap.driver, lap.lap_number - 1)"""
