"""DuckDB SQL equivalents of the stint, tyre and pit stop jobs."""

from stintwise.plans.common_sql import (
    SENT_LAPS,
    STORED_LAPS,
    compute_boxplot_stats,
    get_latest_laps,
    compute_group_mode,
)


def filter_below_cutoff(laps_sql: str) -> str:
    """Build SQL that selects laps from `laps_sql` below their race's 95th percentile lap time."""
    return f"""
        WITH timed AS ({laps_sql}),
        cutoffs AS (SELECT race_id, quantile_cont(lap_time, 0.95::DOUBLE) AS cutoff FROM timed GROUP BY race_id)
        SELECT * FROM timed JOIN cutoffs USING (race_id) WHERE lap_time < cutoff"""


def compute_stint_slopes(laps_sql: str) -> str:
    """Build SQL that computes the degradation rate of each stint in `laps_sql`."""
    return f"""
        SELECT race_id, driver, stint, count(*) AS laps,
               CASE WHEN count(DISTINCT tyre_life) = 1 THEN 0 ELSE regr_slope(lap_time, tyre_life) END
                   AS degradation_rate
        FROM ({filter_below_cutoff(laps_sql)})
        WHERE pit_in_time IS NULL AND driver IS NOT NULL AND stint IS NOT NULL AND tyre_life IS NOT NULL
        GROUP BY race_id, driver, stint HAVING count(*) >= 5"""


def compute_lap_degradation_rates(laps_sql: str) -> str:
    """Build SQL that assigns a degradation rate to each lap in `laps_sql`."""
    return f"""
        SELECT doc_id, race_id, coalesce(own, of_compound, 0.05) AS degradation_rate,
               CASE WHEN own IS NOT NULL THEN 'stint' WHEN of_compound IS NOT NULL THEN 'compound' ELSE 'default' END
                   AS rate_source
        FROM (SELECT doc_id, race_id, degradation_rate AS own,
                     CASE WHEN compound IS NOT NULL THEN avg(degradation_rate) OVER (PARTITION BY race_id, compound) END
                         AS of_compound
              FROM ({laps_sql}) LEFT JOIN ({compute_stint_slopes(laps_sql)}) USING (race_id, driver, stint))"""


def pit_stops(laps_sql: str, version_column: str) -> str:
    """Build SQL that matches each pit entry to its exit, using the latest version of each lap in `laps_sql`."""
    return f"""
        WITH latest AS ({get_latest_laps(laps_sql, version_column)}),
        paired AS (
            SELECT own.race_id, own.driver, own.lap_number, own.pit_in_time,
                   CASE WHEN own.pit_out_time > own.pit_in_time THEN own.pit_out_time
                        WHEN later.pit_out_time > own.pit_in_time THEN later.pit_out_time END AS pit_out_time
            FROM latest own LEFT JOIN latest later
              ON later.race_id = own.race_id AND later.driver = own.driver AND later.lap_number = own.lap_number + 1
            WHERE own.pit_in_time IS NOT NULL)
        SELECT *, pit_out_time - pit_in_time AS duration FROM paired"""


def _build_stint_table(laps_sql: str, extra_aggregates: str = "") -> str:
    return f"""
        SELECT race_id, driver, stint, compound, min(lap_number) AS lap_number_min, max(lap_number) AS lap_number_max,
               count(lap_number) AS lap_number_count, avg(lap_time) AS lap_time_mean, min(lap_time) AS lap_time_min,
               max(lap_time) AS lap_time_max, max(lap_number) - min(lap_number) + 1 AS stint_length,
               max(lap_time) - min(lap_time) AS lap_time_degradation, {extra_aggregates}
        FROM ({laps_sql}) WHERE driver IS NOT NULL AND stint IS NOT NULL AND compound IS NOT NULL
        GROUP BY race_id, driver, stint, compound"""


STINT_TABLE = _build_stint_table(STORED_LAPS)

REFRESHED_STINT_TABLE = _build_stint_table(
    f"({STORED_LAPS}) UNION ALL BY NAME ({SENT_LAPS})",
    "count(msg_offset) > 0 AS refreshed",
)

FIRST_TO_LAST_DEGRADATION = f"""
    SELECT race_id, driver, stint, compound, max(lap_number) - min(lap_number) + 1 AS stint_length,
           first(lap_time ORDER BY lap_number, doc_id) AS first_lap_time,
           first(lap_time ORDER BY lap_number DESC, doc_id) AS last_lap_time,
           last_lap_time - first_lap_time AS time_degradation, time_degradation / stint_length AS degradation_per_lap
    FROM ({STORED_LAPS})
    WHERE driver IS NOT NULL AND stint IS NOT NULL AND compound IS NOT NULL AND lap_number IS NOT NULL
    GROUP BY race_id, driver, stint, compound"""

STINT_LENGTH_BOXPLOTS = compute_boxplot_stats(
    STINT_TABLE, "compound", "stint_length", "stints"
)

DEGRADATION_BOXPLOTS = compute_boxplot_stats(
    FIRST_TO_LAST_DEGRADATION, "compound", "degradation_per_lap", "stints"
)

STINT_RATES = compute_stint_slopes(STORED_LAPS)

LAP_RATES = compute_lap_degradation_rates(STORED_LAPS)

_STINT_COMPOUNDS = f"""
    SELECT race_id, driver, stint, coalesce(compound, 'Unknown') AS compound
    FROM (SELECT DISTINCT race_id, driver, stint FROM ({STORED_LAPS}) WHERE driver IS NOT NULL AND stint IS NOT NULL)
    LEFT JOIN ({compute_group_mode(STORED_LAPS, "race_id, driver, stint", "compound")}) USING (race_id, driver, stint)"""

CIRCUIT_RATES = f"""
    SELECT circuit, compound, count(*) AS stints, count(DISTINCT race_id) AS races,
           avg(degradation_rate) AS mean_rate, median(degradation_rate) AS median_rate
    FROM ({STINT_RATES}) JOIN ({_STINT_COMPOUNDS}) USING (race_id, driver, stint) JOIN races USING (race_id)
    WHERE abs(degradation_rate) < 0.5 AND circuit IS NOT NULL GROUP BY circuit, compound"""

STRATEGY_OUTCOMES = f"""
    WITH cars AS (
        SELECT race_id, driver, string_agg(compound, '>' ORDER BY stint) AS strategy
        FROM ({_STINT_COMPOUNDS}) GROUP BY race_id, driver)
    SELECT circuit, strategy, count(*) AS cars, count(finish_position) AS classified,
           count(*) FILTER (finish_position = 1) AS wins, avg(finish_position) AS avg_finish_position
    FROM cars JOIN races USING (race_id) LEFT JOIN race_results USING (race_id, driver)
    WHERE circuit IS NOT NULL GROUP BY circuit, strategy"""

SAME_LAP_PIT_STATS = f"""
    SELECT driver, avg(pit_out_time - pit_in_time) AS avg_pit_stop_time,
           min(pit_out_time - pit_in_time) AS best_pit_stop_time, count(*) AS pit_stop_count
    FROM ({STORED_LAPS}) WHERE driver IS NOT NULL AND pit_out_time - pit_in_time IS NOT NULL GROUP BY driver"""

PIT_STOPS = pit_stops(STORED_LAPS, "doc_id")

QUICKEST_PIT_DRIVERS = f"""
    WITH figures AS (
        SELECT season, driver, round(avg(duration)::DECIMAL(30, 9), 6)::DOUBLE AS avg_pit_stop_time,
               min(duration) AS best_pit_stop_time, count(*) AS pit_stop_count
        FROM ({PIT_STOPS}) JOIN races USING (race_id) WHERE duration IS NOT NULL GROUP BY season, driver)
    SELECT season, row_number() OVER (PARTITION BY season ORDER BY avg_pit_stop_time, driver)::INT AS place,
           * EXCLUDE (season)
    FROM figures QUALIFY place <= 10"""

STOP_PLANS = f"""
    WITH pit_times AS (
        SELECT circuit, median(duration) AS pit_time FROM ({PIT_STOPS}) JOIN races USING (race_id)
        WHERE duration IS NOT NULL GROUP BY circuit),
    every_plan AS (
        SELECT DISTINCT circuit, total_laps, unnest(range(total_laps))::INT AS stops FROM races)
    SELECT circuit, total_laps, compound, greatest(median_rate, 0) AS degradation_rate, stints AS measured_stints,
           pit_time, stops, total_laps / (stops + 1) AS stint_laps,
           stops * pit_time + (stops + 1) * degradation_rate * stint_laps * (stint_laps - 1) / 2 AS time_lost
    FROM ({CIRCUIT_RATES}) JOIN pit_times USING (circuit) JOIN every_plan USING (circuit)
    QUALIFY row_number() OVER (PARTITION BY circuit, total_laps, compound ORDER BY time_lost, stops) = 1"""
