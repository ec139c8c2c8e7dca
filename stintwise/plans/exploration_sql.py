"""DuckDB SQL equivalents of the exploration jobs."""

from stintwise.plans.common_sql import STORED_LAPS, compute_boxplot_stats, number
from stintwise.schema import NUMERIC_COLUMNS

_LAP_TIME_AGGREGATES = """
    avg(lap_time) AS avg_lap_time, min(lap_time) AS best_lap_time, max(lap_time) AS worst_lap_time,
    stddev_samp(lap_time) AS lap_time_std"""

FASTEST_DRIVERS = f"""
    SELECT race_id, driver,
           row_number() OVER (PARTITION BY race_id ORDER BY round(avg(lap_time), 9), driver)::INT AS place,
           count(*) AS laps, {_LAP_TIME_AGGREGATES}
    FROM ({STORED_LAPS}) WHERE driver IS NOT NULL AND lap_time IS NOT NULL
    GROUP BY race_id, driver QUALIFY place <= 10"""

NUMERIC_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
           min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {number(column)} AS x FROM lap_docs)""" for column in NUMERIC_COLUMNS)

CAREER_STATS = f"""
    SELECT driver, count(DISTINCT race_id) AS races, count(lap_time) AS timed_laps, {_LAP_TIME_AGGREGATES}
    FROM ({STORED_LAPS}) WHERE driver IS NOT NULL GROUP BY driver"""

LAP_TIME_HISTOGRAM = f"""
    WITH times AS (SELECT race_id, lap_time AS x FROM ({STORED_LAPS}) WHERE lap_time IS NOT NULL),
    spans AS (
        SELECT race_id, count(*) AS n, min(x) AS lo, max(x) AS hi,
               quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
        FROM times GROUP BY race_id),
    layout AS (
        SELECT *, CASE WHEN hi = lo THEN 1 WHEN iqr = 0 THEN ceil(log2(n)) + 1
                       ELSE greatest(ceil(log2(n)) + 1, ceil((hi - lo) * cbrt(n) / (2 * iqr))) END::BIGINT AS bins
        FROM spans),
    binned AS (
        SELECT *, CASE WHEN x = hi THEN bins ELSE floor((x - lo) / (hi - lo) * bins) + 1 END::BIGINT AS bin
        FROM times JOIN layout USING (race_id))
    SELECT race_id, bin, bins, lo + (bin - 1) * ((hi - lo) / bins) AS bin_start,
           lo + bin * ((hi - lo) / bins) AS bin_end, count(*) AS laps
    FROM binned GROUP BY race_id, bin, bins, lo, hi"""

LAP_TIME_BOXPLOTS = compute_boxplot_stats(STORED_LAPS, "driver", "lap_time", "laps")
