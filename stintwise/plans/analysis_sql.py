"""DuckDB reference queries for the end-to-end analysis jobs."""

from stintwise.plans.cleaning_sql import impute_laps
from stintwise.plans.common_sql import SENT_LAPS
from stintwise.plans.forecast_sql import (
    FORECAST_ACCURACY,
    FULL_FORECAST,
    rank_by_average_lap_time,
    summarise_pace,
    estimate_race_times,
    with_finishing_order,
)

_SENT_AS_DOCUMENTS = f"SELECT * RENAME (msg_offset AS doc_id) FROM ({SENT_LAPS})"

LEADERS_VS_RESULTS = f"""
    SELECT race_id, driver, team_name, predicted_position, theoretical_race_time, gap_to_leader, lap_time_mean,
           lap_time_min, finish_position AS actual_position, accuracy_pct
    FROM ({FULL_FORECAST}) LEFT JOIN race_results USING (race_id, driver)
    LEFT JOIN ({FORECAST_ACCURACY}) USING (race_id)
    WHERE predicted_position <= 10"""

TOPIC_FORECAST = f"""
    SELECT race_id, driver, team_name, lap_time_count, lap_time_mean, lap_time_min, theoretical_race_time,
           predicted_position, gap_to_leader
    FROM ({with_finishing_order(estimate_race_times(summarise_pace(_SENT_AS_DOCUMENTS)))})"""

TOPIC_ORDER_BY_AVERAGE = (
    f"SELECT * EXCLUDE (gap_to_leader) FROM ({rank_by_average_lap_time(SENT_LAPS)})"
)

IMPUTED_ORDER_BY_AVERAGE = f"""
    SELECT * EXCLUDE (gap_to_leader)
    FROM ({rank_by_average_lap_time(impute_laps(["lap_time", "lap_number"], ["driver"]), decimals=6)})"""

FORECAST_BY_SOURCE = f"""
    SELECT source, race_id, driver, team_name, theoretical_race_time, predicted_position, gap_to_leader
    FROM (SELECT 'store' AS source, * FROM ({FULL_FORECAST})
          UNION ALL BY NAME SELECT 'topic' AS source, * FROM ({TOPIC_FORECAST}))"""
