"""Check every job that can be expressed in SQL against its DuckDB reference query on the same tables."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from stintwise.plans import (
    analysis_sql,
    cleaning,
    cleaning_sql,
    exploration,
    exploration_sql,
    forecast,
    forecast_sql,
    live,
    live_sql,
    messages,
    messages_sql,
    models,
    models_sql,
    steps,
    store,
    store_sql,
    strategy,
    strategy_sql,
    transport,
    transport_sql,
    weather,
    weather_sql,
)
from tests.support import LARGE_INPUT_CONF, assert_matches_sql, settings

EXPECTED = {
    transport.stream_publish_laps: transport_sql.PUBLISHED_LAPS,
    transport.stream_ingest_laps: transport_sql.INGESTED_LAPS,
    transport.session_to_store: transport_sql.LAP_COUNT_AUDIT,
    transport.load_season_sessions: transport_sql.RACE_LAPS_OF_2023,
    messages.decode_lap_messages: messages_sql.DECODED_LAPS,
    messages.validate_lap_messages: messages_sql.MESSAGE_ERRORS,
    messages.read_topic_head: messages_sql.FIRST_MESSAGES,
    messages.message_field_census: messages_sql.MESSAGE_FIELD_PROFILE,
    store.lap_table_profile: store_sql.FIELD_PROFILE,
    store.required_fields_check: store_sql.RUNNABLE_ANALYSES,
    store.duplicate_delivery_report: store_sql.DUPLICATE_DELIVERIES,
    store.missing_lap_ranges: store_sql.MISSING_LAP_RANGES,
    store.reconcile_topic_with_store: store_sql.RECONCILIATION,
    store.dedupe_laps: store_sql.UNIQUE_LAPS,
    store.upsert_lap_store: store_sql.MERGED_LAPS,
    cleaning.clean_laps: cleaning_sql.CLEAN_LAPS,
    cleaning.coerce_lap_numbers: cleaning_sql.COERCED_NUMBERS,
    cleaning.parse_lap_clocks: cleaning_sql.PARSED_CLOCKS,
    cleaning.impute_median: cleaning_sql.MEDIAN_IMPUTED_LAPS,
    cleaning.impute_mode: cleaning_sql.MODE_IMPUTED_LAPS,
    cleaning.assign_teams_and_ranks: cleaning_sql.TEAMS_AND_RANKS,
    cleaning.attach_team_form: cleaning_sql.LAPS_WITH_TEAM_FORM,
    cleaning.lap_sector_features: cleaning_sql.SECTOR_FEATURES,
    cleaning.stint_features: cleaning_sql.STINT_FEATURES,
    cleaning.valid_laps: cleaning_sql.VALID_LAPS,
    exploration.explore_laps: exploration_sql.FASTEST_DRIVERS,
    exploration.describe_numeric: exploration_sql.NUMERIC_SUMMARY,
    exploration.driver_performance: exploration_sql.CAREER_STATS,
    exploration.lap_time_histogram: exploration_sql.LAP_TIME_HISTOGRAM,
    exploration.box_lap_time_by_driver: exploration_sql.LAP_TIME_BOXPLOTS,
    strategy.stint_analysis: strategy_sql.STINT_TABLE,
    strategy.refresh_stint_analysis: strategy_sql.REFRESHED_STINT_TABLE,
    strategy.stint_first_last: strategy_sql.FIRST_TO_LAST_DEGRADATION,
    strategy.box_stint_length_by_compound: strategy_sql.STINT_LENGTH_BOXPLOTS,
    strategy.box_degradation_by_compound: strategy_sql.DEGRADATION_BOXPLOTS,
    strategy.tyre_degradation: strategy_sql.STINT_RATES,
    strategy.lap_degradation_rate: strategy_sql.LAP_RATES,
    strategy.degradation_by_circuit: strategy_sql.CIRCUIT_RATES,
    strategy.tyre_strategies: strategy_sql.STRATEGY_OUTCOMES,
    strategy.pit_performance: strategy_sql.SAME_LAP_PIT_STATS,
    strategy.pit_stop_durations: strategy_sql.PIT_STOPS,
    strategy.fastest_pit_drivers: strategy_sql.QUICKEST_PIT_DRIVERS,
    strategy.pit_stop_plan: strategy_sql.STOP_PLANS,
    weather.weather_flatten: weather_sql.FLAT_REPORTS,
    weather.weather_impact: weather_sql.REPORT_IMPACTS,
    weather.race_weather: weather_sql.RACE_WEATHER,
    weather.pace_by_weather: weather_sql.PACE_BY_WEATHER,
    weather.race_date_epoch: weather_sql.RACE_DAY_EPOCHS,
    forecast.race_prediction: forecast_sql.FORECAST,
    forecast.race_pace_summary: forecast_sql.PACE_SUMMARY,
    forecast.race_order_simple: forecast_sql.ORDER_BY_AVERAGE,
    forecast.race_results_overlay: forecast_sql.OVERLAID_FORECAST,
    forecast.race_prediction_legacy: forecast_sql.LEGACY_FORECAST,
    forecast.prediction_accuracy: forecast_sql.FORECAST_ACCURACY,
    forecast.forecast_position_errors: forecast_sql.POSITION_ERRORS,
    forecast.team_recent_form: forecast_sql.RECENT_TEAM_FORM,
    forecast.driver_pace_rating: forecast_sql.PACE_RATINGS,
    forecast.prerace_forecast: forecast_sql.PRERACE_FORECAST,
    forecast.race_lap_chart: forecast_sql.LAP_CHART,
    steps.single_step_analysis: analysis_sql.FORECAST_BY_SOURCE,
    models.standardise_features: models_sql.STANDARDISED_FEATURES,
    models.one_hot_encode: models_sql.CATEGORY_INDICES,
    models.regression_metrics: models_sql.BASELINE_ERRORS,
    live.stream_dedupe_laps: live_sql.LATEST_LAPS,
    live.stream_enrich_laps: live_sql.ENRICHED_LAPS,
    live.stream_stint_stats: live_sql.STINT_STATISTICS,
    live.stream_pace_windows: live_sql.PACE_WINDOWS,
    live.stream_pit_stops: live_sql.COMPLETED_PIT_STOPS,
    live.stream_race_order: live_sql.RACE_ORDER,
    live.stream_tyre_degradation: live_sql.STINT_RATES,
    live.stream_circuit_weather: live_sql.CURRENT_WEATHER,
}
LARGE_PATH_JOBS = [
    cleaning.clean_laps,
    exploration.lap_time_histogram,
    forecast.race_results_overlay,
    forecast.team_recent_form,
    forecast.prerace_forecast,
    live.stream_tyre_degradation,
    live.stream_race_order,
    models.one_hot_encode,
]


def comparison_futures(request, spark, data_dir: str) -> dict[Callable, Future]:
    """Compare each selected job with its reference SQL. Run four at a time, as jobs this small are latency-bound."""

    def compare(job):
        assert_matches_sql(job(spark, data_dir), EXPECTED[job], data_dir)

    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(compare, job) for job in jobs}


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, sample_dir):
    return comparison_futures(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_odd_tables(request, spark, odd_dir):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        return comparison_futures(request, spark, odd_dir)


@pytest.fixture(scope="module")
def as_if_large(request, spark, odd_dir):
    with settings(spark, LARGE_INPUT_CONF):
        return comparison_futures(request, spark, odd_dir)


@pytest.mark.parametrize("job", EXPECTED)
def test_matches_sql_on_sample_tables(on_sample_tables, job):
    on_sample_tables[job].result()


@pytest.mark.parametrize("job", EXPECTED)
def test_matches_sql_on_edge_case_tables_in_non_utc_time_zone(on_odd_tables, job):
    on_odd_tables[job].result()


@pytest.mark.parametrize("job", LARGE_PATH_JOBS)
def test_matches_sql_with_skew_handling_and_no_broadcast(as_if_large, job):
    as_if_large[job].result()
