"""Tests for job side outputs and the handling of empty or incomplete input."""

import csv
from pathlib import Path

import pytest

from stintwise.operators.cleaning import clean
from stintwise.operators.forecast import estimate_race_times, with_finishing_order
from stintwise.plans import (
    analysis,
    cleaning,
    exploration,
    forecast,
    messages,
    models,
    store,
    strategy,
)
from stintwise.schema import LAP_COLUMNS, SECTOR_RATIOS
from stintwise.sources.tables import Tables
from stintwise.validation import EmptyInputError, MissingColumnsError
from tests.odd_tables import (
    to_lap_documents,
    as_message,
    make_driver_laps,
    make_edge_case_tables,
    write_table,
    write_tables,
)
from tests.support import create_df

STORED_LAP_COUNT = len(make_edge_case_tables()["lap_docs"])


def read_csv(csv_dir: Path) -> list[dict]:
    rows = []
    for part_path in sorted(csv_dir.glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@pytest.mark.parametrize(
    "job",
    [
        cleaning.clean_laps,
        exploration.explore_laps,
        forecast.race_prediction,
        analysis.full_analysis_from_store,
        analysis.full_analysis_from_topic,
        analysis.basic_analysis_from_topic,
    ],
)
def test_job_raises_clear_error_when_input_has_no_laps(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path, lap_messages=[as_message(1, {"race_id": 1}) | {"payload": "ping"}]
    )
    with pytest.raises(EmptyInputError, match="holds no laps"):
        job(spark, data_dir)


@pytest.mark.parametrize(
    ("job", "missing"),
    [
        (strategy.stint_analysis, ["lap_time", "pit_in_time", "stint"]),
        (forecast.race_order_simple, ["lap_time", "stint"]),
        (models.stint_degradation_model, ["lap_time", "stint"]),
        (models.lap_time_forest_model, ["lap_time"]),
    ],
)
def test_error_lists_missing_required_columns(spark, tmp_path, job, missing):
    documents = to_lap_documents(make_driver_laps(1, "AAA"))
    write_table(
        tmp_path / "lap_docs.parquet",
        "lap_docs",
        documents,
        without=("stint", "lap_time", "pit_in_time"),
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        job(spark, str(tmp_path))
    assert exc_info.value.missing == missing


def test_error_lists_fields_missing_from_all_messages(spark, tmp_path):
    lap = {"race_id": 1, "driver": "AAA", "lap_number": 1, "lap_time": 90}
    with pytest.raises(
        MissingColumnsError, match="the topic lacks required columns: compound, stint"
    ):
        analysis.basic_analysis_from_topic(
            spark, write_tables(tmp_path, lap_messages=[as_message(1, lap)])
        )


def test_cleaning_skips_features_with_missing_source_columns(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    laps_df = tables.laps().select(
        "doc_id", "race_id", "driver", "lap_time", "lap_number", "stint", "sector1_time"
    )
    cleaned_df = clean(laps_df, tables["drivers"], tables["teams"])
    assert not {"avg_speed", "sector_consistency", *SECTOR_RATIOS} & set(
        cleaned_df.columns
    )
    rows = cleaned_df.collect()
    assert len(rows) == STORED_LAP_COUNT and {row.degradation_rate for row in rows} == {
        0.05
    }
    assert {row.team for row in rows} == {"Alpha", "Beta", "Unlisted", "Unknown"}


def test_avg_speed_is_skipped_when_distance_is_missing(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    write_table(
        tmp_path / "lap_docs.parquet",
        "lap_docs",
        to_lap_documents(make_driver_laps(1, "AAA")),
        without=("distance",),
    )
    laps = cleaning.clean_laps(
        spark, data_dir, output_dir=f"{tmp_path}/output"
    ).collect()
    assert all(lap.avg_speed is None and lap.sector1_ratio for lap in laps)
    assert (
        "avg_speed" not in spark.read.parquet(f"{tmp_path}/output/clean_laps").columns
    )


def test_clean_table_has_nulls_only_in_pit_times(spark, odd_dir, tmp_path):
    result_df = cleaning.clean_laps(spark, odd_dir, output_dir=str(tmp_path))
    saved_df = spark.read.parquet(f"{tmp_path}/clean_laps")
    assert {*LAP_COLUMNS, *result_df.columns} <= set(saved_df.columns)
    laps = saved_df.filter("race_id = 1").collect()
    assert {c for lap in laps for c in LAP_COLUMNS if lap[c] is None} == {
        "pit_in_time",
        "pit_out_time",
    }


def test_stint_csv_is_overwritten_and_preserves_edge_case_strings(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        stints_df = strategy.stint_analysis(spark, odd_dir, output_dir=str(tmp_path))
    csv_rows = read_csv(tmp_path / "strategy/stints_csv")
    assert list(csv_rows[0]) == stints_df.columns
    assert sorted((r["driver"], r["compound"]) for r in csv_rows) == sorted(
        stints_df.select("driver", "compound").collect()
    )
    for table in ("pit_performance", "stint_length_by_compound"):
        assert spark.read.parquet(f"{tmp_path}/strategy/{table}").count() > 0


def test_forecast_is_saved_with_pace_metrics_and_weather(spark, odd_dir, tmp_path):
    result_df = forecast.race_prediction(spark, odd_dir, output_dir=str(tmp_path))
    csv_rows = read_csv(tmp_path / "forecast/order_csv")
    assert {*result_df.columns, "lap_time_mean", "theoretical_best_lap"} <= set(
        csv_rows[0]
    ) and len(csv_rows) == result_df.count()
    impact_by_race = {
        row.race_id: row.impact_per_lap
        for row in spark.read.parquet(f"{tmp_path}/forecast/weather").collect()
    }
    assert impact_by_race[2] == pytest.approx((15 + 3 * 0.03) * 1.5)


def test_race_time_estimate_matches_manual_calculation(spark):
    schema = (
        "race_id bigint, lap_time_mean double, lap_time_std double, degradation_rate_mean double, "
        "team_performance int, driver_performance int"
    )
    pace_df = create_df(spark, [(1, 100.0, 2.0, 0.1, 7, 10)], schema)
    races_df = create_df(spark, [(1, None)], "race_id bigint, total_laps int")
    weather_df = create_df(spark, [(1, 0.255)], "race_id bigint, impact_per_lap double")
    components = (5800, 14.79, 85.55, 34.8, 12, 13.5)
    assert estimate_race_times(pace_df, races_df, weather_df).drop(
        *pace_df.columns
    ).first() == pytest.approx((*components, sum(components)))


def test_finishing_order_ignores_float_noise_and_breaks_ties_by_driver(spark):
    rows = [(1, "B", 0.3), (1, "A", 0.1 + 0.2), (1, "", None), (1, "C", 0.2)]
    ranked_df = with_finishing_order(
        create_df(
            spark, rows, "race_id bigint, driver string, theoretical_race_time double"
        )
    )
    assert {row.predicted_position: row.driver for row in ranked_df.collect()} == {
        1: "C",
        2: "A",
        3: "B",
        4: "",
    }


def test_deduplication_accounts_for_every_document(spark, odd_dir, tmp_path):
    laps = store.dedupe_laps(spark, odd_dir, output_dir=str(tmp_path)).collect()
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/keyless_documents")
    assert sum(lap.copies for lap in laps) + quarantined_df.count() == STORED_LAP_COUNT
    assert set(LAP_COLUMNS) <= set(
        spark.read.parquet(f"{tmp_path}/unique_laps").columns
    )


def test_reconciliation_lists_laps_to_resend(spark, odd_dir, tmp_path):
    races = store.reconcile_topic_with_store(
        spark, odd_dir, output_dir=str(tmp_path)
    ).collect()
    assert spark.read.parquet(f"{tmp_path}/laps_to_resend").count() == sum(
        r.only_in_topic + r.differing for r in races
    )


def test_invalid_messages_are_counted_by_reason(spark, odd_dir, tmp_path):
    reasons = [
        row.reason
        for row in messages.validate_lap_messages(
            spark, odd_dir, output_dir=str(tmp_path)
        ).collect()
    ]
    assert dict(spark.read.parquet(f"{tmp_path}/faults_by_reason").collect()) == {
        r: reasons.count(r) for r in reasons
    }
