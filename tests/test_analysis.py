"""End-to-end tests for the analysis jobs, using full-size models."""

import shutil
from functools import partial
from pathlib import Path

import pytest

from stintwise.ml.evaluation import with_holdout
from stintwise.ml.models import LAP_TIME_FOREST, STINT_DEGRADATION
from stintwise.ml.training import find_saved_model
from stintwise.plans import analysis, analysis_sql
from stintwise.runtime import run_concurrently
from stintwise.sources.output import Output
from tests.odd_tables import as_message, write_tables
from tests.support import assert_matches_sql

COMMON_REPORTS = [
    "exploration/shape",
    "exploration/summary",
    "exploration/driver_performance",
    "exploration/lap_time_histogram",
    "exploration/lap_time_density",
    "exploration/lap_time_by_driver",
    "strategy/stints_csv",
    "strategy/stint_length_by_compound",
    "strategy/pit_performance",
]
FULL_ANALYSIS_OUTPUTS = [
    "clean_laps",
    "exploration/feature_summary",
    "forecast/order_csv",
    "models/lap_time_ensemble/metrics",
    "models/tyre_degradation/top_features",
]
BASIC_ANALYSIS_OUTPUTS = [
    "forecast/order_by_average",
    "models/lap_time_forest/metrics",
    "models/stint_degradation/metrics",
]
EXPECTED = {
    analysis.full_analysis_from_store: (
        analysis_sql.LEADERS_VS_RESULTS,
        [*FULL_ANALYSIS_OUTPUTS, "forecast/scored_drivers"],
    ),
    analysis.full_analysis_from_topic: (
        analysis_sql.TOPIC_FORECAST,
        [*FULL_ANALYSIS_OUTPUTS, "quarantine/broken_messages"],
    ),
    analysis.basic_analysis_from_store: (
        analysis_sql.IMPUTED_ORDER_BY_AVERAGE,
        BASIC_ANALYSIS_OUTPUTS,
    ),
    analysis.basic_analysis_from_topic: (
        analysis_sql.TOPIC_ORDER_BY_AVERAGE,
        [*BASIC_ANALYSIS_OUTPUTS, "quarantine/broken_messages"],
    ),
}


@pytest.fixture(scope="module")
def runs(spark, odd_dir, tmp_path_factory):
    """Run each analysis on the edge-case tables and return its result and output directory, keyed by job."""
    output_dirs = {job: str(tmp_path_factory.mktemp(job.__name__)) for job in EXPECTED}
    results = run_concurrently(
        spark,
        *(
            partial(job, spark, odd_dir, output_dir=output_dirs[job])
            for job in EXPECTED
        ),
    )
    return {
        job: (result_df, output_dirs[job]) for job, result_df in zip(EXPECTED, results)
    }


@pytest.mark.parametrize("job", EXPECTED)
def test_analysis_returns_forecast_and_writes_all_outputs(runs, odd_dir, job):
    (result_df, output_dir), (sql, outputs) = runs[job], EXPECTED[job]
    assert_matches_sql(result_df, sql, odd_dir)
    assert [
        name
        for name in COMMON_REPORTS + outputs
        if not Path(output_dir, name, "_SUCCESS").exists()
    ] == []


def test_overwrites_reports_even_when_no_model_can_be_trained(
    spark, runs, tmp_path, caplog
):
    output = Output(
        spark,
        shutil.copytree(
            runs[analysis.basic_analysis_from_topic][1], f"{tmp_path}/output"
        ),
    )
    assert find_saved_model(LAP_TIME_FOREST, output)
    lap = {
        "race_id": 1,
        "driver": "AAA",
        "lap_number": 1,
        "stint": 1,
        "compound": "SOFT",
    }
    holdout_offset, *_ = (
        with_holdout(spark.range(1, 99), ["id"]).filter("is_test").first()
    )
    messages = [
        as_message(0, lap),
        as_message(holdout_offset, {"race_id": 1, "lap_time": 90}),
    ]
    data_dir = write_tables(tmp_path, lap_messages=messages)
    for _ in range(2):
        ranking_df = analysis.basic_analysis_from_topic(
            spark, data_dir, output_dir=f"{tmp_path}/output"
        )
        assert_matches_sql(ranking_df, analysis_sql.TOPIC_ORDER_BY_AVERAGE, data_dir)
    assert caplog.text.count("a model was not trained") == 4
    for spec in (LAP_TIME_FOREST, STINT_DEGRADATION):
        model_dir = Path(output.path(f"models/{spec.name}"))
        assert not find_saved_model(spec, output) and not any(
            path.is_dir() for path in model_dir.iterdir()
        )
        status = spark.read.json(str(model_dir)).first()
        assert not status.trained and "no training rows" in status.reason
