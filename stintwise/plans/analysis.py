"""End-to-end analysis jobs that read from the store or directly from the topic.

The source is read and parsed once into a typed scratch table. Every step then sees the same snapshot even
as new laps arrive, and reads only the columns it needs. The steps run concurrently, so the reports
finish while the boosted models are still running their many short iterations.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stintwise.ml.models import LAP_TIME_ENSEMBLE
from stintwise.ml.training import TrainedModel, train
from stintwise.operators.conversion import cast_laps
from stintwise.operators.forecast import (
    compute_car_averages,
    compare_leaders_to_results,
    rank_by_average_lap_time,
)
from stintwise.operators.imputation import fill_gaps
from stintwise.operators.messages import (
    find_invalid_messages,
    decode_messages,
    to_lap_documents,
)
from stintwise.plans.cleaning import write_clean_laps
from stintwise.plans.exploration import write_exploration, write_feature_summary
from stintwise.plans.forecast import (
    OUTCOME_COLUMNS,
    PACE_STAT_COLUMNS,
    write_accuracy,
    write_forecast,
)
from stintwise.plans.messages import open_lap_topic
from stintwise.plans.models import (
    train_degradation,
    train_forest,
    train_stint_degradation,
)
from stintwise.plans.strategy import write_strategy_report
from stintwise.runtime import run_concurrently
from stintwise.schema import CAR_KEYS, REQUIRED_COLUMNS
from stintwise.sources.output import Output, scratch_table
from stintwise.sources.store import open_store
from stintwise.sources.tables import Tables
from stintwise.sources.topic import Topic
from stintwise.validation import EmptyInputError, require_laps, require_values

__all__ = [
    "full_analysis_from_store",
    "full_analysis_from_topic",
    "basic_analysis_from_store",
    "basic_analysis_from_topic",
]

_log = logging.getLogger(__name__)
_FORECAST_TABLES = [
    "drivers",
    "teams",
    "races",
    "circuits",
    "weather_reports",
    "weather_overrides",
]


def full_analysis_from_store(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    store: str | None = None,
    places: int = 10
) -> DataFrame:
    """Clean, explore, train and forecast on stored laps; return each race's predicted leaders and their official results."""
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    tables.require(*_FORECAST_TABLES, "race_results")
    documents = open_store(spark, store or tables.path("lap_docs")).read(
        REQUIRED_COLUMNS["lap_time_model"]
    )
    with scratch_table(cast_laps(require_laps(documents))) as laps:
        forecast = analyse(laps, tables, output)
    leaders = compare_leaders_to_results(
        forecast,
        tables["race_results"],
        write_accuracy(forecast, tables, output),
        places,
    )
    forecast_columns = [
        "predicted_position",
        "theoretical_race_time",
        "gap_to_leader",
        "lap_time_mean",
        "lap_time_min",
    ]
    report = leaders.select(
        *CAR_KEYS, "team_name", *forecast_columns, "actual_position", "accuracy_pct"
    )
    return output.table("forecast/leaders", report)


def full_analysis_from_topic(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    topic: str | None = None
) -> DataFrame:
    """Clean, explore, train and forecast on all messages in the topic; return the forecast for each race."""
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    tables.require(*_FORECAST_TABLES)
    with _drain_topic(open_lap_topic(spark, data_dir, topic), output) as laps:
        forecast = analyse(laps, tables, output)
    return forecast.select(*CAR_KEYS, "team_name", *PACE_STAT_COLUMNS, *OUTCOME_COLUMNS)


def basic_analysis_from_store(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    store: str | None = None
) -> DataFrame:
    """Impute, explore, train two small models, summarise stints and rank by average lap time, using only the store."""
    source = open_store(spark, store or Tables(spark, data_dir).path("lap_docs"))
    with scratch_table(
        cast_laps(require_laps(source.read(REQUIRED_COLUMNS["pit_strategy"])))
    ) as laps:
        return _run_core_analysis(
            laps,
            lambda: fill_gaps(laps).drop("filled"),
            Output(spark, output_dir),
            decimals=6,
        )


def basic_analysis_from_topic(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    topic: str | None = None
) -> DataFrame:
    """Explore, train two small models, summarise stints and rank by average lap time, using only the topic."""
    output = Output(spark, output_dir)
    with _drain_topic(open_lap_topic(spark, data_dir, topic), output) as laps:
        require_values(laps, REQUIRED_COLUMNS["stint_degradation"], "the topic")
        return _run_core_analysis(laps, lambda: laps, output)


def analyse(laps: DataFrame, tables: Tables, output: Output) -> DataFrame:
    """Write all reports and both main models for typed `laps`, and return the forecast.

    The forecast is checkpointed, so it no longer depends on `laps`.
    """

    def clean_and_train() -> None:
        cleaned = write_clean_laps(laps, tables, output)
        run_concurrently(
            output.spark,
            lambda: _if_trainable(partial(train, LAP_TIME_ENSEMBLE), cleaned, output),
            lambda: _if_trainable(train_degradation, cleaned, output),
            lambda: write_feature_summary(cleaned, output),
        )

    *_, forecast = run_concurrently(
        output.spark,
        clean_and_train,
        lambda: write_exploration(laps, output),
        lambda: write_strategy_report(laps, output),
        lambda: write_forecast(laps, tables, output),
    )
    return forecast


def _run_core_analysis(
    measured_laps: DataFrame,
    get_report_laps: Callable[[], DataFrame],
    output: Output,
    decimals: int = 9,
) -> DataFrame:
    """Explore and rank `get_report_laps()` while the models and stint report run concurrently on `measured_laps`."""

    def explore_and_rank() -> DataFrame:
        laps = get_report_laps()
        return run_concurrently(
            output.spark,
            lambda: output.table(
                "forecast/order_by_average",
                rank_by_average_lap_time(compute_car_averages(laps), decimals),
            ),
            lambda: write_exploration(laps, output),
        )[0]

    *_, ranking = run_concurrently(
        output.spark,
        lambda: _if_trainable(train_stint_degradation, measured_laps, output),
        lambda: _if_trainable(train_forest, measured_laps, output),
        lambda: write_strategy_report(measured_laps, output),
        explore_and_rank,
    )
    return ranking.drop("gap_to_leader")


def _if_trainable(
    train_fn: Callable[[DataFrame, Output], TrainedModel],
    laps: DataFrame,
    output: Output,
) -> None:
    """Train a model, or log a warning if there is no training data.

    This can happen early in a race and should not block the reports. The model's directory then
    contains only a status with the reason; any model from a previous run is removed.
    """
    try:
        train_fn(laps, output)
    except EmptyInputError as error:
        _log.warning("a model was not trained: %s", error)


@contextmanager
def _drain_topic(topic: Topic, output: Output) -> Iterator[DataFrame]:
    """Read the topic, quarantine invalid messages and yield the typed laps."""
    decoded = cast_laps(decode_messages(topic.read())).withColumn(
        "payload", expr("IF(is_lap, NULL, payload)")
    )
    with scratch_table(decoded) as messages:
        non_lap_messages = messages.filter("NOT is_lap").select(
            "msg_offset", "race_id", "payload"
        )
        output.write(
            "quarantine/broken_messages", find_invalid_messages(non_lap_messages)
        )
        yield require_laps(to_lap_documents(messages), "the topic")
