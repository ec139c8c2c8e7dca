"""Jobs that forecast each race's finishing order and rate drivers and teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from stintwise.functions.numbers import finite_or_null
from stintwise.ml.evaluation import error_metrics
from stintwise.ml.gaps import (
    GAP_FEATURES,
    DEFAULT_GAP_WEIGHTS,
    fit_gap_weights,
    with_predicted_gap,
)
from stintwise.operators import forecast
from stintwise.operators.imputation import fill_gaps
from stintwise.operators.lap_chart import build_lap_chart
from stintwise.operators.lookup import attach
from stintwise.operators.pace import compute_pace_ratings, summarise_pace
from stintwise.operators.prerace import rank_by_historical_pace, compute_relative_paces
from stintwise.operators.teams import compute_recent_form
from stintwise.plans.weather import race_weather
from stintwise.runtime import checkpoint, run_concurrently
from stintwise.schema import CAR_KEYS, RACE_KEYS, REQUIRED_COLUMNS
from stintwise.sources.output import Output
from stintwise.sources.store import read_stored_laps
from stintwise.sources.tables import Tables
from stintwise.validation import require_laps

__all__ = [
    "race_prediction",
    "race_pace_summary",
    "race_order_simple",
    "race_results_overlay",
    "race_prediction_legacy",
    "prediction_accuracy",
    "forecast_position_errors",
    "team_recent_form",
    "driver_pace_rating",
    "prerace_forecast",
    "race_gap_model",
    "race_lap_chart",
]

OUTCOME_COLUMNS = ["theoretical_race_time", "predicted_position", "gap_to_leader"]
PACE_STAT_COLUMNS = ["lap_time_count", "lap_time_mean", "lap_time_min"]
_REPORT_ORDER = [*RACE_KEYS, "predicted_position"]


def write_forecast(laps: DataFrame, tables: Tables, output: Output) -> DataFrame:
    """Write the forecast CSV for typed `laps` and its weather inputs, and return the forecast."""
    race_times, weather = _compute_race_times_and_weather(laps, tables)
    predictions = forecast.with_finishing_order(race_times)
    run_concurrently(
        laps.sparkSession,
        lambda: output.csv("forecast/order_csv", predictions, _REPORT_ORDER),
        lambda: output.write("forecast/weather", weather),
    )
    return predictions


def write_accuracy(predictions: DataFrame, tables: Tables, output: Output) -> DataFrame:
    """Write each scored driver's actual and predicted position, and return the accuracy per race."""
    scored = output.table(
        "forecast/scored_drivers",
        forecast.get_scored_drivers(predictions, tables["race_results"]),
    )
    return forecast.compute_accuracy_per_race(scored)


def race_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    store: str | None = None
) -> DataFrame:
    """Forecast each race from pace, tyre wear, consistency, team, driver and weather, and write the result as CSV."""
    tables = Tables(spark, data_dir)
    predictions = write_forecast(
        require_laps(read_stored_laps(tables, store)), tables, Output(spark, output_dir)
    )
    return predictions.select(
        *CAR_KEYS, "team_name", *forecast.RACE_TIME_COMPONENTS, *OUTCOME_COLUMNS
    )


def race_pace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's representative pace per race, with best sector times, tyre wear and ranks."""
    tables = Tables(spark, data_dir)
    return summarise_pace(tables.laps(), tables["drivers"], tables["teams"])


def race_order_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the drivers in each race by average lap time alone."""
    laps = Tables(spark, data_dir).laps(REQUIRED_COLUMNS["race_order"])
    return forecast.rank_by_average_lap_time(forecast.compute_car_averages(laps)).drop(
        "gap_to_leader"
    )


def race_results_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override the forecast with the actual gaps of the official top ten, then re-rank the drivers."""
    tables = Tables(spark, data_dir)
    predictions = _build_overlaid_forecast(tables.laps(), tables)
    return predictions.select(
        *CAR_KEYS,
        "theoretical_race_time",
        "from_result",
        "predicted_position",
        "gap_to_leader"
    )


def race_prediction_legacy(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Reproduce the legacy forecast: impute missing values, ignore tyre wear and overlay official results."""
    tables = Tables(spark, data_dir)
    imputed_laps = fill_gaps(tables.laps(), ["lap_time", "driver", "team"])
    predictions = _build_overlaid_forecast(imputed_laps, tables, tyre_wear=False)
    Output(spark, output_dir).csv(
        "forecast/legacy_order_csv", predictions, _REPORT_ORDER
    )
    return predictions.select(*CAR_KEYS, *PACE_STAT_COLUMNS, *OUTCOME_COLUMNS)


def prediction_accuracy(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return how many of the official top six positions were predicted exactly in each race."""
    tables = Tables(spark, data_dir)
    return write_accuracy(
        _build_forecast_from_store(tables), tables, Output(spark, output_dir)
    )


def forecast_position_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean absolute position error of the full forecast with the average lap time baseline."""
    tables = Tables(spark, data_dir)
    predictions, baseline = run_concurrently(
        spark,
        lambda: _build_forecast_from_store(tables),
        lambda: race_order_simple(spark, data_dir),
    )
    return forecast.compute_position_errors(
        predictions, baseline, tables["race_results"]
    )


def team_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-race rolling average of each team's best finishing position, as of the end of each race."""
    tables = Tables(spark, data_dir)
    return compute_recent_form(tables["race_results"], tables["races"])


def driver_pace_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate drivers by pace relative to their opponents, as a data-driven alternative to manually assigned ranks."""
    return compute_pace_ratings(Tables(spark, data_dir).laps())


def prerace_forecast(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Forecast each race using only driver pace from earlier races, and write the forecast CSV and its accuracy."""
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    entries = tables["race_results"].selectExpr(
        *CAR_KEYS, "finish_position AS actual_position"
    )
    predictions = rank_by_historical_pace(
        entries, compute_relative_paces(tables.laps()), tables["races"]
    )
    scored = forecast.get_scored_drivers(predictions, tables["race_results"])
    run_concurrently(
        spark,
        lambda: output.csv("forecast/prerace_order_csv", predictions, _REPORT_ORDER),
        lambda: output.write(
            "forecast/prerace_accuracy", forecast.compute_accuracy_per_race(scored)
        ),
    )
    return predictions


def race_gap_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit the forecast weights to official gaps, save them, and evaluate them on the held-out latest season."""
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    race_times, _ = _compute_race_times_and_weather(tables.laps(), tables)
    dataset = race_times.filter("theoretical_race_time IS NOT NULL").select(
        *CAR_KEYS, *GAP_FEATURES
    )
    actual_gaps = tables["race_results"].select(
        *CAR_KEYS, finite_or_null("gap_seconds").alias("actual_gap")
    )
    dataset = checkpoint(
        attach(
            dataset, tables["races"].select(*RACE_KEYS, "season"), RACE_KEYS, "inner"
        ).join(actual_gaps, CAR_KEYS, "left")
    )
    (latest_season,) = dataset.agg(F.max("season")).first()
    dataset = dataset.withColumn(
        "is_test", coalesce(col("season") == latest_season, lit(False))
    )

    weights = fit_gap_weights(dataset.filter("NOT is_test"))
    weights_df = spark.range(1, numPartitions=1).select(
        *(lit(weight).alias(name) for name, weight in weights.items())
    )
    saved_weights = output.table("models/race_gap/weights", weights_df).first().asDict()
    predictions = {
        "learnt": with_predicted_gap(dataset, saved_weights),
        "hand_set": with_predicted_gap(dataset, DEFAULT_GAP_WEIGHTS),
    }

    def compute_test_metrics(weights_name: str) -> DataFrame:
        test_set = predictions[weights_name].filter(
            "is_test AND actual_gap IS NOT NULL"
        )
        return error_metrics(test_set, "actual_gap").select(
            lit(weights_name).alias("weights"), "*"
        )

    output.write(
        "models/race_gap/metrics",
        compute_test_metrics("learnt").union(compute_test_metrics("hand_set")),
    )
    return predictions["learnt"].selectExpr(
        *CAR_KEYS, "is_test", "actual_gap", "prediction AS predicted_gap"
    )


def race_lap_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running order, gaps to the leader and the car ahead, and places gained on each lap of each race."""
    return build_lap_chart(Tables(spark, data_dir).laps())


def _compute_race_times_and_weather(
    laps: DataFrame, tables: Tables, tyre_wear: bool = True
) -> tuple[DataFrame, DataFrame]:
    pace_summary, weather = run_concurrently(
        laps.sparkSession,
        lambda: summarise_pace(laps, tables["drivers"], tables["teams"], tyre_wear),
        lambda: checkpoint(race_weather(tables.spark, tables.folder)),
    )
    return forecast.estimate_race_times(pace_summary, tables["races"], weather), weather


def _build_forecast_from_store(tables: Tables) -> DataFrame:
    race_times, _ = _compute_race_times_and_weather(tables.laps(), tables)
    return forecast.with_finishing_order(race_times)


def _build_overlaid_forecast(
    laps: DataFrame, tables: Tables, tyre_wear: bool = True
) -> DataFrame:
    race_times, _ = _compute_race_times_and_weather(laps, tables, tyre_wear)
    return forecast.with_finishing_order(
        forecast.with_official_times(race_times, tables["race_results"])
    )
