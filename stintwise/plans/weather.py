"""Jobs that parse weather reports, determine each race's weather and estimate its impact on pace."""

from pyspark.sql import DataFrame, SparkSession

from stintwise.functions.weather import DEFAULT_WEATHER
from stintwise.operators.conversion import race_day_epochs
from stintwise.operators.pace import compute_pace_by_weather
from stintwise.operators.weather import (
    flatten_reports,
    get_weather_at_start,
    with_weather_impact,
)
from stintwise.runtime import repartition_small_scan
from stintwise.sources.tables import Tables

__all__ = [
    "weather_flatten",
    "weather_impact",
    "race_weather",
    "pace_by_weather",
    "race_date_epoch",
]

# 2025-01-01 in UTC. A fixed default keeps results reproducible; a scheduler passes its own run time.
DEFAULT_RUN_TIME = 1_735_689_600


def weather_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw weather API responses into columns, using a default record for failed responses."""
    return flatten_reports(
        repartition_small_scan(Tables(spark, data_dir)["weather_reports"])
    )


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lap time penalty, in seconds, for each weather report's conditions at its circuit."""
    impacts = with_weather_impact(
        weather_flatten(spark, data_dir), Tables(spark, data_dir)["circuits"]
    )
    return impacts.select(
        "report_id",
        *impacts.drop(
            "report_id", "observed_at", "is_default", *DEFAULT_WEATHER
        ).columns,
    )


def race_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's weather and lap time penalty, using overrides, the latest pre-race report or defaults."""
    tables = Tables(spark, data_dir)
    reports = repartition_small_scan(tables["weather_reports"])
    return get_weather_at_start(
        tables["races"], reports, tables["weather_overrides"], tables["circuits"]
    )


def pace_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed pace with the estimated weather penalty, by circuit and weather condition."""
    return compute_pace_by_weather(
        Tables(spark, data_dir).laps(), race_weather(spark, data_dir)
    )


def race_date_epoch(
    spark: SparkSession, data_dir: str, *, run_time: int = DEFAULT_RUN_TIME
) -> DataFrame:
    """Convert manually entered race dates to epoch seconds for weather lookups, using `run_time` if parsing fails."""
    return race_day_epochs(Tables(spark, data_dir)["races"], run_time)
