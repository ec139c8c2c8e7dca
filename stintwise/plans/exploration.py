"""Exploratory analysis of lap data: summary statistics, distributions and the fastest drivers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from stintwise.operators.distributions import (
    compute_boxplot_stats,
    density,
    describe,
    describe_approx,
    histogram,
)
from stintwise.operators.pace import compute_career_stats, get_fastest_drivers_per_race
from stintwise.operators.profiling import describe_table_shape
from stintwise.runtime import checkpoint, run_concurrently
from stintwise.schema import CAR_KEYS, NUMERIC_COLUMNS, RACE_KEYS
from stintwise.sources.output import Output
from stintwise.sources.store import read_stored_laps
from stintwise.sources.tables import Tables
from stintwise.validation import get_existing_columns, require_laps

__all__ = [
    "explore_laps",
    "describe_numeric",
    "approx_describe_numeric",
    "driver_performance",
    "lap_time_histogram",
    "lap_time_density",
    "box_lap_time_by_driver",
]


def write_exploration(laps: DataFrame, output: Output) -> DataFrame:
    """Write the exploration report tables for typed `laps` and return each lap's car keys and lap time.

    `laps` is scanned twice: once for the numeric summary, and once for the three columns the other tables need.
    """

    def write_lap_time_tables() -> DataFrame:
        lap_times = checkpoint(laps.select(*CAR_KEYS, "lap_time"))
        run_concurrently(
            laps.sparkSession,
            lambda: output.write(
                "exploration/shape", describe_table_shape(lap_times, laps.dtypes)
            ),
            lambda: output.write(
                "exploration/driver_performance", compute_career_stats(lap_times)
            ),
            lambda: output.write(
                "exploration/lap_time_histogram", _compute_race_histograms(lap_times)
            ),
            lambda: output.write(
                "exploration/lap_time_density", density(lap_times, "lap_time")
            ),
            lambda: output.write(
                "exploration/lap_time_by_driver", _compute_driver_boxplots(lap_times)
            ),
        )
        return lap_times

    def write_summary() -> None:
        output.write(
            "exploration/summary",
            describe(laps, get_existing_columns(laps, NUMERIC_COLUMNS)),
        )

    return run_concurrently(laps.sparkSession, write_lap_time_tables, write_summary)[0]


def write_feature_summary(cleaned_laps: DataFrame, output: Output) -> None:
    """Write summary statistics for the numeric columns derived during cleaning.

    Quartiles are approximate because ratios and means have much higher cardinality than measured values.
    """
    numeric_columns = [
        field.name
        for field in cleaned_laps.schema
        if isinstance(field.dataType, NumericType)
    ]
    derived_columns = [
        column
        for column in numeric_columns
        if column not in ("doc_id", *RACE_KEYS, *NUMERIC_COLUMNS)
    ]
    output.write(
        "exploration/feature_summary", describe_approx(cleaned_laps, derived_columns)
    )


def explore_laps(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    store: str | None = None,
    places: int = 10
) -> DataFrame:
    """Write the exploration report for the stored laps and return the fastest drivers in each race."""
    laps = require_laps(read_stored_laps(Tables(spark, data_dir), store))
    return get_fastest_drivers_per_race(
        write_exploration(laps, Output(spark, output_dir)), places
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric lap column."""
    return describe(Tables(spark, data_dir).laps(), NUMERIC_COLUMNS)


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each numeric lap column in a single pass, using approximate quartiles."""
    return describe_approx(Tables(spark, data_dir).laps(), NUMERIC_COLUMNS)


def driver_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, min, max and standard deviation of each driver's lap times across all stored races."""
    return compute_career_stats(Tables(spark, data_dir).laps())


def lap_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an equal-width lap time histogram for each race, with the bin count derived from the data."""
    return _compute_race_histograms(Tables(spark, data_dir).laps())


def lap_time_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability density of lap time across all stored laps."""
    return density(Tables(spark, data_dir).laps(), "lap_time")


def box_lap_time_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lap time box plot statistics for each driver."""
    return _compute_driver_boxplots(Tables(spark, data_dir).laps())


def _compute_race_histograms(laps: DataFrame) -> DataFrame:
    return histogram(laps, RACE_KEYS, "lap_time", count_name="laps")


def _compute_driver_boxplots(laps: DataFrame) -> DataFrame:
    return compute_boxplot_stats(laps, "driver", "lap_time", count_name="laps")
