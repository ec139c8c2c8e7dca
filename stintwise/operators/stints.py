"""Aggregations for stints and tyre strategies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, stddev_samp

from stintwise.operators.groups import filter_not_null
from stintwise.operators.lookup import attach
from stintwise.schema import CAR_KEYS, RACE_KEYS, STINT_KEYS, TYRE_SET_KEYS, UNKNOWN

STINT_FEATURES = [
    "stint_laps",
    "stint_avg_lap_time",
    "stint_lap_time_std",
    "stint_best_lap",
]


def compute_stint_stats(laps: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute each stint's lap count, lap time mean, standard deviation and minimum, and any extra `aggregates`."""
    return (
        filter_not_null(laps, STINT_KEYS)
        .groupBy(*STINT_KEYS)
        .agg(
            count("lap_number").alias("stint_laps"),
            *aggregates,
            avg("lap_time").alias("stint_avg_lap_time"),
            stddev_samp("lap_time").alias("stint_lap_time_std"),
            F.min("lap_time").alias("stint_best_lap"),
        )
    )


def with_stint_features(laps: DataFrame) -> DataFrame:
    """Add stint statistics to each lap. They are null if the lap has no driver or stint."""
    return attach(laps, compute_stint_stats(laps), STINT_KEYS)


def stint_totals(laps: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate lap numbers and lap times per tyre set, in a form that `merge_stint_totals` can merge."""
    return (
        filter_not_null(laps, TYRE_SET_KEYS)
        .groupBy(*TYRE_SET_KEYS)
        .agg(
            F.min("lap_number").alias("lap_number_min"),
            F.max("lap_number").alias("lap_number_max"),
            count("lap_number").alias("lap_number_count"),
            count("lap_time").alias("lap_time_count"),
            avg("lap_time").alias("lap_time_mean"),
            F.min("lap_time").alias("lap_time_min"),
            F.max("lap_time").alias("lap_time_max"),
            *aggregates,
        )
    )


def merge_stint_totals(totals: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge the partial aggregates that `stint_totals` produced for separate loads."""
    return totals.groupBy(*TYRE_SET_KEYS).agg(
        F.min("lap_number_min").alias("lap_number_min"),
        F.max("lap_number_max").alias("lap_number_max"),
        F.sum("lap_number_count").alias("lap_number_count"),
        F.sum("lap_time_count").alias("lap_time_count"),
        expr(
            "try_divide(sum(lap_time_mean * lap_time_count), sum(lap_time_count)) AS lap_time_mean"
        ),
        F.min("lap_time_min").alias("lap_time_min"),
        F.max("lap_time_max").alias("lap_time_max"),
        *aggregates,
    )


def build_stint_table(totals: DataFrame) -> DataFrame:
    """Build the stint report from `stint_totals` output, adding stint length and lap time range."""
    return totals.drop("lap_time_count").selectExpr(
        "*",
        "lap_number_max - lap_number_min + 1 AS stint_length",
        "lap_time_max - lap_time_min AS lap_time_degradation",
    )


def compute_first_to_last_degradation(laps: DataFrame) -> DataFrame:
    """Compute the lap time lost between the first and last lap of each tyre set.

    For duplicate laps, the earliest document is used.
    """
    endpoints = (
        filter_not_null(laps, [*TYRE_SET_KEYS, "lap_number"])
        .groupBy(*TYRE_SET_KEYS)
        .agg(
            expr("max(lap_number) - min(lap_number) + 1 AS stint_length"),
            expr("min_by(lap_time, struct(lap_number, doc_id)) AS first_lap_time"),
            expr("min_by(lap_time, struct(-lap_number, doc_id)) AS last_lap_time"),
        )
    )
    return endpoints.selectExpr(
        "*",
        "last_lap_time - first_lap_time AS time_degradation",
        "(last_lap_time - first_lap_time) / stint_length AS degradation_per_lap",
    )


def get_stint_compounds(laps: DataFrame) -> DataFrame:
    """Return each stint's most frequent compound, breaking ties alphabetically and defaulting to 'Unknown'."""
    counts = (
        filter_not_null(laps, STINT_KEYS)
        .groupBy(*TYRE_SET_KEYS)
        .agg(count("compound").alias("laps"))
    )
    compound_mode = expr(
        f"coalesce(min(struct(-laps, compound)).compound, '{UNKNOWN}') AS compound"
    )
    return counts.groupBy(*STINT_KEYS).agg(compound_mode)


def with_circuit(df: DataFrame, races: DataFrame) -> DataFrame:
    """Add the race's `circuit`, dropping rows whose race has no known circuit."""
    return attach(
        df,
        races.filter("circuit IS NOT NULL").select(*RACE_KEYS, "circuit"),
        RACE_KEYS,
        "inner",
    )


def compute_strategy_outcomes(
    laps: DataFrame, races: DataFrame, results: DataFrame
) -> DataFrame:
    """Aggregate race results by circuit and compound sequence, such as 'SOFT>HARD'."""
    # The collected list has only one entry per stint of a single car, and the output needs all of it.
    strategy = expr(
        "array_join(sort_array(collect_list(struct(stint, compound))).compound, '>') AS strategy"
    )
    car_strategies = get_stint_compounds(laps).groupBy(*CAR_KEYS).agg(strategy)
    car_results = car_strategies.join(
        results.select(*CAR_KEYS, "finish_position"), CAR_KEYS, "left"
    )
    return (
        with_circuit(car_results, races)
        .groupBy("circuit", "strategy")
        .agg(
            count("*").alias("cars"),
            count("finish_position").alias("classified"),
            expr("count_if(finish_position = 1) AS wins"),
            avg("finish_position").alias("avg_finish_position"),
        )
    )
