"""Race time estimates, predicted finishing order, and evaluation against official results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    expr,
    isnotnull,
    lit,
    stddev_samp,
)

from stintwise.functions.numbers import round_seconds, finite_or_null
from stintwise.operators.lookup import attach
from stintwise.operators.running import lowest, total, with_running
from stintwise.runtime import checkpoint
from stintwise.schema import CAR_KEYS, RACE_KEYS

# Fallback lap count for races whose calendar entry has none.
DEFAULT_RACE_LAPS = 58
# SQL expressions for the components of a car's race time, in seconds.
RACE_TIME_COMPONENTS = {
    "base_time": "lap_time_mean * total_laps",
    "weather_impact": "impact_per_lap * total_laps",
    "degradation_impact": "degradation_rate_mean * total_laps * (total_laps + 1D) / 4",
    "consistency_impact": "lap_time_std * total_laps * 0.3D",
    "team_impact": "(team_performance - 1D) * 2",
    "driver_impact": "(driver_performance - 1D) * 1.5D",
}
# Number of top official finishers used to override a forecast and to score it, respectively.
OVERLAY_TOP_N = 10
ACCURACY_TOP_N = 6


def estimate_race_times(
    pace: DataFrame, races: DataFrame, race_weather: DataFrame
) -> DataFrame:
    """Add the race time components and their sum to a pace summary. The sum is null if any component is null."""
    conditions = races.select(*RACE_KEYS, "total_laps").join(
        race_weather.select(*RACE_KEYS, "impact_per_lap"), RACE_KEYS, "left"
    )
    return (
        attach(pace, conditions, RACE_KEYS)
        .fillna({"total_laps": DEFAULT_RACE_LAPS, "impact_per_lap": 0.0})
        .withColumns(
            {name: expr(formula) for name, formula in RACE_TIME_COMPONENTS.items()}
        )
        .withColumn("theoretical_race_time", expr(" + ".join(RACE_TIME_COMPONENTS)))
        .drop("total_laps", "impact_per_lap")
    )


def with_finishing_order(cars: DataFrame, decimals: int = 9) -> DataFrame:
    """Add `predicted_position` and `gap_to_leader`, ranking by race time rounded to `decimals` places.

    Nulls sort last, and ties are broken by driver.
    """
    time_column = "theoretical_race_time"
    order_by = [round_seconds(time_column, decimals).asc_nulls_last(), "driver"]
    ranked = with_running(
        cars,
        RACE_KEYS,
        order_by,
        cars_so_far=total(lit(1)),
        leader_time=lowest(time_column),
    )
    return ranked.selectExpr(
        *cars.columns,
        "int(cars_so_far) AS predicted_position",
        f"{time_column} - leader_time AS gap_to_leader",
    )


def compute_car_averages(laps: DataFrame) -> DataFrame:
    """Compute each car's lap time statistics and highest lap number over all its laps."""
    return (
        laps.filter("driver IS NOT NULL")
        .groupBy(*CAR_KEYS)
        .agg(
            avg("lap_time").alias("avg_lap_time"),
            F.min("lap_time").alias("best_lap_time"),
            stddev_samp("lap_time").alias("lap_time_consistency"),
            F.max("lap_number").alias("laps_completed"),
        )
    )


def rank_by_average_lap_time(cars: DataFrame, decimals: int = 9) -> DataFrame:
    """Rank the output of `compute_car_averages` by average lap time multiplied by the race's maximum lap count."""
    cars = checkpoint(cars)
    distances = cars.groupBy(*RACE_KEYS).agg(F.max("laps_completed").alias("race_laps"))
    race_times = attach(cars, distances, RACE_KEYS).selectExpr(
        *cars.columns, "avg_lap_time * race_laps AS theoretical_race_time"
    )
    return with_finishing_order(race_times, decimals)


def with_official_times(cars: DataFrame, results: DataFrame) -> DataFrame:
    """Override the official top ten's estimated race times with the winner's base time plus their actual gap.

    `cars` is the output of `estimate_race_times`, and `from_result` flags the overridden rows. Races
    whose winner is missing from `cars` keep their estimates.
    For reporting only: the output leaks official results, so it cannot be used to evaluate the forecast.
    """
    cars = checkpoint(cars)
    top_results = results.select(
        *CAR_KEYS, "finish_position", finite_or_null("gap_seconds").alias("gap")
    ).filter(f"finish_position BETWEEN 1 AND {OVERLAY_TOP_N} AND gap IS NOT NULL")
    winners = (
        top_results.filter("finish_position = 1")
        .groupBy(*RACE_KEYS)
        .agg(F.min("driver").alias("driver"))
    )
    winners = winners.join(cars, CAR_KEYS).selectExpr(
        *RACE_KEYS, "driver AS winner", "base_time AS winning_time"
    )
    official_times = attach(top_results, winners, RACE_KEYS, "inner").selectExpr(
        *CAR_KEYS, "winning_time + IF(driver = winner, 0, gap) AS official_time"
    )
    overrides = {
        "theoretical_race_time": coalesce("official_time", "theoretical_race_time"),
        "from_result": isnotnull("official_time"),
    }
    return (
        cars.join(official_times, CAR_KEYS, "left")
        .withColumns(overrides)
        .drop("official_time")
    )


def get_scored_drivers(forecast: DataFrame, results: DataFrame) -> DataFrame:
    """Return the official top six of each forecast race, with their predicted position if available."""
    actual = results.filter(f"finish_position BETWEEN 1 AND {ACCURACY_TOP_N}")
    actual = actual.selectExpr(*CAR_KEYS, "finish_position AS actual_position")
    in_forecast_races = attach(
        actual, forecast.select(*RACE_KEYS).distinct(), RACE_KEYS, "inner"
    )
    return in_forecast_races.join(
        forecast.select(*CAR_KEYS, "predicted_position"), CAR_KEYS, "left"
    )


def compute_accuracy_per_race(scored_drivers: DataFrame) -> DataFrame:
    """Compute exact-match accuracy per race from `get_scored_drivers`. Missing predictions count as incorrect."""
    counts = scored_drivers.groupBy(*RACE_KEYS).agg(
        count("*").alias("total"),
        count("predicted_position").alias("predicted"),
        expr("count_if(predicted_position = actual_position) AS correct"),
    )
    return counts.withColumn("accuracy_pct", expr("100D * correct / total"))


def compute_position_errors(
    forecast: DataFrame, baseline: DataFrame, results: DataFrame
) -> DataFrame:
    """Compute the mean absolute position error of two forecasts per race, over the classified cars in both."""
    joined = (
        results.filter("finish_position IS NOT NULL")
        .join(
            forecast.selectExpr(*CAR_KEYS, "predicted_position AS full_position"),
            CAR_KEYS,
        )
        .join(
            baseline.selectExpr(*CAR_KEYS, "predicted_position AS simple_position"),
            CAR_KEYS,
        )
    )
    return joined.groupBy(*RACE_KEYS).agg(
        count("*").alias("cars"),
        expr("avg(abs(full_position - finish_position)) AS forecast_error"),
        expr("avg(abs(simple_position - finish_position)) AS simple_order_error"),
    )


def compare_leaders_to_results(
    forecast: DataFrame, results: DataFrame, accuracy: DataFrame, top_n: int
) -> DataFrame:
    """Return the predicted `top_n` of each race, with their `actual_position` and the race's `accuracy_pct`."""
    actual = results.selectExpr(*CAR_KEYS, "finish_position AS actual_position")
    leaders = forecast.filter(f"predicted_position <= {top_n}")
    return leaders.join(actual, CAR_KEYS, "left").join(
        accuracy.select(*RACE_KEYS, "accuracy_pct"), RACE_KEYS, "left"
    )
