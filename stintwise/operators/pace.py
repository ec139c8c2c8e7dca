"""Driver pace statistics by race, career and weather condition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, lit, min_by, stddev_samp

from stintwise.functions.numbers import round_seconds
from stintwise.operators.cutoff import (
    IS_REPRESENTATIVE,
    race_cutoffs,
    filter_representative_laps,
    with_cutoff,
)
from stintwise.operators.degradation import tyre_set_rates
from stintwise.operators.groups import (
    get_top_n_per_group,
    value_counts,
    filter_not_null,
)
from stintwise.operators.lookup import LookupTable, attach
from stintwise.operators.quantiles import Quantile, compute_exact_quantiles
from stintwise.operators.teams import with_team_and_ranks
from stintwise.runtime import checkpoint
from stintwise.schema import CAR_KEYS, RACE_KEYS, SECTOR_TIMES

RATING_ITERATIONS = 10


def compute_career_stats(laps: DataFrame) -> DataFrame:
    """Compute each driver's race count and lap time statistics across all races."""
    return (
        laps.filter("driver IS NOT NULL")
        .groupBy("driver")
        .agg(
            count_distinct(*RACE_KEYS).alias("races"),
            count("lap_time").alias("timed_laps"),
            *_lap_time_aggregates(),
        )
    )


def get_fastest_drivers_per_race(laps: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` drivers with the lowest mean lap time in each race, with their rank in `place`."""
    timed_laps = filter_not_null(laps, ["driver", "lap_time"])
    car_stats = timed_laps.groupBy(*CAR_KEYS).agg(
        count("*").alias("laps"), *_lap_time_aggregates()
    )
    ranked = get_top_n_per_group(
        car_stats, RACE_KEYS, [round_seconds("avg_lap_time"), "driver"], top_n
    )
    return ranked.select(*CAR_KEYS, "place", *car_stats.drop(*CAR_KEYS).columns)


def summarise_pace(
    laps: DataFrame,
    drivers: DataFrame,
    teams: DataFrame,
    include_degradation: bool = True,
) -> DataFrame:
    """Summarise each car's pace, best sectors, mean degradation rate and ranks over its representative laps.

    If `include_degradation` is false, degradation rates are not computed and default to 0.
    """
    laps_with_cutoff = with_cutoff(laps)
    aggregates = _partial_pace_aggregates()
    if include_degradation:
        partial_stats = tyre_set_rates(laps_with_cutoff, **aggregates)
    else:
        partial_stats = laps_with_cutoff.groupBy(*CAR_KEYS).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        partial_stats = partial_stats.withColumn("degradation_rate", lit(0.0))
    car_stats = _merge_car_stats(
        partial_stats.filter("lap_time_count > 0 AND driver IS NOT NULL")
    )
    return with_team_and_ranks(car_stats, drivers, teams).selectExpr(
        *car_stats.drop("team").columns,
        "team AS team_name",
        "team_performance",
        "driver_performance",
    )


def compute_pace_ratings(
    laps: DataFrame, iterations: int = RATING_ITERATIONS
) -> DataFrame:
    """Compute each driver's `rating` in seconds per lap relative to their competitors. Lower is faster.

    A car's pace is modelled as a race baseline (`level`) plus its driver's rating, fitted by alternating
    least squares. Starting from ratings of 0, each iteration updates the baselines and then the ratings.
    """
    representative_laps = filter_representative_laps(laps).filter("driver IS NOT NULL")
    car_paces = checkpoint(
        representative_laps.groupBy(*CAR_KEYS).agg(avg("lap_time").alias("pace"))
    )
    race_count = count("*").alias("races")
    initial_ratings = LookupTable(
        car_paces.groupBy("driver").agg(race_count, lit(0.0).alias("rating")),
        ["driver"],
    )
    join_ratings = initial_ratings.joiner(car_paces)
    join_baselines = LookupTable(
        car_paces.groupBy(*RACE_KEYS).agg(lit(0.0).alias("level")), RACE_KEYS
    ).joiner(car_paces)
    ratings = initial_ratings.table
    for _ in range(iterations):
        baselines = (
            join_ratings(ratings)
            .groupBy(*RACE_KEYS)
            .agg(F.expr("avg(pace - rating) AS level"))
        )
        ratings = checkpoint(
            join_baselines(baselines)
            .groupBy("driver")
            .agg(race_count, F.expr("avg(pace - level) AS rating"))
        )
    return ratings.withColumn("rating", F.round("rating", 6))


def compute_pace_by_weather(laps: DataFrame, race_weather: DataFrame) -> DataFrame:
    """Compute representative pace and expected time loss per circuit and weather condition."""
    keys = ["circuit", "weather_condition"]
    circuit_weather = race_weather.filter("circuit IS NOT NULL").select(
        *RACE_KEYS, *keys, "impact_per_lap"
    )
    representative_laps = attach(
        laps, race_cutoffs(laps).join(circuit_weather, RACE_KEYS), RACE_KEYS, "inner"
    ).filter(IS_REPRESENTATIVE)
    counts = checkpoint(value_counts(representative_laps, keys, "lap_time"))
    medians = compute_exact_quantiles(
        counts,
        keys,
        {"median_lap_time": Quantile("lap_time", 0.5)},
        weight="occurrences",
    )
    means = representative_laps.groupBy(*keys).agg(
        count_distinct(*RACE_KEYS).alias("races"),
        count("*").alias("laps"),
        avg("lap_time").alias("avg_lap_time"),
        avg("impact_per_lap").alias("avg_impact_per_lap"),
    )
    return means.join(medians, keys).select(
        *keys, "races", "laps", "avg_lap_time", "median_lap_time", "avg_impact_per_lap"
    )


def _partial_pace_aggregates() -> dict[str, Column]:
    """Build partial aggregates over any subset of a car's representative laps, to be merged by `_merge_car_stats`."""
    aggregates = {
        f"{c}_{fn}": f"{fn}({c})"
        for c in ["lap_time", *SECTOR_TIMES]
        for fn in ("count", "sum", "min")
    }
    aggregates |= {
        "variance": "var_pop(lap_time)",
        "first_team": "min_by(team, IF(team IS NULL, NULL, doc_id))",
    }
    aggregates |= {"first_team_at": "min(IF(team IS NULL, NULL, doc_id))"}
    return {
        name: F.expr(f"{expr} FILTER (WHERE {IS_REPRESENTATIVE})")
        for name, expr in aggregates.items()
    }


def _merge_car_stats(partial_stats: DataFrame) -> DataFrame:
    def merge_mean(column: str) -> Column:
        return F.expr(
            f"try_divide(sum({column}_sum), sum({column}_count)) AS {column}_mean"
        )

    def merge_min(column: str) -> Column:
        return F.expr(f"min({column}_min) AS {column}_min")

    car_window = Window.partitionBy(*CAR_KEYS)
    with_car_mean = partial_stats.withColumn(
        "centre",
        F.sum("lap_time_sum").over(car_window)
        / F.sum("lap_time_count").over(car_window),
    )
    # Total sum of squares: the within-group term plus the between-group term around the car's overall mean.
    sum_squares_sql = "sum(lap_time_count * (variance + pow(lap_time_sum / lap_time_count - centre, 2)))"
    return with_car_mean.groupBy(*CAR_KEYS).agg(
        F.sum("lap_time_count").alias("lap_time_count"),
        merge_mean("lap_time"),
        merge_min("lap_time"),
        F.expr(
            f"sqrt(try_divide({sum_squares_sql}, sum(lap_time_count) - 1)) AS lap_time_std"
        ),
        *(
            merge_fn(sector)
            for sector in SECTOR_TIMES
            for merge_fn in (merge_min, merge_mean)
        ),
        F.expr(" + ".join(f"coalesce(min({s}_min), 0)" for s in SECTOR_TIMES)).alias(
            "theoretical_best_lap"
        ),
        min_by("first_team", "first_team_at").alias("team"),
        F.expr(
            "sum(degradation_rate * lap_time_count) / sum(lap_time_count) AS degradation_rate_mean"
        ),
    )


def _lap_time_aggregates() -> list[Column]:
    return [
        avg("lap_time").alias("avg_lap_time"),
        F.min("lap_time").alias("best_lap_time"),
        F.max("lap_time").alias("worst_lap_time"),
        stddev_samp("lap_time").alias("lap_time_std"),
    ]
