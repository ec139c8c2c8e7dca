"""Pre-race forecasts based on each driver's historical pace."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, isnotnull, lit

from stintwise.functions.numbers import round_seconds
from stintwise.operators.cutoff import filter_representative_laps
from stintwise.operators.lookup import LookupTable, attach
from stintwise.operators.quantiles import Quantile, compute_exact_quantiles
from stintwise.operators.running import total, with_running
from stintwise.operators.teams import FORM_RACES
from stintwise.runtime import checkpoint
from stintwise.schema import CAR_KEYS, RACE_KEYS


def compute_relative_paces(laps: DataFrame) -> DataFrame:
    """Divide each car's mean representative lap time by the median across all cars in its race.

    Races without a positive median are excluded.
    """
    representative_laps = filter_representative_laps(laps).filter("driver IS NOT NULL")
    car_paces = checkpoint(
        representative_laps.groupBy(*CAR_KEYS).agg(avg("lap_time").alias("pace"))
    )
    medians = compute_exact_quantiles(
        car_paces, RACE_KEYS, {"median_pace": Quantile("pace", 0.5)}
    ).filter("median_pace > 0")
    return attach(car_paces, medians, RACE_KEYS, "inner").selectExpr(
        *CAR_KEYS, "pace / median_pace AS relative_pace"
    )


def rank_by_historical_pace(
    entries: DataFrame, paces: DataFrame, races: DataFrame, lookback: int = FORM_RACES
) -> DataFrame:
    """Rank each race's `entries` by the driver's mean relative pace over their last `lookback` races.

    `paces` is the output of `compute_relative_paces`. Races without a start time are excluded. Only races
    that started strictly earlier count as history, and drivers with no history rank last.
    """
    start_times = LookupTable(
        races.filter("starts_at IS NOT NULL").select(*RACE_KEYS, "starts_at"), RACE_KEYS
    )
    events = start_times.attach(
        entries.unionByName(paces, allowMissingColumns=True), "inner"
    )
    events = events.withColumn("is_result", isnotnull("relative_pace"))
    # On equal start times, entries sort before results to prevent leakage from the same or a simultaneous race.
    result_count = total(col("is_result").cast("int"))
    events = checkpoint(
        with_running(
            events,
            ["driver"],
            ["starts_at", "is_result", *RACE_KEYS],
            results=result_count,
        )
    )

    window_ids_sql = f"explode(sequence(results, results + {lookback - 1})) AS results"
    exploded_paces = events.filter("is_result").selectExpr(
        "driver", "relative_pace", window_ids_sql
    )
    rolling_pace = exploded_paces.groupBy("driver", "results").agg(
        avg("relative_pace").alias("expected_pace")
    )
    expected = attach(
        events.filter("NOT is_result"), rolling_pace, ["driver", "results"]
    )
    ranked = with_running(
        expected,
        RACE_KEYS,
        [round_seconds("expected_pace").asc_nulls_last(), "driver"],
        place=total(lit(1)),
    )
    forecast_exprs = [
        f"int(least(results, {lookback})) AS races_counted",
        "expected_pace",
        "int(place) AS predicted_position",
    ]
    return ranked.selectExpr(
        *CAR_KEYS, *forecast_exprs, *entries.drop(*CAR_KEYS).columns
    )
