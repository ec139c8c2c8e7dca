"""Per-race lap time cutoffs for filtering out laps slowed by pit stops, safety cars and stoppages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, percentile_approx

from stintwise.operators.lookup import attach
from stintwise.operators.quantiles import (
    SKETCH_ACCURACY,
    Quantile,
    compute_exact_quantiles,
)
from stintwise.schema import RACE_KEYS

# A lap is representative if it is strictly faster than this quantile of its race's lap times.
CUTOFF_QUANTILE = 0.95
CUTOFF = {"cutoff": Quantile("lap_time", CUTOFF_QUANTILE)}
IS_REPRESENTATIVE = "lap_time < cutoff"


def race_cutoffs(laps: DataFrame, weight: str = "1L") -> DataFrame:
    """Compute the exact `cutoff` per race, weighting rows by `weight`. It is null for races with no timed laps."""
    return compute_exact_quantiles(laps, RACE_KEYS, CUTOFF, weight)


def with_cutoff(laps: DataFrame) -> DataFrame:
    """Add the race's `cutoff` to each lap."""
    return attach(laps, race_cutoffs(laps), RACE_KEYS)


def filter_representative_laps(laps: DataFrame) -> DataFrame:
    """Return the laps with a lap time below their race's `cutoff`."""
    return with_cutoff(laps).filter(IS_REPRESENTATIVE)


def estimate_cutoffs(laps: DataFrame) -> DataFrame:
    """Compute an approximate cutoff per race, with the exact count and mean of the lap times below it."""
    timed_laps = laps.filter("lap_time IS NOT NULL")
    approx_cutoff = percentile_approx(
        "lap_time", CUTOFF_QUANTILE, SKETCH_ACCURACY
    ).alias("cutoff")
    return (
        attach(timed_laps, timed_laps.groupBy(*RACE_KEYS).agg(approx_cutoff), RACE_KEYS)
        .groupBy(*RACE_KEYS)
        .agg(
            count("*").alias("timed_laps"),
            F.max("cutoff").alias("cutoff"),
            expr(f"count_if({IS_REPRESENTATIVE}) AS kept_laps"),
            expr(
                f"avg(lap_time) FILTER (WHERE {IS_REPRESENTATIVE}) AS kept_avg_lap_time"
            ),
        )
    )
