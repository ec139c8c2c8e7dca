"""Lap cleaning: impute missing values and add team, sector, stint and tyre features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from stintwise.functions.numbers import safe_divide, row_stddev
from stintwise.operators.cutoff import CUTOFF
from stintwise.operators.degradation import (
    DEFAULT_RATE,
    DEGRADATION_COLUMNS,
    tyre_set_rates,
)
from stintwise.operators.imputation import RaceImputer, fill_gaps
from stintwise.operators.lookup import attach
from stintwise.operators.stints import (
    STINT_FEATURES,
    compute_stint_stats,
    with_stint_features,
)
from stintwise.operators.teams import with_team_and_ranks
from stintwise.schema import (
    RACE_KEYS,
    SECTOR_RATIOS,
    SECTOR_TIMES,
    STINT_KEYS,
    TYRE_SET_KEYS,
)
from stintwise.validation import require_columns

# The original lap time, kept alongside the imputed `lap_time`. Models train only on measured times.
MEASURED_LAP_TIME = "measured_lap_time"

_STINT_SOURCE_COLUMNS = {*STINT_KEYS, "lap_number", "lap_time"}
_TYRE_SOURCE_COLUMNS = {*_STINT_SOURCE_COLUMNS, *TYRE_SET_KEYS, *DEGRADATION_COLUMNS}


def with_sector_features(laps: DataFrame) -> DataFrame:
    """Add `avg_speed`, sector time ratios and `sector_consistency` when their source columns are present."""
    features = {}
    if "distance" in laps.columns:
        features["avg_speed"] = safe_divide("distance", "lap_time")
    if set(SECTOR_TIMES) <= set(laps.columns):
        features |= {
            name: safe_divide(sector, "lap_time")
            for name, sector in zip(SECTOR_RATIOS, SECTOR_TIMES)
        }
        features["sector_consistency"] = row_stddev(SECTOR_TIMES)
    return laps.withColumns(features)


def impute_laps(laps: DataFrame) -> DataFrame:
    """Impute missing values in all columns of typed laps, keeping the original time in `measured_lap_time`."""
    return fill_gaps(_with_measured_time(laps)).drop("filled")


def build_lap_features(laps: DataFrame) -> DataFrame:
    """Impute laps and add sector and stint features. These cleaning steps need no other tables."""
    enriched = with_sector_features(impute_laps(laps))
    return (
        with_stint_features(enriched)
        if _STINT_SOURCE_COLUMNS <= set(laps.columns)
        else enriched
    )


def clean(laps: DataFrame, drivers: DataFrame, teams: DataFrame) -> DataFrame:
    """Build the clean lap table from typed laps, skipping features whose source columns are missing."""
    require_columns(laps, [*RACE_KEYS, "driver", "lap_time"], "the lap table")
    if _TYRE_SOURCE_COLUMNS <= set(laps.columns):
        enriched = _build_lap_features_with_rates(laps)
    else:
        enriched = build_lap_features(laps).withColumn(
            "degradation_rate", lit(DEFAULT_RATE)
        )
    return with_team_and_ranks(enriched, drivers, teams)


def _with_measured_time(laps: DataFrame) -> DataFrame:
    require_columns(laps, [*RACE_KEYS, "lap_time"], "the lap table")
    return laps.withColumn(MEASURED_LAP_TIME, col("lap_time"))


def _build_lap_features_with_rates(laps: DataFrame) -> DataFrame:
    """Build the same features as `build_lap_features`, plus `degradation_rate`.

    Rates join on a lap's original keys, stint features on its imputed keys, and imputation values on
    its race. All three are resolved per tyre set first, so the wide lap table is shuffled at most once.
    """
    imputer = RaceImputer(laps, further=CUTOFF)
    with_race_stats = imputer.lookup.attach(laps)
    rates = tyre_set_rates(with_race_stats)
    imputed = imputer.apply(
        rates.select(
            *STINT_KEYS, struct(*TYRE_SET_KEYS).alias("own_key"), "degradation_rate"
        )
    )
    stint_stats = compute_stint_stats(imputer.apply(with_race_stats))
    per_set = imputed.join(stint_stats, STINT_KEYS, "left").select(
        "own_key.*", *STINT_FEATURES, "degradation_rate"
    )
    if not imputer.lookup.fits_broadcast:
        per_set = imputer.lookup.attach(per_set)
    return with_sector_features(
        imputer.apply(attach(_with_measured_time(laps), per_set, TYRE_SET_KEYS)).drop(
            "filled"
        )
    )
