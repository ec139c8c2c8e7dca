"""Tyre degradation rates, in seconds of lap time lost per lap of tyre age.

Rates are computed before imputation. Imputed lap times would flatten the slope, and imputed pit times
would make every lap look like an in-lap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, count, count_distinct, expr

from stintwise.operators.cutoff import IS_REPRESENTATIVE, with_cutoff
from stintwise.operators.lookup import attach
from stintwise.operators.quantiles import Quantile, compute_exact_quantiles
from stintwise.operators.stints import get_stint_compounds, with_circuit
from stintwise.runtime import checkpoint
from stintwise.schema import RACE_KEYS, STINT_KEYS, TYRE_SET_KEYS

# The minimum number of laps needed to fit a slope, the fallback rate, and the range of plausible
# rates. Rates are in seconds per lap.
MIN_STINT_LAPS = 5
DEFAULT_RATE = 0.05
IS_PLAUSIBLE_RATE = "degradation_rate > -0.5 AND degradation_rate < 0.5"

DEGRADATION_COLUMNS = ["driver", "stint", "lap_time", "tyre_life", "pit_in_time"]


def stint_slopes(laps: DataFrame) -> DataFrame:
    """Compute the usable lap count and `degradation_rate` per stint.

    `laps` must have a `cutoff` column. The rate is null for stints with too few usable laps.
    """
    stints = _with_usable_age(laps).groupBy(*STINT_KEYS)
    return stints.agg(
        count("usable_age").alias("laps"),
        _degradation_slope().alias("degradation_rate"),
    )


def stint_degradation(laps: DataFrame) -> DataFrame:
    """Return the `degradation_rate` of each stint that has enough usable laps."""
    return stint_slopes(with_cutoff(laps)).filter(f"laps >= {MIN_STINT_LAPS}")


def tyre_set_rates(laps: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute a degradation rate per tyre set, including sets with null keys. `laps` must have a `cutoff` column.

    `rate_source` records the first available source: the set's 'stint', the lap-weighted mean for its
    'compound' in that race, or the 'default'. Any `extra_aggs` are computed per set in the same pass.
    """
    # Grouping sets compute per-stint slopes and per-tyre-set weights in a single pass.
    aggregated = (
        _with_usable_age(laps)
        .groupingSets([STINT_KEYS, TYRE_SET_KEYS], *TYRE_SET_KEYS)
        .agg(
            expr("grouping(compound) = 1 AS is_whole_stint"),
            count("*").alias("laps"),
            expr(f"count_if({IS_REPRESENTATIVE}) AS representative_laps"),
            _degradation_slope().alias("slope"),
            *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
        )
    )
    stint_rate = expr("max(IF(is_whole_stint, slope, NULL))").over(
        Window.partitionBy(*STINT_KEYS)
    )
    tyre_sets = checkpoint(
        aggregated.withColumn("stint_rate", stint_rate).filter("NOT is_whole_stint")
    )

    compound_rates = (
        tyre_sets.filter("stint_rate IS NOT NULL AND compound IS NOT NULL")
        .groupBy(*RACE_KEYS, "compound")
        .agg(expr("sum(stint_rate * laps) / sum(laps) AS compound_rate"))
    )
    return attach(tyre_sets, compound_rates, [*RACE_KEYS, "compound"]).selectExpr(
        *TYRE_SET_KEYS,
        *extra_aggs,
        "representative_laps",
        f"coalesce(stint_rate, compound_rate, {DEFAULT_RATE}D) AS degradation_rate",
        """CASE WHEN stint_rate IS NOT NULL THEN 'stint'
                WHEN compound_rate IS NOT NULL THEN 'compound'
                ELSE 'default' END AS rate_source""",
    )


def with_degradation_rate(laps: DataFrame) -> DataFrame:
    """Add the tyre set's `degradation_rate` and `rate_source` to each lap."""
    return attach(
        laps,
        tyre_set_rates(with_cutoff(laps)).drop("representative_laps"),
        TYRE_SET_KEYS,
    )


def circuit_degradation(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Compute the mean and median of the plausible stint rates per circuit and compound."""
    keys = ["circuit", "compound"]
    plausible_stints = (
        stint_degradation(laps)
        .filter(IS_PLAUSIBLE_RATE)
        .join(get_stint_compounds(laps), STINT_KEYS)
    )
    stints = checkpoint(with_circuit(plausible_stints, races))
    means = stints.groupBy(*keys).agg(
        count("*").alias("stints"),
        count_distinct(*RACE_KEYS).alias("races"),
        avg("degradation_rate").alias("mean_rate"),
    )
    return means.join(
        compute_exact_quantiles(
            stints, keys, {"median_rate": Quantile("degradation_rate", 0.5)}
        ),
        keys,
    )


def _with_usable_age(laps: DataFrame) -> DataFrame:
    """Add `usable_age`: the tyre age for representative laps of a known stint, excluding in-laps; otherwise null."""
    is_usable = f"{IS_REPRESENTATIVE} AND pit_in_time IS NULL AND driver IS NOT NULL AND stint IS NOT NULL"
    return laps.withColumn("usable_age", expr(f"IF({is_usable}, tyre_life, NULL)"))


def _degradation_slope() -> Column:
    """Return the least-squares slope of lap time on usable age: null with too few laps, 0 if age is constant."""
    return expr(f"""CASE WHEN count(usable_age) < {MIN_STINT_LAPS} THEN NULL
                 WHEN min(usable_age) = max(usable_age) THEN 0D
                 ELSE regr_slope(lap_time, usable_age) END""")
