"""Pit stop strategy optimisation, trading off tyre degradation against pit lane time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stintwise.operators.quantiles import Quantile, compute_exact_quantiles
from stintwise.operators.stints import with_circuit


def compute_optimal_stop_plans(
    circuit_rates: DataFrame, stops: DataFrame, races: DataFrame
) -> DataFrame:
    """Compute the number of stops that minimises time loss for each circuit, race distance and compound.

    `circuit_rates` is the output of `circuit_degradation`, and `stops` is the output of `pit_stops`. A race of
    N laps in s equal stints loses (s - 1) * pit_time in the pits and rate * N * (N / s - 1) / 2 to degradation.
    The loss is convex in s, so the optimal integer s is the floor or ceiling of N * sqrt(rate / (2 * pit_time)).
    `measured_stints` is the sample size behind the rate and indicates how reliable the plan is.
    """
    timed_stops = with_circuit(stops.filter("duration IS NOT NULL"), races)
    pit_times = compute_exact_quantiles(
        timed_stops, ["circuit"], {"pit_time": Quantile("duration", 0.5)}
    )
    distances = (
        races.filter("total_laps > 0").select("circuit", "total_laps").distinct()
    )
    scenarios = circuit_rates.selectExpr(
        "circuit",
        "compound",
        "greatest(median_rate, 0) AS rate",
        "stints AS measured_stints",
    )
    scenarios = scenarios.join(pit_times, "circuit").join(distances, "circuit")

    def build_plan_sql(rounding_fn: str) -> str:
        stints_sql = f"least(greatest({rounding_fn}(total_laps * sqrt(rate / (2 * pit_time))), 1), total_laps)"
        loss_sql = f"({stints_sql} - 1) * pit_time + rate * total_laps * (total_laps / {stints_sql} - 1) / 2"
        return f"struct({loss_sql} AS time_lost, {stints_sql} AS stints)"

    return scenarios.withColumn(
        "best", expr(f"least({build_plan_sql('floor')}, {build_plan_sql('ceil')})")
    ).selectExpr(
        "circuit",
        "total_laps",
        "compound",
        "rate AS degradation_rate",
        "measured_stints",
        "pit_time",
        "int(best.stints - 1) AS stops",
        "total_laps / best.stints AS stint_laps",
        "best.time_lost",
    )
