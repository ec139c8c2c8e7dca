"""Teams, ranks and recent form.

`drivers` and `teams` are small, manually maintained lookup tables. They have no broadcast hint: Spark
broadcasts them based on file size, and falls back to a shuffle join if they ever exceed the threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, expr, lit

from stintwise.operators.lookup import attach
from stintwise.operators.running import total, with_running
from stintwise.schema import RACE_KEYS, UNKNOWN
from stintwise.validation import get_existing_columns

# Rank for drivers who are unranked or missing from `drivers`, on a scale from 1 (best) to 10.
DEFAULT_DRIVER_RANK = 10
FORM_RACES = 5


def with_team_and_ranks(
    df: DataFrame, drivers: DataFrame, teams: DataFrame
) -> DataFrame:
    """Set `team` to the driver's current one, and add `team_performance` and `driver_performance`.

    The feed's team names go out of date, so they only count for unlisted drivers.
    """
    team_ranks = teams.selectExpr("team", "team_rank AS team_performance")
    joined = _with_current_team(df, drivers).join(team_ranks, "team", "left")
    return joined.withColumn(
        "driver_performance", coalesce("driver_rank", lit(DEFAULT_DRIVER_RANK))
    ).drop("driver_rank")


def with_team_form(df: DataFrame, drivers: DataFrame, teams: DataFrame) -> DataFrame:
    """Set the current `team` and add the mean and count of its recent finishing positions from `teams`."""
    team_form = teams.selectExpr(
        "team", "array_compact(last_5_races) AS finishes"
    ).selectExpr(
        "team",
        "array_size(finishes) AS races_counted",
        "try_divide(aggregate(finishes, 0D, (sum, finish) -> sum + finish), array_size(finishes))"
        " AS team_recent_performance",
    )
    return (
        _with_current_team(df, drivers)
        .drop("driver_rank")
        .join(team_form, "team", "left")
        .fillna({"races_counted": 0})
    )


def compute_recent_form(
    results: DataFrame, races: DataFrame, window_size: int = FORM_RACES
) -> DataFrame:
    """Compute the rolling mean of each team's best finish over its last `window_size` races, including the current one."""
    classified = results.filter("team IS NOT NULL AND finish_position IS NOT NULL")
    best_finishes = classified.groupBy("team", *RACE_KEYS).agg(
        F.min("finish_position").alias("best_position")
    )
    dated = attach(
        best_finishes,
        races.filter("starts_at IS NOT NULL").select(*RACE_KEYS, "starts_at"),
        RACE_KEYS,
        "inner",
    )
    numbered = with_running(
        dated, ["team"], ["starts_at", *RACE_KEYS], start=total(lit(1))
    )
    # A sliding window would process a team's entire history in one task. Instead, explode each
    # result into one row per rolling window that includes it.
    exploded = numbered.withColumn(
        "counts_for", expr(f"explode(sequence(start, start + {window_size - 1}))")
    )
    current_race_exprs = [
        expr(f"max(IF(counts_for = start, {c}, NULL)) AS {c}")
        for c in (*RACE_KEYS, "starts_at", "best_position")
    ]
    return (
        exploded.groupBy("team", "counts_for")
        .agg(
            *current_race_exprs,
            expr("int(count(*)) AS races_counted"),
            avg("best_position").alias("recent_form"),
        )
        .filter("race_id IS NOT NULL")
        .drop("counts_for")
    )


def _with_current_team(df: DataFrame, drivers: DataFrame) -> DataFrame:
    joined = df.join(
        drivers.selectExpr("driver", "team AS current_team", "driver_rank"),
        "driver",
        "left",
    )
    team = coalesce("current_team", *get_existing_columns(df, ["team"]), lit(UNKNOWN))
    return joined.withColumn("team", team).drop("current_team")
