"""Pit stop detection and duration statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from stintwise.functions.numbers import round_seconds
from stintwise.operators.deliveries import get_latest_laps
from stintwise.operators.groups import get_top_n_per_group, filter_not_null
from stintwise.operators.lookup import attach
from stintwise.runtime import checkpoint
from stintwise.schema import CAR_KEYS, LAP_KEYS, PIT_TIMES, RACE_KEYS


def compute_same_lap_pit_stats(laps: DataFrame) -> DataFrame:
    """Compute each driver's pit stop statistics from laps that have both a pit entry and a pit exit.

    Most circuits record the exit on the next lap, so this misses stops. It also yields a negative
    duration when a car leaves and re-enters the pits within one lap. Use `pit_stops` for accurate stops.
    """
    stops = filter_not_null(laps, ["driver", *PIT_TIMES]).withColumn(
        "duration", expr("pit_out_time - pit_in_time")
    )
    return stops.groupBy("driver").agg(*_pit_stop_aggregates())


def pit_stops(laps: DataFrame) -> DataFrame:
    """Return every pit entry from the latest version of each lap, with its exit time and `duration` if known."""
    latest = get_latest_laps(laps.select("doc_id", *LAP_KEYS, *PIT_TIMES), "doc_id")
    pit_laps = checkpoint(latest.dropna(how="all", subset=PIT_TIMES).drop("doc_id"))
    entries = pit_laps.filter("pit_in_time IS NOT NULL").withColumn(
        "next_lap", expr("lap_number + 1")
    )
    exits = pit_laps.selectExpr(
        *CAR_KEYS, "lap_number AS next_lap", "pit_out_time AS next_pit_out_time"
    )
    return resolve_pit_exits(entries.join(exits, [*CAR_KEYS, "next_lap"], "left"))


def resolve_pit_exits(entries: DataFrame) -> DataFrame:
    """Match each pit entry to a later exit, preferring the same lap's exit over `next_pit_out_time`."""
    exit_time_sql = """CASE WHEN pit_out_time > pit_in_time THEN pit_out_time
                        WHEN next_pit_out_time > pit_in_time THEN next_pit_out_time END"""
    stops = entries.selectExpr(
        *LAP_KEYS, "pit_in_time", f"{exit_time_sql} AS pit_out_time"
    )
    return stops.withColumn("duration", expr("pit_out_time - pit_in_time"))


def rank_pit_drivers_by_season(
    stops: DataFrame, races: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` drivers with the shortest mean stop per season, given the output of `pit_stops`."""
    timed_stops = attach(
        stops.filter("duration IS NOT NULL"),
        races.select(*RACE_KEYS, "season"),
        RACE_KEYS,
        "inner",
    )
    stats = timed_stops.groupBy("season", "driver").agg(*_pit_stop_aggregates())
    stats = stats.withColumn(
        "avg_pit_stop_time", F.round(round_seconds("avg_pit_stop_time"), 6)
    )
    ranked = get_top_n_per_group(
        stats, ["season"], ["avg_pit_stop_time", "driver"], top_n
    )
    return ranked.select("season", "place", *stats.columns[1:])


def _pit_stop_aggregates() -> list[Column]:
    return [
        avg("duration").alias("avg_pit_stop_time"),
        F.min("duration").alias("best_pit_stop_time"),
        count("*").alias("pit_stop_count"),
    ]
