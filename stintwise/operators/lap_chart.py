"""Lap charts: the running order at the end of each lap of a race."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stintwise.functions.clocks import parse_clock
from stintwise.operators.deliveries import get_latest_laps
from stintwise.operators.running import lowest, total, with_running
from stintwise.runtime import checkpoint
from stintwise.schema import CAR_KEYS, LAP_KEYS, RACE_KEYS

_RACE_LAP_KEYS = [*RACE_KEYS, "lap_number"]


def build_lap_chart(laps: DataFrame) -> DataFrame:
    """Compute the running position, gaps to the leader and the car ahead, and places gained for each lap.

    Laps are deduplicated to their latest document, then dropped if the session time cannot be parsed.
    Missing laps are not imputed, so `places_gained` is null when the previous lap is missing.
    """
    latest = get_latest_laps(laps.select(*LAP_KEYS, "doc_id", "session_time"), "doc_id")
    timed_laps = latest.select(
        *LAP_KEYS, parse_clock("session_time").alias("session_seconds")
    ).dropna(subset="session_seconds")
    running_aggregates = {
        "position": total(lit(1)),
        "leader": lowest("session_seconds"),
    }
    ranked = checkpoint(
        with_running(
            timed_laps,
            _RACE_LAP_KEYS,
            ["session_seconds", "driver"],
            **running_aggregates,
        )
    )
    # Self-join on unique keys, since a window would send all cars on a lap to a single task.
    car_ahead = ranked.selectExpr(
        *_RACE_LAP_KEYS, "position + 1 AS position", "session_seconds AS ahead"
    )
    previous_lap = ranked.selectExpr(
        *CAR_KEYS, "lap_number AS lap_before", "position AS position_before"
    )
    joined = ranked.join(car_ahead, [*_RACE_LAP_KEYS, "position"], "left").selectExpr(
        "*", "lap_number - 1 AS lap_before"
    )
    return joined.join(previous_lap, [*CAR_KEYS, "lap_before"], "left").selectExpr(
        *LAP_KEYS,
        "session_seconds",
        "int(position) AS running_position",
        "session_seconds - leader AS gap_to_leader",
        "session_seconds - ahead AS gap_to_ahead",
        "int(position_before - position) AS places_gained",
    )
