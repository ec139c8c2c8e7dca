"""Archive of downloaded laps, partitioned by season, event and session to allow partition pruning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, left, lit, lower, regexp_replace

from stintwise.operators.lookup import attach
from stintwise.schema import RACE_KEYS, TABLE_SCHEMAS

ARCHIVE_PARTITION_COLUMNS = ["season", "event", "session"]

_SCHEMA = (
    f"{TABLE_SCHEMAS['session_laps']}, event_name string, session_code string, "
    "season int, event string, session string"
)


def with_archive_partitions(sessions: DataFrame, races: DataFrame) -> DataFrame:
    """Add race metadata and `ARCHIVE_PARTITION_COLUMNS` to each lap. They are null if the race is not in `races`."""
    joined_df = attach(
        sessions,
        races.select(*RACE_KEYS, "season", "event_name", "session_code"),
        RACE_KEYS,
    )
    return joined_df.withColumns(
        {
            "event": _to_partition_value(col("event_name")),
            "session": _to_partition_value(col("session_code")),
        }
    )


def load_sessions(
    spark: SparkSession,
    path: str,
    season: int,
    session_code: str,
    event: str | None = None,
) -> DataFrame:
    """Read the archived laps for a season and session code, optionally filtered to one event."""
    laps = spark.read.schema(_SCHEMA).parquet(path).filter(col("season") == season)
    laps = laps.filter(_matches_partition("session", "session_code", session_code))
    if event is not None:
        laps = laps.filter(_matches_partition("event", "event_name", event))
    return laps.drop("event", "session")


def _to_partition_value(name: Column) -> Column:
    """Convert `name` to a short, filesystem-safe slug. The original value stays in its own column."""
    return left(regexp_replace(lower(name), "[^a-z0-9]+|^$", "-"), lit(80))


def _matches_partition(partition_column: str, source_column: str, value: str) -> Column:
    return (col(partition_column) == _to_partition_value(lit(value))) & (
        col(source_column) == value
    )
