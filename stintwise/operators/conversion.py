"""Conversion of stored and downloaded laps to the schema used by all analyses.

In these "typed laps" every numeric field is a finite double or null, and durations are in seconds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, isnull, lit

from stintwise.functions.clocks import (
    day_to_epoch,
    micros_to_seconds,
    parse_clock,
    parse_wall_time,
)
from stintwise.functions.numbers import finite_or_null, parse_number
from stintwise.schema import NUMERIC_COLUMNS, FieldKind, get_columns_by_kind
from stintwise.validation import get_existing_columns


def cast_laps(documents: DataFrame) -> DataFrame:
    """Parse the numeric strings in stored laps. Blank and malformed values become null."""
    return documents.withColumns(
        {c: parse_number(c) for c in get_existing_columns(documents, NUMERIC_COLUMNS)}
    )


def cast_session_laps(laps: DataFrame) -> DataFrame:
    """Convert durations to seconds and non-finite numbers to null in downloaded laps."""
    durations = {
        c: micros_to_seconds(c)
        for c in get_existing_columns(laps, get_columns_by_kind(FieldKind.DURATION))
    }
    numbers = {
        c: finite_or_null(c)
        for c in get_existing_columns(laps, get_columns_by_kind(FieldKind.NUMBER))
    }
    return laps.withColumns(durations | numbers)


def coerce_numbers(documents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse `columns` as numbers and add `unreadable`, the count of non-blank values that failed to parse."""
    non_blank_count = " + ".join(
        f"int(coalesce(trim({column}), '') <> '')" for column in columns
    )
    parsed_count = " + ".join(f"int({column} IS NOT NULL)" for column in columns)
    parsed = documents.withColumns(
        {"unreadable": expr(non_blank_count)} | {c: parse_number(c) for c in columns}
    )
    return parsed.withColumn("unreadable", expr(f"unreadable - ({parsed_count})"))


def with_parsed_clocks(laps: DataFrame) -> DataFrame:
    """Parse the session time into `session_seconds` and the lap start time into `started_at`."""
    return laps.withColumns(
        {
            "session_seconds": parse_clock("session_time"),
            "started_at": parse_wall_time("lap_start_date"),
        }
    )


def race_day_epochs(races: DataFrame, fallback_epoch: int) -> DataFrame:
    """Convert each manually entered race date to epoch seconds, using `fallback_epoch` if parsing fails."""
    return races.withColumn("midnight", day_to_epoch("race_date")).select(
        "race_id",
        coalesce("midnight", lit(fallback_epoch)).alias("epoch_seconds"),
        isnull("midnight").alias("used_fallback"),
    )
