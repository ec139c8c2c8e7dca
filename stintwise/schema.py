"""Lap field definitions, key columns, and input table schemas."""

from enum import Enum
from typing import NamedTuple


class FieldKind(Enum):
    """The logical type of a lap field, which determines how it is cast, serialized and imputed."""

    CLOCK = "clock"
    DATE = "date"
    DURATION = "duration"
    FLAG = "flag"
    NUMBER = "number"
    TEXT = "text"


class LapField(NamedTuple):
    column: str
    message_key: str
    kind: FieldKind


# Timing feed fields, in the order the feed sends them.
LAP_FIELDS = (
    LapField("session_time", "Time", FieldKind.CLOCK),
    LapField("driver", "Driver", FieldKind.TEXT),
    LapField("driver_number", "DriverNumber", FieldKind.TEXT),
    LapField("lap_time", "LapTime", FieldKind.DURATION),
    LapField("lap_number", "LapNumber", FieldKind.NUMBER),
    LapField("stint", "Stint", FieldKind.NUMBER),
    LapField("pit_out_time", "PitOutTime", FieldKind.DURATION),
    LapField("pit_in_time", "PitInTime", FieldKind.DURATION),
    LapField("sector1_time", "Sector1Time", FieldKind.DURATION),
    LapField("sector2_time", "Sector2Time", FieldKind.DURATION),
    LapField("sector3_time", "Sector3Time", FieldKind.DURATION),
    LapField("sector1_session_time", "Sector1SessionTime", FieldKind.DURATION),
    LapField("sector2_session_time", "Sector2SessionTime", FieldKind.DURATION),
    LapField("sector3_session_time", "Sector3SessionTime", FieldKind.DURATION),
    LapField("speed_i1", "SpeedI1", FieldKind.NUMBER),
    LapField("speed_i2", "SpeedI2", FieldKind.NUMBER),
    LapField("speed_fl", "SpeedFL", FieldKind.NUMBER),
    LapField("speed_st", "SpeedST", FieldKind.NUMBER),
    LapField("is_personal_best", "IsPersonalBest", FieldKind.FLAG),
    LapField("compound", "Compound", FieldKind.TEXT),
    LapField("tyre_life", "TyreLife", FieldKind.NUMBER),
    LapField("fresh_tyre", "FreshTyre", FieldKind.FLAG),
    LapField("team", "Team", FieldKind.TEXT),
    LapField("lap_start_time", "LapStartTime", FieldKind.DURATION),
    LapField("lap_start_date", "LapStartDate", FieldKind.DATE),
    LapField("track_status", "TrackStatus", FieldKind.TEXT),
    LapField("track_position", "Position", FieldKind.NUMBER),
    LapField("deleted", "Deleted", FieldKind.FLAG),
    LapField("deleted_reason", "DeletedReason", FieldKind.TEXT),
    LapField("is_inferred", "IsInferred", FieldKind.FLAG),
    LapField("is_accurate", "IsAccurate", FieldKind.FLAG),
    LapField("distance", "Distance", FieldKind.NUMBER),
)


def get_columns_by_kind(*kinds: FieldKind) -> list[str]:
    """Return the lap columns of the given kinds, in feed order."""
    return [field.column for field in LAP_FIELDS if field.kind in kinds]


LAP_COLUMNS = get_columns_by_kind(*FieldKind)
NUMERIC_COLUMNS = get_columns_by_kind(FieldKind.DURATION, FieldKind.NUMBER)
TEXT_COLUMNS = get_columns_by_kind(FieldKind.TEXT, FieldKind.CLOCK, FieldKind.DATE)
FLAG_COLUMNS = get_columns_by_kind(FieldKind.FLAG)
MESSAGE_KEYS = {field.column: field.message_key for field in LAP_FIELDS}

PIT_TIMES = ["pit_in_time", "pit_out_time"]
SECTOR_TIMES = ["sector1_time", "sector2_time", "sector3_time"]
SECTOR_RATIOS = ["sector1_ratio", "sector2_ratio", "sector3_ratio"]

# Placeholder for a team, compound or other text value that cannot be derived from the data.
UNKNOWN = "Unknown"
# Default race ID for laps that reach Kafka or MongoDB without one, e.g. from a single-race feed.
UNKNOWN_RACE_ID = 0

RACE_KEYS = ["race_id"]
CAR_KEYS = [*RACE_KEYS, "driver"]
LAP_KEYS = [*CAR_KEYS, "lap_number"]
STINT_KEYS = [*CAR_KEYS, "stint"]
# The feed can report several compounds within one stint; each is treated as a separate tyre set.
TYRE_SET_KEYS = [*STINT_KEYS, "compound"]

# Lap columns required by each analysis.
REQUIRED_COLUMNS = {
    "lap_time_model": ["lap_time"],
    "race_order": ["driver", "lap_number", "lap_time", "stint"],
    "stint_degradation": ["driver", "lap_number", "lap_time", "stint", "compound"],
    "pit_strategy": [
        "driver",
        "lap_number",
        "lap_time",
        "stint",
        "compound",
        *PIT_TIMES,
    ],
}

# Downloaded sessions are typed, with clock times and durations in microseconds.
_SESSION_TYPES = {
    FieldKind.CLOCK: "bigint",
    FieldKind.DATE: "timestamp_ntz",
    FieldKind.DURATION: "bigint",
    FieldKind.FLAG: "boolean",
    FieldKind.NUMBER: "double",
    FieldKind.TEXT: "string",
}
_SESSION_FIELDS = ", ".join(
    f"{field.column} {_SESSION_TYPES[field.kind]}" for field in LAP_FIELDS
)
# The store keeps flags as booleans and all other values as raw strings.
STORED_TYPES = {
    column: "boolean" if column in FLAG_COLUMNS else "string" for column in LAP_COLUMNS
}
_STORED_FIELDS = ", ".join(
    f"{column} {stored_type}" for column, stored_type in STORED_TYPES.items()
)

TABLE_SCHEMAS = {
    "session_laps": f"race_id bigint, {_SESSION_FIELDS}",
    "lap_messages": "msg_offset bigint, race_id bigint, sent_at timestamp_ntz, payload string",
    "lap_docs": f"doc_id bigint, race_id bigint, {_STORED_FIELDS}",
    "races": (
        "race_id bigint, season int, event_name string, session_code string, circuit string, "
        "race_date string, starts_at timestamp_ntz, total_laps int"
    ),
    "race_results": "race_id bigint, driver string, team string, finish_position int, gap_seconds double",
    "weather_reports": (
        "report_id bigint, circuit string, observed_at timestamp_ntz, http_status int, body string"
    ),
    "weather_overrides": (
        "race_id bigint, temperature double, humidity double, wind_speed double, "
        "precipitation double, weather_condition string"
    ),
    "circuits": "circuit string, latitude double, longitude double, weather_sensitivity double",
    "teams": "team string, team_rank int, last_5_races array<int>",
    "drivers": "driver string, team string, driver_rank int",
}
