"""Small edge-case input tables with far more data quality issues than real data.

All names and values are synthetic, including the deliberately corrupted ones.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stintwise.schema import (
    FLAG_COLUMNS,
    LAP_COLUMNS,
    MESSAGE_KEYS,
    NUMERIC_COLUMNS,
    TABLE_SCHEMAS,
    FieldKind,
    get_columns_by_kind,
)

# Daylight saving time starts in New York on this date: clocks skip from 02:00 to 03:00.
START_TIME = datetime(2023, 3, 12, 1, 50)
EDGE_CASE_NUMBERS = [
    None,
    "",
    "  ",
    "nan",
    "-inf",
    "1d",
    "7f",
    "0x1p3",
    "1e999",
    "1:31.4",
    "88,2",
    "\t3",
    "0",
    "-1",
    " 2.5 ",
]
EDGE_CASE_STRINGS = [
    None,
    None,
    "",
    " ",
    "nan",
    "aaa",
    " AAA",
    "Ünï",
    "𝔄",
    "￿",
    'say "x",\nthen \\ y',
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " \n",
    "null",
    "42",
    "ping",
    "[]",
    '[{"Driver": "AAA"}]',
    '{"Driver": "AA',
    "{} x",
    "{}{}",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
}


def write_table(
    path: Path, table_name: str, rows: list[dict], without: tuple[str, ...] = ()
) -> None:
    """Write one Parquet file with the table's schema, omitting the `without` columns. Missing fields become null."""
    fields = (field.split() for field in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in fields
            if column not in without
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` and return its path. Tables not provided are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def make_driver_laps(
    race_id: int, driver: str, n_laps: int = 16, seed: int = 0
) -> list[dict]:
    """Generate clean, typed laps for a two-stint run with tyre degradation of about 0.1 seconds per lap."""
    rng = random.Random(f"{race_id} {seed}")
    session_seconds = 3600.0
    rows = []
    base_lap_time = 80 + 7 * race_id % 20 + rng.random() * 3
    for lap_number in range(1, n_laps + 1):
        stint, tyre_life = (1, lap_number) if lap_number <= 8 else (2, lap_number - 8)
        lap_time = round(
            base_lap_time
            + 0.1 * tyre_life
            + rng.random() / 5
            + (20 if lap_number == 8 else 0),
            3,
        )
        sector_times = {
            f"sector{n}_time": round(lap_time * fraction, 3)
            for n, fraction in enumerate([0.3, 0.42, 0.28], 1)
        }
        row = dict.fromkeys(NUMERIC_COLUMNS, 250.0 + lap_number) | dict.fromkeys(
            FLAG_COLUMNS, lap_number % 3 == 0
        )
        row |= sector_times | {
            "race_id": race_id,
            "session_time": f"0 days 01:{lap_number:02d}:07.250000",
            "driver": driver,
            "driver_number": "7",
            "lap_time": lap_time,
            "lap_number": float(lap_number),
            "stint": float(stint),
            "pit_in_time": (
                round(session_seconds + lap_time - 2, 3) if lap_number == 8 else None
            ),
            "pit_out_time": (
                round(session_seconds + 18 + rng.random(), 3)
                if lap_number == 9
                else None
            ),
            "compound": "SOFT" if stint == 1 else "HARD",
            "tyre_life": float(tyre_life),
            "team": "Old Name" if seed % 2 else "Beta",
            "lap_start_date": f"{START_TIME + timedelta(seconds=75 * lap_number)}.120",
            "track_status": "1",
            "deleted_reason": "",
        }
        rows.append(row)
        session_seconds += lap_time
    return rows


def to_lap_documents(laps: list[dict]) -> list[dict]:
    """Convert laps to store documents, adding a `doc_id` and casting numeric values to strings."""
    return [
        lap
        | {"doc_id": doc_id}
        | {c: str(lap[c]) for c in NUMERIC_COLUMNS if lap.get(c) is not None}
        for doc_id, lap in enumerate(laps)
    ]


def as_message(offset: int, lap: dict) -> dict:
    """Convert a lap to a topic message with a JSON payload."""
    payload = json.dumps(
        {key: lap[column] for column, key in MESSAGE_KEYS.items() if column in lap}
    )
    return {
        "msg_offset": offset,
        "race_id": lap["race_id"],
        "sent_at": START_TIME,
        "payload": payload,
    }


def make_weather_response(
    temperature=20.0, humidity=50, wind=3.0, condition="Clouds", **overrides
) -> str:
    """Build the JSON response body of a weather report."""
    response = {
        "main": {"temp": temperature, "humidity": humidity, "pressure": 1000},
        "wind": {"speed": wind},
        "clouds": {"all": 40},
        "weather": [{"main": condition}],
    }
    return json.dumps(response | overrides)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all input tables. Race 1 has over a third of the laps, and race 99 is missing from `races`."""
    rng = random.Random(7)
    messages = [
        as_message(offset, lap)
        for offset, lap in enumerate(_make_dirty_laps(rng, [1, 2, 7]), -5)
    ]
    messages += [
        {
            "msg_offset": 10_000 + i,
            "race_id": 8,
            "sent_at": START_TIME,
            "payload": payload,
        }
        for i, payload in enumerate(
            [*MALFORMED_PAYLOADS, " {} ", '{"driver": "x", "Extra": {"Driver": [1]}}']
        )
    ]
    return {
        "lap_docs": to_lap_documents(_make_dirty_laps(rng, [1, 2, 6, 99])),
        "lap_messages": messages,
        "session_laps": _make_session_laps(rng),
        "races": _rows_to_dicts(
            "races",
            (1, 2023, "Côte 100% / Open", "R", "North", "2023-3-12", START_TIME, 16),
            (
                2,
                2023,
                "Côte 100% / Open",
                "R",
                "North",
                "2023-02-30",
                START_TIME + timedelta(days=400),
                None,
            ),
            (3, 2023, "", "R", "South", " 2023-03-12", None, 5),
            (4, 2023, "Sprint", "r", None, None, START_TIME, 0),
            (5, 2022, "Lone", "R", "Unlisted", "2024-02-29", START_TIME, 1),
            (
                6,
                2022,
                "Early",
                "S",
                "South",
                "2023-03-12 14:00",
                START_TIME - timedelta(days=9),
                40,
            ),
            (7, 2023, "Live", "R", "South", "12/03/2023", START_TIME, 30),
        ),
        "race_results": _rows_to_dicts(
            "race_results",
            *[
                (1, "BBB", "Beta", 1, 0.5),
                (1, "AAA", "Alpha", 1, 0.25),
                (1, "CCC", "Beta", 3, None),
            ],
            *[
                (1, "G1", None, 4, 7.0),
                (1, "G2", "", 10, 7.0),
                (1, "G3", "Beta", 11, 9.0),
                (1, "NEW", "Beta", 6, 8.0),
            ],
            *[
                (2, "NEW", "Alpha", 1, 0.0),
                (2, "AAA", "Alpha", 2, 1.0),
                (2, "BBB", "Beta", None, None),
            ],
            *[
                (race_id, "AAA", "Alpha", race_id % 9 + 1, 0.0)
                for race_id in (3, 4, 5, 6, 7, 99)
            ],
        ),
        "weather_reports": _make_weather_reports(),
        "weather_overrides": [
            {"race_id": 2, "precipitation": 2.0, "weather_condition": ""},
            {"race_id": 4, "temperature": -3.0, "humidity": 95.0},
            {"race_id": 99, "wind_speed": 30.0},
        ],
        "circuits": _rows_to_dicts(
            "circuits", ("North", 50.0, 6.0, 1.5), ("South", -37.0, 145.0, None)
        ),
        "teams": _rows_to_dicts(
            "teams",
            ("Alpha", 1, [1, None, 2, 2, 9, 4]),
            ("Beta", 4, [None]),
            ("", 9, []),
            ("aaa", 2, None),
        ),
        "drivers": _rows_to_dicts(
            "drivers",
            ("AAA", "Alpha", 1),
            ("BBB", "Beta", None),
            ("CCC", "Unlisted", 3),
        ),
    }


def _rows_to_dicts(table_name: str, *rows: tuple) -> list[dict]:
    columns = [field.split()[0] for field in TABLE_SCHEMAS[table_name].split(", ")]
    return [dict(zip(columns, row, strict=True)) for row in rows]


def _make_dirty_laps(rng: random.Random, race_ids: list[int]) -> list[dict]:
    laps = []
    for race_id in race_ids:
        drivers = [
            "AAA",
            "BBB",
            "CCC",
            *(f"G{n}" for n in range(14 if race_id == 1 else 1)),
        ]
        laps += [
            lap
            for seed, driver in enumerate(drivers)
            for lap in make_driver_laps(race_id, driver, seed=seed)
        ]
    laps = [
        dict(lap)
        for lap in laps
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 3]))
    ]
    for lap in laps:
        for column in rng.sample(LAP_COLUMNS, 2):
            edge_cases = (
                EDGE_CASE_NUMBERS
                if column in NUMERIC_COLUMNS
                else [None] if column in FLAG_COLUMNS else EDGE_CASE_STRINGS
            )
            lap[column] = rng.choice(edge_cases)
    laps += make_driver_laps(1, "TWIN2", seed=100) + make_driver_laps(
        1, "TWIN1", seed=100
    )
    laps += [
        lap | {"tyre_life": 0.1, "pit_out_time": 4400.0}
        for lap in make_driver_laps(2, "STUCK")
    ]
    laps += [
        lap | {"lap_time": 90.1}
        for lap in make_driver_laps(3, "AAA", 7) + make_driver_laps(3, "BBB", 3)
    ]
    laps += [{"race_id": 4}] * 3 + make_driver_laps(5, "AAA", 1)
    rng.shuffle(laps)
    return laps


def _make_session_laps(rng: random.Random) -> list[dict]:
    laps = [
        lap
        for race_id in (1, 2, 3, 4, 99)
        for lap in make_driver_laps(race_id, "AAA")
        + make_driver_laps(race_id, "NEW", seed=1)
    ]
    for lap in laps:
        lap |= {
            c: round(lap[c] * 1e6)
            for c in get_columns_by_kind(FieldKind.DURATION)
            if lap[c] is not None
        }
        lap["session_time"] = rng.choice(
            [0, 3_723_456_000, 7_200_000_000, 90_061_000_001]
        )
        lap["lap_start_date"] = START_TIME + timedelta(
            minutes=30, microseconds=rng.choice([0, 120_000, 999_999, 50])
        )
        lap[rng.choice(LAP_COLUMNS)] = None
        lap[rng.choice(get_columns_by_kind(FieldKind.NUMBER))] = float("nan")
        lap[rng.choice(get_columns_by_kind(FieldKind.TEXT))] = rng.choice(
            EDGE_CASE_STRINGS
        )
    return [*laps, *laps[:9], {"race_id": 5}]


def _make_weather_reports() -> list[dict]:
    hour = timedelta(hours=1)
    reports = [
        (
            "North",
            START_TIME - hour,
            200,
            make_weather_response(35.5, 90, rain={"1h": 0.4}),
        ),
        ("North", START_TIME, 200, make_weather_response(4, rain={"1h": 3})),
        (
            "North",
            START_TIME,
            200,
            make_weather_response(
                10, 80, rain={"3h": 3}, weather=[{"main": "Rain"}, 5]
            ),
        ),
        ("North", START_TIME, 503, make_weather_response()),
        (
            "North",
            START_TIME + hour,
            200,
            make_weather_response(30, rain={"1h": "0.5"}),
        ),
        ("North", START_TIME + 2 * hour, 200, make_weather_response("21")),
        (
            "South",
            START_TIME - hour,
            200,
            make_weather_response(rain="none", condition=""),
        ),
        ("South", START_TIME - 2 * hour, 200, make_weather_response(rain={"1h": -1})),
        ("South", START_TIME, 200, make_weather_response(condition=7)),
        ("South", START_TIME, 200, make_weather_response(weather=[])),
        ("South", START_TIME, 200, make_weather_response(weather={"main": "Rain"})),
        ("South", START_TIME, 200, make_weather_response(None)),
        ("South", START_TIME, 200, make_weather_response(clouds=[1, {"all": 3}])),
        ("South", START_TIME, 200, make_weather_response() + "}"),
        ("South", START_TIME, 200, make_weather_response()[:-9]),
        ("South", START_TIME, None, None),
        ("Unlisted", START_TIME - hour, 200, make_weather_response(wind=12.0)),
    ]
    rows = _rows_to_dicts(
        "weather_reports",
        *((report_id, *report) for report_id, report in enumerate(reports)),
    )
    return rows + rows[:4]
