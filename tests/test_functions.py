"""Tests for number, clock and date parsing and related column functions. Malformed inputs are synthetic."""

import re
import statistics
from datetime import datetime
from itertools import product

import pytest

from stintwise.functions import clocks
from stintwise.functions.numbers import parse_number, safe_divide, row_stddev
from stintwise.operators.weather import with_weather_impact
from tests.support import create_df, settings


def evaluate(spark, function, cases: dict, input_type: str = "string") -> dict:
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        return dict(
            create_df(spark, [(x,) for x in cases], f"x {input_type}")
            .select("x", function("x"))
            .collect()
        )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_finite_decimal_strings(spark, ansi):
    cases = {
        "12": 12.0,
        " 91.5 ": 91.5,
        "9.15e+01": 91.5,
        "+.5": 0.5,
        "3.": 3.0,
        "0": 0.0,
        "-1": -1.0,
        "1e308": 1e308,
    }
    cases |= dict.fromkeys(
        [
            None,
            "",
            " ",
            "nan",
            "inf",
            "-Infinity",
            "1d",
            "7f",
            "0x1p3",
            "1e999",
            "1e",
            ".",
            "--",
        ]
    )
    cases |= dict.fromkeys(
        ["1:31.408", "88,215", "1 2", "\t3", "3\n", "٣", "9" * 100_000 + "x"]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse_number, cases) == cases


def test_safe_divide_returns_null_instead_of_nan_or_infinity(spark):
    df = create_df(
        spark,
        [(3.0, -2.0), (1.0, 0.0), (0.0, 0.0), (None, 1.0), (1e300, 1e-300)],
        "a double, b double",
    )
    assert [row[0] for row in df.select(safe_divide("a", "b")).collect()] == [
        -1.5,
        None,
        None,
        None,
        None,
    ]


def test_row_stddev_ignores_nulls_and_requires_two_values(spark):
    rows = [
        (30.1, 41.7, 25.0),
        (None, 41.7, 25.0),
        (0.1, 0.1, 0.1),
        (5.0, None, None),
        (None, None, None),
    ]
    result = (
        create_df(spark, rows, "a double, b double, c double")
        .select(row_stddev(["a", "b", "c"]))
        .collect()
    )
    expected = [
        statistics.stdev(rows[0]),
        statistics.stdev(rows[1][1:]),
        0.0,
        None,
        None,
    ]
    assert [row[0] for row in result] == pytest.approx(expected)


def test_parse_clock_returns_total_seconds(spark):
    cases = {
        "0 days 01:02:03.456000": 3723.456,
        "2 days 00:00:01": 172801.0,
        "0 days 00:00:00.5": 0.5,
    }
    cases |= dict.fromkeys(
        [
            None,
            "",
            "NaT",
            " 0 days 01:02:03",
            "0 days 1:02:03",
            "0 days 01:02:03.1234567",
        ]
    )
    cases |= dict.fromkeys(["0 days 01:02:03\n", "9" * 400 + " days 00:00:00"])
    assert evaluate(spark, clocks.parse_clock, cases) == cases


def test_format_clock_omits_zero_fractional_seconds(spark):
    cases = {
        3_723_456_000: "0 days 01:02:03.456000",
        0: "0 days 00:00:00",
        90_061_000_001: "1 days 01:01:01.000001",
    }
    cases[None] = None
    assert evaluate(spark, clocks.format_clock, cases, "bigint") == cases


def test_parse_wall_time_rejects_invalid_timestamps_and_ignores_session_time_zone(
    spark,
):
    cases = {"2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30)}
    cases |= {"2024-02-29 23:59:59.12": datetime(2024, 2, 29, 23, 59, 59, 120000)}
    cases |= dict.fromkeys(
        [
            None,
            "NaT",
            "2023-02-30 14:05:09",
            "2023-03-12 24:00:00",
            "2023-03-12 23:59:60",
        ]
    )
    cases |= dict.fromkeys(
        [
            "2023-03-12",
            "2023-03-12T02:30:00",
            "2023-03-12 02:30:00Z",
            "0000-01-01 00:00:00",
        ]
    )
    assert evaluate(spark, clocks.parse_wall_time, cases) == cases


def test_format_wall_time_truncates_to_milliseconds(spark):
    cases = {
        datetime(2023, 3, 12, 2, 30): "2023-03-12 02:30:00.000",
        datetime(2022, 5, 1, 14, 3, 9, 120_000): "2022-05-01 14:03:09.120",
        datetime(1969, 12, 31, 23, 59, 59, 999_999): "1969-12-31 23:59:59.999",
        None: "NaT",
    }
    assert evaluate(spark, clocks.format_wall_time, cases, "timestamp_ntz") == cases


def test_day_to_epoch_returns_utc_midnight(spark):
    cases = {"1970-01-02": 86400, "2021-4-4": 1617494400, "2100-01-01": 4102444800}
    cases |= dict.fromkeys(
        [
            None,
            "",
            "TBC",
            "23/11/2021",
            "2022-02-21 14:00",
            "2023-02-30",
            " 2023-01-01",
            "2023-01",
        ]
    )
    assert evaluate(spark, clocks.day_to_epoch, cases) == cases


def test_weather_impact_for_each_formula_branch(spark):
    cases = {
        ("Plain", 25.5, 0.0, 8.5, 45.0): 0.255,
        ("Plain", 5.0, 0.0, 0.0, 80.0): 0.1,
        ("Plain", 35.0, -1.0, 0.0, 90.0): 0.075 + 0.1,
        ("Unlisted", 10.0, 0.5, 0.0, 60.0): 5.0,
        ("Harbour", 30.0, 2.0, 10.0, 60.0): (15 + 0.3) * 2,
    }
    schema = "circuit string, temperature double, precipitation double, wind_speed double, humidity double"
    circuits_df = create_df(
        spark,
        [("Plain", None), ("Harbour", 2.0)],
        "circuit string, weather_sensitivity double",
    )
    impacts = with_weather_impact(
        create_df(spark, list(cases), schema), circuits_df
    ).collect()
    assert {tuple(row[:5]): row.impact_per_lap for row in impacts} == pytest.approx(
        cases
    )


def test_parse_number_matches_decimal_regex_on_all_short_strings(spark):
    decimal_pattern = re.compile(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    )
    inputs = [
        "".join(chars)
        for length in range(5)
        for chars in product(" +-.07eEdfx,\t\n", repeat=length)
    ]
    cases = {
        text: float(text) if decimal_pattern.fullmatch(text) else None
        for text in inputs
    }
    assert evaluate(spark, parse_number, cases) == cases
