"""Fuzz test of weather parsing against a pure Python reference, using synthetic malformed responses."""

import json
import random

from stintwise.functions.weather import DEFAULT_WEATHER
from stintwise.operators.weather import flatten_reports
from stintwise.schema import TABLE_SCHEMAS
from tests.odd_tables import START_TIME, make_weather_response
from tests.support import create_df

EDGE_CASE_VALUES = [
    None,
    True,
    7,
    2.5,
    "",
    "7",
    "NaN",
    [],
    [1, {"main": "Fog", "temp": 1}],
    {},
    {"speed": 9, "all": [3]},
]


def fuzz_json(value, rng: random.Random):
    """Return `value` with its keys shuffled and random nodes replaced by edge-case values."""
    if rng.random() < 0.07:
        return rng.choice(EDGE_CASE_VALUES)
    if isinstance(value, dict):
        return {
            key: fuzz_json(value[key], rng)
            for key in rng.sample(list(value), len(value))
        }
    return (
        [fuzz_json(item, rng) for item in value] if isinstance(value, list) else value
    )


def get_typed_value(value, path: tuple, *types: type):
    for key in path:
        try:
            value = value[key]
        except (LookupError, TypeError):
            return None
    return value if type(value) in types else None


def expected_record(response) -> tuple:
    paths = [
        ("main", "temp"),
        ("main", "humidity"),
        ("main", "pressure"),
        ("wind", "speed"),
        ("clouds", "all"),
    ]
    record = [get_typed_value(response, path, int, float) for path in paths]
    record += [
        get_typed_value(response, ("rain", "1h"), int, float) or 0,
        get_typed_value(response, ("weather", 0, "main"), str),
    ]
    return (*DEFAULT_WEATHER.values(), True) if None in record else (*record, False)


def test_response_is_fully_parsed_or_replaced_with_defaults(spark):
    rng = random.Random(8)
    valid_response = json.loads(
        make_weather_response(
            23.5, rain={"1h": 0.4}, weather=[{"main": "Rain"}, {"main": "Haze"}]
        )
    )
    responses = [fuzz_json(valid_response, rng) for _ in range(3_000)]
    rows = [
        (report_id, "North", START_TIME, 200, json.dumps(response))
        for report_id, response in enumerate(responses)
    ]
    actual = flatten_reports(
        create_df(spark, rows, TABLE_SCHEMAS["weather_reports"])
    ).collect()

    assert 0.2 < sum(row.is_default for row in actual) / len(responses) < 0.8
    assert [
        responses[row.report_id]
        for row in actual
        if row[3:] != expected_record(responses[row.report_id])
    ] == []
