"""Tests against two small synthetic races with hand-calculated results.

A is one second per lap faster than B in both races, and B is one second faster than C in the first. Only pace
contributes to race time, and the distance is 10 laps. Z drives only two slow laps, with a pit stop between them.
"""

import math
from datetime import timedelta

import pytest

from stintwise.operators.planning import compute_optimal_stop_plans
from stintwise.plans import forecast, strategy, weather
from tests.odd_tables import START_TIME, to_lap_documents, write_tables
from tests.support import assert_same_rows, create_df
from tests.test_reports import read_csv

BASE_LAP_TIMES = {1: {"A": 90, "B": 91, "C": 92}, 2: {"A": 80, "B": 81}}
# Race 1 ends in a tie for first place. X, who wins race 2, has no laps.
RACE_RESULTS = {
    1: {"B": (1, 0), "C": (1, 0), "A": (3, 5), "X": (4, 9)},
    2: {"X": (1, 0), "B": (2, 1), "A": (3, 2)},
}


def make_race_laps(race_id):
    steady_laps = [
        {
            "driver": driver,
            "lap_number": n,
            "tyre_life": n,
            "lap_time": pace,
            "session_time": format_duration(n * pace),
        }
        for driver, pace in BASE_LAP_TIMES[race_id].items()
        for n in range(1, 7)
    ]
    base_slow_lap = {"driver": "Z", "lap_time": 200}
    slow_laps = [
        base_slow_lap
        | {
            "lap_number": 1,
            "pit_in_time": 100,
            "compound": "HARD",
            "session_time": format_duration(5),
        },
        base_slow_lap
        | {
            "lap_number": 2,
            "pit_out_time": 120,
            "stint": 2,
            "session_time": format_duration(205),
        },
    ]
    untimed_laps = [{"driver": "A", "lap_number": 7}] * (race_id == 2)
    return [
        {"race_id": race_id, "stint": 1, "compound": "SOFT"} | lap
        for lap in steady_laps + slow_laps + untimed_laps
    ]


def format_duration(seconds):
    return f"0 days 00:{seconds // 60:02d}:{seconds % 60:02d}"


@pytest.fixture(scope="module")
def season(tmp_path_factory):
    races = [
        {
            "race_id": n,
            "season": 2020 + n,
            "circuit": circuit,
            "total_laps": 10,
            "starts_at": START_TIME + timedelta(n),
        }
        for n, circuit in [(1, "North"), (2, "South")]
    ]
    return write_tables(
        tmp_path_factory.mktemp("season"),
        lap_docs=to_lap_documents(make_race_laps(1) + make_race_laps(2)),
        races=races,
        race_results=[
            {
                "race_id": race_id,
                "driver": driver,
                "finish_position": position,
                "gap_seconds": gap,
            }
            for race_id, results in RACE_RESULTS.items()
            for driver, (position, gap) in results.items()
        ],
        weather_overrides=[
            {"race_id": n, "wind_speed": 0, "weather_condition": "Calm"}
            for n in BASE_LAP_TIMES
        ],
        teams=[{"team": "Best", "team_rank": 1}],
        drivers=[
            {"driver": driver, "team": "Best", "driver_rank": 1} for driver in "ABC"
        ],
    )


EXPECTED_ROWS = {
    forecast.race_results_overlay: [
        *[
            (1, "B", 910.0, True, 1, 0.0),
            (1, "C", 910.0, True, 2, 0.0),
            (1, "A", 915.0, True, 3, 5.0),
        ],
        *[(2, "A", 800.0, False, 1, 0.0), (2, "B", 810.0, False, 2, 10.0)],
    ],
    forecast.prediction_accuracy: [(1, 4, 3, 0, 0.0), (2, 3, 2, 1, 100 / 3)],
    forecast.forecast_position_errors: [(1, 3, 5 / 3, 5 / 3), (2, 2, 1.0, 1.0)],
    # The ratings are one second apart and sum to 0 over the five starts.
    forecast.driver_pace_rating: [("A", 2, -0.8), ("B", 2, 0.2), ("C", 1, 1.2)],
    forecast.prerace_forecast: [
        *[
            (1, "A", 0, None, 1, 3),
            (1, "B", 0, None, 2, 1),
            (1, "C", 0, None, 3, 1),
            (1, "X", 0, None, 4, 4),
        ],
        *[(2, "A", 1, 90 / 91, 1, 3), (2, "B", 1, 1.0, 2, 2), (2, "X", 0, None, 3, 1)],
    ],
    strategy.tyre_strategies: [
        *[("North", "SOFT", 3, 3, 2, 5 / 3), ("North", "HARD>SOFT", 1, 0, 0, None)],
        *[("South", "SOFT", 2, 2, 0, 2.5), ("South", "HARD>SOFT", 1, 0, 0, None)],
    ],
    strategy.pit_stop_plan: [
        ("North", 10, "SOFT", 0.0, 3, 20.0, 0, 10.0, 0.0),
        ("South", 10, "SOFT", 0.0, 2, 20.0, 0, 10.0, 0.0),
    ],
    weather.pace_by_weather: [
        ("North", "Calm", 1, 18, 91.0, 91.0, 0.0),
        ("South", "Calm", 1, 12, 80.5, 80.5, 0.0),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_ROWS)
def test_job_returns_expected_rows(spark, season, job):
    assert_same_rows(job(spark, season).collect(), EXPECTED_ROWS[job])


def test_legacy_forecast_includes_imputed_lap_and_writes_csv(spark, season, tmp_path):
    ranked_df = forecast.race_prediction_legacy(spark, season, output_dir=str(tmp_path))
    # A's seventh lap time is imputed with the median, 81.
    race_time = 10 * 561 / 7 + 3 * math.sqrt(1 / 7)
    expected = [
        (2, "A", 7, 561 / 7, 80.0, race_time, 1, 0.0),
        (2, "B", 6, 81.0, 81.0, 810.0, 2, 810 - race_time),
    ]
    assert_same_rows(ranked_df.filter("race_id = 2").collect(), expected)
    csv_rows = read_csv(tmp_path / "forecast/legacy_order_csv")
    assert sorted(
        row["race_id"] + row["predicted_position"] + row["driver"] for row in csv_rows
    ) == ("11B 12C 13A 21A 22B".split())


def test_gap_model_trains_on_earlier_season_only(spark, season, tmp_path):
    # After mean-centring, race 1 has base times of -10, 0 and 10, and gaps of 10/3, -5/3 and -5/3.
    weight = (-50 + 1) / (200 + 1)
    expected = [
        *[
            (1, "A", False, 5.0, -20 * weight),
            (1, "B", False, 0.0, -10 * weight),
            (1, "C", False, 0.0, 0.0),
        ],
        *[(2, "A", True, 2.0, -10 * weight), (2, "B", True, 1.0, 0.0)],
    ]
    assert_same_rows(
        forecast.race_gap_model(spark, season, output_dir=str(tmp_path)).collect(),
        expected,
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/models/race_gap/weights").collect(),
        [(weight, *[1.0] * 4)],
    )
    metrics = (
        spark.read.parquet(f"{tmp_path}/models/race_gap/metrics")
        .select("weights", "mae")
        .collect()
    )
    assert_same_rows(metrics, [("learnt", (-10 * weight - 1) / 2), ("hand_set", 5.5)])


def test_lap_chart_shows_leader_dropping_to_last_after_pit_stop(spark, season):
    second_lap = forecast.race_lap_chart(spark, season).filter(
        "race_id = 2 AND lap_number = 2"
    )
    expected = [
        ("A", 160.0, 1, 0.0, None, 1),
        ("B", 162.0, 2, 2.0, 2.0, 1),
        ("Z", 205.0, 3, 45.0, 43.0, -2),
    ]
    assert_same_rows(second_lap.drop("race_id", "lap_number").collect(), expected)


def test_two_stops_are_optimal_when_tyres_degrade_a_tenth_per_lap(spark):
    schema = "circuit string, compound string, stints long, median_rate double"
    rates = create_df(spark, [("North", "SOFT", 4, 0.1)], schema)
    races = create_df(
        spark, [(1, "North", 60)], "race_id long, circuit string, total_laps int"
    )
    plans = compute_optimal_stop_plans(
        rates, create_df(spark, [(1, 20.0)], "race_id long, duration double"), races
    )
    # One, two and three stops lose 20 + 87, 40 + 57 and 60 + 42 seconds (pit time + tyre degradation).
    assert_same_rows(
        plans.collect(), [("North", 60, "SOFT", 0.1, 4, 20.0, 2, 20.0, 97.0)]
    )
