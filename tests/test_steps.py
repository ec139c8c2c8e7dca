"""Tests for running individual analysis steps against a caller-specified store or topic."""

import os

import pytest

from stintwise.plans.steps import run_step
from stintwise.runtime import run_concurrently
from stintwise.validation import InputError
from tests.odd_tables import to_lap_documents, as_message, make_driver_laps, write_table
from tests.support import assert_same_rows

LAPS = [
    lap
    for seed, driver in enumerate(["AAA", "BBB", "NEW"])
    for lap in make_driver_laps(7, driver, seed=seed)
]


@pytest.mark.parametrize(
    ("step", "folder"),
    [
        ("clean_laps", "clean_laps"),
        ("explore_laps", "exploration"),
        ("stint_analysis", "strategy"),
        ("race_prediction", "forecast"),
        ("lap_time_forest_model", "models"),
    ],
)
def test_store_and_topic_sources_produce_same_result(
    spark, odd_dir, tmp_path, step, folder
):
    invalid_message = as_message(999, {"race_id": 7}) | {"payload": "{"}
    write_table(tmp_path / "store", "lap_docs", to_lap_documents(LAPS))
    write_table(
        tmp_path / "topic",
        "lap_messages",
        [*map(as_message, range(len(LAPS)), LAPS), invalid_message],
    )

    def run(source):
        options = {
            source: str(tmp_path / source),
            "output_dir": f"{tmp_path}/from_{source}",
        }
        return run_step(spark, step, odd_dir, **options).collect()

    store_rows, topic_rows = run_concurrently(
        spark, lambda: run("store"), lambda: run("topic")
    )
    assert_same_rows(store_rows, topic_rows)
    assert store_rows and [
        name for name in os.listdir(tmp_path / "from_store") if name[0] != "."
    ] == [folder]
    assert (
        spark.read.parquet(f"{tmp_path}/from_topic/quarantine/broken_messages")
        .first()
        .msg_offset
        == 999
    )


def test_unknown_step_or_empty_source_raises_input_error(spark, odd_dir, tmp_path):
    write_table(tmp_path / "store", "lap_docs", [])
    write_table(tmp_path / "topic", "lap_messages", [])
    with pytest.raises(InputError, match="there is no step 'warm_up'"):
        run_step(spark, "warm_up", odd_dir)
    for source in ("store", "topic"):
        with pytest.raises(InputError, match=f"{source} holds no laps"):
            run_step(
                spark, "stint_analysis", odd_dir, **{source: str(tmp_path / source)}
            )
