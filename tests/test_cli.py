"""Tests for the command-line interface."""

import pytest

from stintwise.cli import JOBS, main
from tests.odd_tables import make_edge_case_tables, write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_saves_result(spark, odd_dir, tmp_path, capsys):
    assert (
        main(["--save", f"{tmp_path}/head", "read_topic_head", odd_dir, "--limit", "7"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/head").count() == 7
    assert "msg_offset" in capsys.readouterr().out


def test_publishes_ingests_and_tails_laps_with_custom_paths(
    spark, odd_dir, tmp_path, capsys
):
    topic_dir, store_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("topic", "store", "progress")
    )
    assert main(["publish_sessions", f"{odd_dir}/session_laps.parquet", topic_dir]) == 0
    assert main(["ingest_topic", topic_dir, store_dir, checkpoint_dir]) == 0
    assert spark.read.parquet(store_dir).count() == len(
        make_edge_case_tables()["session_laps"]
    )
    assert main(["tail_topic", topic_dir, "--lines", "2"]) == 0
    assert capsys.readouterr().out.count('"LapTime"') == 2


def test_full_analysis_fails_fast_on_missing_input_table(
    spark, odd_dir, tmp_path, capsys
):
    options = [
        "--store",
        f"{odd_dir}/lap_docs.parquet",
        "--output-dir",
        f"{tmp_path}/output",
    ]
    assert main(["full_analysis_from_store", str(tmp_path), *options]) == 1
    assert (
        "there is no drivers table" in capsys.readouterr().err
        and not (tmp_path / "output").exists()
    )


def test_missing_or_empty_input_prints_error_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert main(["clean_laps", str(tmp_path)]) == 1
    assert "there is no lap_docs table at" in capsys.readouterr().err
    assert main(["clean_laps", write_tables(tmp_path)]) == 1
    assert "clean_laps: the lap store holds no laps" in capsys.readouterr().err
