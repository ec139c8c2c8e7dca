"""Tests for intermediate result paths and concurrent step execution."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from stintwise.runtime import new_run_path, run_concurrently, get_shared_folder


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_runs_get_unique_paths_under_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared/")
    first_path = new_run_path(session)
    second_path = new_run_path(session)
    assert (
        first_path.startswith("hdfs:///shared/stintwise-") and first_path != second_path
    )


def test_cluster_session_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn", None))


def test_local_session_without_checkpoint_dir_falls_back_to_temp_dir():
    session = make_mock_session("local[2]", None)
    shared_dir = get_shared_folder(session)
    assert Path(shared_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_concurrent_steps_inherit_local_properties_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "strategy desk")
    assert run_concurrently(spark, lambda: 1, lambda: sc.getLocalProperty("owner")) == [
        1,
        "strategy desk",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
