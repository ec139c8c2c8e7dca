"""Tests for physical plan properties that determine job cost on a large store."""

import re

import pytest
from pyspark.sql.functions import udf

from stintwise.operators.cleaning import clean
from stintwise.plans import cleaning, exploration, forecast, messages, strategy
from stintwise.runtime import BROADCAST_BYTES_CONF
from stintwise.sources.store import FolderStore
from stintwise.sources.tables import Tables
from tests.support import get_physical_plan, settings


def get_shuffle_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle in the plan."""
    return re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (
            exploration.driver_performance,
            "race_id:bigint,driver:string,lap_time:string",
        ),
        (
            strategy.pit_performance,
            "driver:string,pit_out_time:string,pit_in_time:string",
        ),
    ],
)
def test_scan_uses_column_pruning_and_predicate_pushdown(
    spark, sample_dir, job, columns
):
    plan = get_physical_plan(job(spark, sample_dir))
    assert (
        f"ReadSchema: struct<{columns}>" in plan
        and "PushedFilters: [IsNotNull(driver)]" in plan
    )


@pytest.mark.parametrize(
    "job",
    [cleaning.assign_teams_and_ranks, cleaning.valid_laps, cleaning.stint_features],
)
def test_small_table_joins_do_not_shuffle_laps(spark, sample_dir, job):
    assert get_shuffle_columns(get_physical_plan(job(spark, sample_dir))) == []


@pytest.mark.parametrize(
    ("limits", "shuffles"), [({}, 0), ({BROADCAST_BYTES_CONF: "0"}, 1)]
)
def test_cleaning_shuffles_full_lap_rows_at_most_once(spark, odd_dir, limits, shuffles):
    tables = Tables(spark, odd_dir)
    with settings(spark, limits):
        plan = get_physical_plan(
            clean(tables.laps(), tables["drivers"], tables["teams"])
        )
    assert sum("doc_id" in columns for columns in get_shuffle_columns(plan)) == shuffles


def test_read_topic_head_avoids_full_sort(spark, sample_dir):
    plan = get_physical_plan(messages.read_topic_head(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and re.search(
        r"PushedFilters: .*LessThanOrEqual\(msg_offset", plan
    )


def test_pace_and_tyre_degradation_share_single_lap_scan(spark, odd_dir):
    assert "lap_docs" not in get_physical_plan(
        forecast.race_pace_summary(spark, odd_dir)
    )


@pytest.mark.parametrize(
    ("job", "passes"), [(cleaning.clean_laps, 1), (exploration.explore_laps, 2)]
)
def test_store_scan_count_is_bounded(
    spark, odd_dir, monkeypatch, any_size, job, passes
):
    documents_df = Tables(spark, odd_dir)["lap_docs"]
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = udf(
        lambda: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        FolderStore, "read", lambda *_, **__: documents_df.filter(count_rows_udf())
    )
    job(spark, odd_dir).collect()
    assert (
        rows_read.value // documents_df.count() <= passes + 1
    ), "beside the check for an empty store"
