"""Tests for quantiles, modes and summary statistics over many columns. All data is synthetic."""

import threading

import pytest
from pyspark.sql.functions import lit, percentile

from stintwise.operators import imputation, quantiles
from stintwise.operators.distributions import describe
from stintwise.operators.imputation import fill_gaps
from stintwise.operators.quantiles import Quantile, compute_exact_quantiles
from stintwise.plans import analysis, analysis_sql
from stintwise.schema import FLAG_COLUMNS, TEXT_COLUMNS
from stintwise.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    settings,
)


def test_wide_quantiles_match_builtin_without_percentile_aggregate(spark):
    columns = [
        "randn(1) AS a",
        "IF(id % 3 = 0, NULL, id % 5) AS b",
        "IF(id < 4, id / 7, NULL) AS c",
        "0.1D AS d",
    ]
    df = spark.range(2_000).selectExpr("nullif(int(sqrt(id)), 3) AS race_id", *columns)
    specs = {
        f"{c}_{percent}": Quantile(c, percent / 100)
        for c in "abcd"
        for percent in (0, 50, 95, 100)
    }
    actual = compute_exact_quantiles(df, ["race_id"], specs)
    expected = df.groupBy("race_id").agg(
        *(percentile(*spec).alias(name) for name, spec in specs.items())
    )
    assert (
        "percentile" not in get_physical_plan(actual)
        and actual.dtypes == expected.dtypes
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        assert sorted(actual.collect(), key=str) == sorted(expected.collect(), key=str)


def test_matrix_imputation_matches_per_column_imputation(spark, odd_dir, monkeypatch):
    laps = Tables(spark, odd_dir).laps()
    imputed = fill_gaps(laps).orderBy("doc_id").collect()
    monkeypatch.setattr(quantiles, "_MANY_COLUMNS", len(laps.columns))
    assert imputed == fill_gaps(laps).orderBy("doc_id").collect() and any(
        lap.filled for lap in imputed
    )


def test_describe_is_exact_without_checkpointing_every_distinct_value(
    spark, any_size, monkeypatch
):
    numeric_exprs = [
        "90 * randn(1) AS a",
        "nullif(id % 5, 3) * -1D AS b",
        "IF(id = 7, 0.1D, NULL) AS c",
        "double(NULL) AS d",
    ]
    df = spark.range(60_000, numPartitions=2).selectExpr(
        *numeric_exprs, "1e6D + id % 101 / 8 AS e"
    )
    agg_templates = [
        "count({})",
        "avg({})",
        "stddev({})",
        *(f"percentile({{}}, {q / 4})" for q in range(5)),
    ]
    expected = [
        (c, *df.selectExpr(*(template.format(c) for template in agg_templates)).first())
        for c in df.columns
    ]
    checkpointed, checkpoint = [], type(df).checkpoint
    monkeypatch.setattr(
        type(df),
        "checkpoint",
        lambda self: checkpointed.append(checkpoint(self)) or checkpointed[-1],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}):
        assert_same_rows(describe(df, df.columns).collect(), expected)
    assert max(table.count() for table in checkpointed) < 20_000


def test_wide_modes_are_computed_per_race_and_match_value_count_modes(
    spark, any_size, monkeypatch
):
    text_exprs = (
        f"array('b', 'a', '', 'A', '𝔄', '\uffff', NULL)[pmod(hash(id, '{c}'), 7)] AS {c}"
        for c in TEXT_COLUMNS
    )
    flag_exprs = (
        f"array(true, false, NULL)[pmod(hash(id, '{c}'), 3)] AS {c}"
        for c in FLAG_COLUMNS
    )
    laps = spark.range(500).selectExpr(
        "IF(id < 100, id div 2, nullif(50 + id % 9, 50)) AS race_id",
        *text_exprs,
        *flag_exprs,
    )
    laps = laps.withColumn("team", lit(None).cast("string"))
    calls = []
    modes_by_race = imputation._modes_by_race
    monkeypatch.setattr(
        imputation,
        "_modes_by_race",
        lambda *args: calls.append(args) or modes_by_race(*args),
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        actual = imputation.RaceImputer(laps).lookup.table
    monkeypatch.setattr(imputation, "_MANY_MODES", len(laps.columns))
    expected = imputation.RaceImputer(laps).lookup.table
    assert len(calls) == 1 and actual.dtypes == expected.dtypes
    assert sorted(actual.collect(), key=str) == sorted(expected.collect(), key=str)


def test_basic_model_training_does_not_block_on_full_imputation(
    spark, odd_dir, monkeypatch
):
    training_started = threading.Event()

    def impute_after_training_starts(laps):
        return (
            fill_gaps(laps)
            if training_started.wait(30)
            else pytest.fail("no model was begun")
        )

    monkeypatch.setattr(analysis, "_if_trainable", lambda *_: training_started.set())
    monkeypatch.setattr(analysis, "fill_gaps", impute_after_training_starts)
    ranking = analysis.basic_analysis_from_store(spark, odd_dir)
    assert_matches_sql(ranking, analysis_sql.IMPUTED_ORDER_BY_AVERAGE, odd_dir)
