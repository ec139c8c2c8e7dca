"""Check feature preparation and model evaluation against pandas."""

import math

import numpy as np
import pytest

from stintwise.ml.evaluation import error_metrics, with_holdout
from stintwise.ml.scaling import fit_scales, load_scales, standardise
from stintwise.plans import models
from stintwise.plans.common_sql import SENT_LAPS, STORED_LAPS
from tests.support import assert_same_rows, create_df, run_sql


def test_holdout_split_reserves_about_a_fifth_of_each_race(spark, data_dir):
    split_df = models.holdout_split(spark, data_dir)
    timed_laps = run_sql(
        f"SELECT doc_id, race_id, lap_time FROM ({STORED_LAPS}) WHERE lap_time IS NOT NULL",
        data_dir,
    )
    assert_same_rows(split_df.drop("is_test").collect(), timed_laps.fetchall())
    split_df = split_df.toPandas()
    for test_mask in [
        split_df.is_test,
        *(race_mask for _, race_mask in split_df.groupby("race_id").is_test),
    ]:
        assert (
            abs(test_mask.sum() - len(test_mask) / 5)
            <= 2.5 * math.sqrt(len(test_mask)) + 1
        )


def test_holdout_is_independent_of_partitioning_and_row_order(spark):
    df = spark.range(500)
    shuffled_df = df.repartition(7).sortWithinPartitions(-df.id)
    assert sorted(with_holdout(df, ["id"]).collect()) == sorted(
        with_holdout(shuffled_df, ["id"]).collect()
    )


def test_standardised_features_match_pandas(spark, data_dir, tmp_path):
    laps = run_sql(STORED_LAPS, data_dir).df().sort_values("doc_id")
    for sector in (1, 2, 3):
        laps[f"sector{sector}_ratio"] = laps[
            f"sector{sector}_time"
        ] / laps.lap_time.replace(0, np.nan)
    scaled = (
        models.standardise_features(spark, data_dir, output_dir=str(tmp_path))
        .toPandas()
        .sort_values("doc_id")
    )
    scales = load_scales(spark.read.parquet(f"{tmp_path}/feature_scales"))

    assert (
        list(scaled.columns) == ["doc_id", *(f"{feature}_z" for feature in scales)]
        and len(scales) == 6
    )
    for feature, scale in scales.items():
        mean = laps[feature].mean()
        stddev = laps[feature].std(ddof=0)
        assert scale == pytest.approx(
            (mean, stddev, laps[feature].min(), laps[feature].max())
        )
        np.testing.assert_allclose(
            scaled[f"{feature}_z"], (laps[feature] - mean) / stddev, atol=1e-9
        )


def test_standardise_handles_constant_and_all_null_features(spark):
    df = create_df(
        spark, [(0.1, None)] * 3 + [(None, None)], "constant double, empty double"
    )
    scaled_df = standardise(df, load_scales(fit_scales(df, df.columns))).select(
        "constant_z", "empty_z"
    )
    assert_same_rows(scaled_df.collect(), [(0.0, None)] * 3 + [(None, None)])


def test_one_hot_encode_assigns_and_saves_category_indices(spark, data_dir, tmp_path):
    lap_docs = run_sql("SELECT driver, compound FROM lap_docs", data_dir).df()
    categories = [
        (feature, value)
        for feature in lap_docs
        for value in sorted(lap_docs[feature].dropna().unique())
    ]
    indices = {category: index for index, category in enumerate(categories)}
    sent_laps = run_sql(
        f"SELECT msg_offset, driver, compound FROM ({SENT_LAPS})", data_dir
    ).fetchall()
    expected = [
        (
            offset,
            driver,
            compound,
            indices.get(("driver", driver)),
            indices.get(("compound", compound)),
            len(indices),
        )
        for offset, driver, compound in sent_laps
    ]
    assert_same_rows(
        models.one_hot_encode(spark, data_dir, output_dir=str(tmp_path)).collect(),
        expected,
    )
    assert {
        tuple(row[:2]): row.slot
        for row in spark.read.parquet(f"{tmp_path}/category_slots").collect()
    } == indices


def test_baseline_metrics_match_pandas(spark, data_dir):
    laps = (
        run_sql(STORED_LAPS, data_dir)
        .df()
        .dropna(subset=["driver", "compound", "lap_time"])
    )
    errors = laps.lap_time - laps.groupby(
        ["race_id", "driver", "compound"]
    ).lap_time.transform("mean")
    mse = (errors**2).mean()
    expected = (
        len(laps),
        mse,
        errors.abs().mean(),
        1 - mse / laps.lap_time.var(ddof=0),
    )
    assert_same_rows(models.regression_metrics(spark, data_dir).collect(), [expected])


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], (0, None, None, None)), ([(0.1, 0.1)] * 3, (3, 0.0, 0.0, 1.0))],
)
def test_error_metrics_handle_empty_input_and_zero_variance(spark, rows, expected):
    assert (
        tuple(
            error_metrics(
                create_df(spark, rows, "y double, prediction double"), "y"
            ).first()
        )
        == expected
    )
