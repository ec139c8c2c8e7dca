"""Tests comparing vectorized tree scoring with Spark ML predictions on synthetic data."""

import numpy as np
import pytest

from stintwise.ml import importance, scoring
from stintwise.ml.models import LapModel, ModelSpec, fit, with_residual
from stintwise.ml.regressors import Boosted, Forest, Linear
from stintwise.ml.scoring import leaf_sums
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def rows(spark):
    feature_exprs = ["string(id % 7) AS kind", "IF(id % 9 = 0, NULL, randn(1)) AS x"]
    return spark.range(3_000, numPartitions=2).selectExpr(
        "id", *feature_exprs, "id % 7 * coalesce(x, 2) / 1e4 AS y"
    )


@pytest.fixture(scope="module")
def model(rows):
    spec = ModelSpec(
        "toy", "y", ["id"], ["kind"], ["x"], [Forest(12, 6), Boosted(4, 3, 0.1)]
    )
    return fit(spec, rows.filter("kind <> '3'"))


def test_vectorized_predictions_match_spark_ml(model, rows):
    columns = ["id", "forest_prediction", "boosted_prediction", "prediction"]
    scored_df = model.transform(rows)
    expected_df = model.stages.transform(model.categories.transform(rows))
    assert (
        "ArrowEvalPython" in get_physical_plan(scored_df)
        and scored_df.dtypes == expected_df.dtypes
    )
    np.testing.assert_allclose(
        *(sorted(df.select(columns).collect()) for df in (scored_df, expected_df)),
        0,
        1e-16,
    )
    assert_same_rows(model.transform(rows.filter("id < 0")).collect(), [])


def test_importances_do_not_explode_rows_per_tree(model, rows, monkeypatch):
    plans = []
    monkeypatch.setattr(
        importance, "checkpoint", lambda df: plans.append(get_physical_plan(df)) or df
    )
    importance.compute_feature_importances(model, rows)
    assert len(plans) == 1 and "explode" not in plans[0]

    gbt_model = model.stages.stages[-2]
    leaf_tables = [np.outer(np.arange(8), one_hot) for one_hot in np.eye(4)]
    features_df = model.transform(rows).select(gbt_model.getFeaturesCol())
    results = (
        gbt_model.transform(features_df, {gbt_model.leafCol: "leaves"})
        .select("leaves", leaf_sums(gbt_model, leaf_tables))
        .collect()
    )
    assert len(results) == 3_000 and all(
        leaves.tolist() == sums for leaves, sums in results
    )


@pytest.mark.parametrize("masked_leaves", [0, 512])
def test_ensemble_scores_without_assembling_vectors(rows, monkeypatch, masked_leaves):
    monkeypatch.setattr(scoring, "_MASKED_LEAVES", masked_leaves)
    model = fit(
        ModelSpec("toy", "y", ["id"], ["kind"], ["x"], [Forest(10, 9), Linear()]),
        rows.filter("kind <> '3'"),
    )
    columns = ["id", "forest_prediction", "linear_prediction"]
    scored_df = model.transform(rows).select(columns)
    expected_df = model.stages.transform(model.categories.transform(rows))
    assert "UDF(" not in get_physical_plan(scored_df)
    np.testing.assert_allclose(
        *(sorted(df.select(columns).collect()) for df in (scored_df, expected_df)),
        0,
        1e-16,
    )
    assert (
        model.transform(rows.filter("id = 5").checkpoint()).select(columns).first()
        in scored_df.collect()
    )


def test_importances_are_summed_without_assembling_vectors(model, rows, monkeypatch):
    plans = []
    monkeypatch.setattr(
        importance, "checkpoint", lambda df: plans.append(get_physical_plan(df)) or df
    )
    assert sum(
        score
        for _, score in importance.compute_feature_importances(model, rows).collect()
    ) == pytest.approx(1)
    assert len(plans) == 1 and "UDF(" not in plans[0]


def test_loaded_model_scores_incoming_laps_without_assembling_vectors(
    spark, model, rows, tmp_path
):
    model.save(f"{tmp_path}/model")
    laps_df = rows.withColumnRenamed("y", "lap_time")
    scored_df = with_residual(laps_df, LapModel.load(spark, f"{tmp_path}/model"))
    expected_df = model.stages.transform(
        model.categories.transform(laps_df)
    ).selectExpr("id", "lap_time - prediction")
    assert "UDF(" not in get_physical_plan(scored_df)
    assert_same_rows(
        scored_df.select("id", "residual").collect(), expected_df.collect()
    )
