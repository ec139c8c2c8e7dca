"""Tests for full-size models on the sample tables and for model fitting on edge-case data."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from stintwise.ml.evaluation import error_metrics
from stintwise.ml.importance import compute_feature_importances, top_features
from stintwise.ml.models import (
    LAP_TIME_ENSEMBLE,
    LAP_TIME_FOREST,
    LapModel,
    ModelSpec,
    examples,
    fit,
    with_residual,
)
from stintwise.ml.preparation import INDICATORS
from stintwise.ml.regressors import Boosted, Forest, Linear
from stintwise.operators.cleaning import build_lap_features
from stintwise.operators.messages import extract_laps
from stintwise.plans import live, models
from stintwise.plans.common_sql import STORED_LAPS
from stintwise.plans.strategy_sql import (
    DEGRADATION_BOXPLOTS,
    FIRST_TO_LAST_DEGRADATION,
    LAP_RATES,
)
from stintwise.runtime import BROADCAST_BYTES_CONF, run_concurrently
from stintwise.sources.tables import Tables
from stintwise.validation import EmptyInputError, MissingColumnsError
from tests.odd_tables import (
    to_lap_documents,
    make_driver_laps,
    write_table,
    write_tables,
)
from tests.support import assert_matches_sql, assert_same_rows, create_df, settings

TIMED_LAPS_SQL = (
    f"SELECT doc_id, lap_time FROM ({STORED_LAPS}) WHERE lap_time IS NOT NULL"
)
TOY_SPEC = ModelSpec("toy", "y", ["id"], ["kind"], ["x"], [Linear()])


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("trained"))


@pytest.fixture(scope="module")
def trained(spark, sample_dir, output_dir):
    """Return each training job's result by name. Jobs run concurrently because training is mostly wait time."""
    jobs = {
        "lap_time_ensemble": models.lap_time_ensemble_model,
        "lap_time_forest": models.lap_time_forest_model,
        "tyre_degradation": models.degradation_boosted_model,
        "stint_degradation": models.stint_degradation_model,
        "importance": lambda spark, data_dir, output_dir: models.degradation_feature_importance(
            spark, data_dir
        ),
    }
    results = run_concurrently(
        spark,
        *(
            partial(job, spark, sample_dir, output_dir=output_dir)
            for job in jobs.values()
        ),
    )
    return dict(zip(jobs, results))


def create_rare_category_df(spark):
    """Create a DataFrame with three common categories and 1,000 that occur once. Only 'SOFT' increases `y`."""
    kind_expr = "CASE id % 4 WHEN 0 THEN 'SOFT' WHEN 1 THEN '' WHEN 2 THEN 'HARD' ELSE 'guest' || id END AS kind"
    return spark.range(4_000).selectExpr(
        "id", kind_expr, "id / 4000 AS x", "IF(id % 4 = 0, 5, 0) + id / 4000 AS y"
    )


def compute_holdout_errors(scored_df, label_col):
    """Return the holdout errors of the model and of a baseline that always predicts the training mean."""
    scored_pdf = scored_df.toPandas()
    assert np.isfinite(scored_pdf.prediction).all()
    test_pdf = scored_pdf[scored_pdf.is_test]
    return (
        test_pdf[label_col] - test_pdf.prediction,
        test_pdf[label_col] - scored_pdf[~scored_pdf.is_test][label_col].mean(),
    )


def test_ensemble_mae_is_less_than_half_of_baseline(trained, sample_dir):
    scored_df = trained["lap_time_ensemble"]
    assert_matches_sql(
        scored_df.select("doc_id", "lap_time"), TIMED_LAPS_SQL, sample_dir
    )
    errors, baseline_errors = compute_holdout_errors(scored_df, "lap_time")
    assert errors.abs().mean() < baseline_errors.abs().mean() / 2
    scored_pdf = scored_df.toPandas()
    assert 0.18 <= scored_pdf.is_test.mean() <= 0.22
    np.testing.assert_allclose(
        scored_pdf.prediction, scored_pdf.filter(like="_prediction").mean(axis=1)
    )


def test_forest_beats_baseline_and_predicts_within_label_range(trained, sample_dir):
    scored_df = trained["lap_time_forest"]
    assert_matches_sql(
        scored_df.select("doc_id", "lap_time"), TIMED_LAPS_SQL, sample_dir
    )
    errors, baseline_errors = compute_holdout_errors(scored_df, "lap_time")
    assert errors.abs().mean() < baseline_errors.abs().mean()
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.prediction.between(
        *scored_pdf[~scored_pdf.is_test].lap_time.agg(["min", "max"])
    ).all()


def test_degradation_model_beats_baseline(trained, sample_dir):
    scored_df = trained["tyre_degradation"]
    labels_sql = f"SELECT doc_id, degradation_rate FROM ({LAP_RATES}) WHERE abs(degradation_rate) < 0.5"
    assert_matches_sql(
        scored_df.select("doc_id", "degradation_rate"), labels_sql, sample_dir
    )
    errors, baseline_errors = compute_holdout_errors(scored_df, "degradation_rate")
    assert (errors**2).mean() < (baseline_errors**2).mean()


def test_stint_model_fits_training_data(spark, trained, sample_dir, output_dir):
    scored_df = trained["stint_degradation"]
    labels_sql = f"""SELECT race_id, driver, stint, compound, stint_length, degradation_per_lap
                 FROM ({FIRST_TO_LAST_DEGRADATION}) WHERE degradation_per_lap IS NOT NULL"""
    assert_matches_sql(scored_df.drop("is_test", "prediction"), labels_sql, sample_dir)
    train_pdf = scored_df.where("NOT is_test").toPandas()
    assert (
        (train_pdf.degradation_per_lap - train_pdf.prediction) ** 2
    ).mean() < train_pdf.degradation_per_lap.var(ddof=0)
    boxplots_df = spark.read.parquet(
        f"{output_dir}/models/stint_degradation/degradation_by_compound"
    )
    assert_matches_sql(boxplots_df, DEGRADATION_BOXPLOTS, sample_dir)


@pytest.mark.parametrize(
    ("name", "label"),
    [
        ("lap_time_ensemble", "lap_time"),
        ("lap_time_forest", "lap_time"),
        ("tyre_degradation", "degradation_rate"),
        ("stint_degradation", "degradation_per_lap"),
    ],
)
def test_saved_metrics_are_computed_on_holdout_set(
    spark, trained, output_dir, name, label
):
    errors, baseline_errors = compute_holdout_errors(trained[name], label)
    mse = (errors**2).mean()
    expected = (
        len(errors),
        mse,
        errors.abs().mean(),
        1 - mse / baseline_errors.var(ddof=0),
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/models/{name}/metrics").collect(), [expected]
    )


def test_tyre_model_is_saved_with_expected_hyperparameters_and_top_features(
    spark, trained, output_dir
):
    model_dir = f"{output_dir}/models/tyre_degradation"
    gbt_model = LapModel.load(spark, f"{model_dir}/model").stages.stages[-2]
    assert (
        gbt_model.getNumTrees,
        gbt_model.getMaxDepth(),
        gbt_model.getStepSize(),
    ) == (200, 4, 0.05)
    top_rows = trained["importance"].collect()
    importances = [row.importance for row in top_rows]
    assert [row.place for row in top_rows] == [1, 2, 3, 4, 5] and importances == sorted(
        importances, reverse=True
    )
    assert importances[-1] > 0 and sum(importances) <= 1
    assert [
        row.feature
        for row in spark.read.parquet(f"{model_dir}/top_features")
        .orderBy("place")
        .collect()
    ] == [row.feature for row in top_rows]


def test_saved_ensemble_scores_new_sessions(
    spark, trained, data_dir, sample_dir, output_dir
):
    scored_df = models.score_new_laps(
        spark, data_dir, model=f"{output_dir}/models/lap_time_ensemble/model"
    )
    laps_sql = """SELECT race_id, driver, if(isfinite(lap_number), lap_number, NULL) AS lap_number,
                     lap_time / 1e6 AS lap_time
              FROM session_laps WHERE lap_time IS NOT NULL"""
    assert_matches_sql(scored_df.drop("prediction", "residual"), laps_sql, data_dir)
    scored_pdf = scored_df.toPandas()
    assert np.isfinite(scored_pdf.prediction).all()
    np.testing.assert_allclose(
        scored_pdf.residual, scored_pdf.lap_time - scored_pdf.prediction
    )
    training_mean = (
        trained["lap_time_ensemble"]
        .where("NOT is_test")
        .selectExpr("avg(lap_time)")
        .first()[0]
    )
    assert (
        scored_pdf.residual.abs().mean()
        < (scored_pdf.lap_time - training_mean).abs().mean()
    )


def test_streaming_scores_match_batch_scores(spark, trained, data_dir, output_dir):
    model_path = f"{output_dir}/models/lap_time_forest/model"
    streamed_rows = live.stream_score_lap_times(
        spark, data_dir, model=model_path
    ).collect()
    laps_df = extract_laps(
        Tables(spark, data_dir)["lap_messages"], [*LAP_TIME_FOREST.features, "lap_time"]
    )
    assert_same_rows(
        streamed_rows,
        with_residual(laps_df, LapModel.load(spark, model_path)).collect(),
    )
    assert all(row.prediction is not None for row in streamed_rows)


def test_scoring_stream_reuses_model_in_output_dir(spark, trained, odd_dir, output_dir):
    expected_df = live.stream_score_lap_times(
        spark, odd_dir, model=f"{output_dir}/models/lap_time_forest/model"
    )
    assert_same_rows(
        live.stream_score_lap_times(spark, odd_dir, output_dir=output_dir).collect(),
        expected_df.collect(),
    )


def test_edge_case_predictions_match_after_refit_and_reload(spark, odd_dir, tmp_path):
    spec = replace(
        LAP_TIME_ENSEMBLE, regressors=[Forest(5, 3), Boosted(3, 2, 0.1), Linear()]
    )
    df = examples(spec, build_lap_features(Tables(spark, odd_dir).laps())).checkpoint()
    model = fit(spec, df)
    refitted_model = fit(spec, df.repartition(5))
    model.save(f"{tmp_path}/model")
    fitted_models = (model, refitted_model, LapModel.load(spark, f"{tmp_path}/model"))
    expected, *other_results = (
        m.transform(df).select("doc_id", "prediction").collect() for m in fitted_models
    )
    assert (
        len(expected) == df.count()
        and np.isfinite([row.prediction for row in expected]).all()
    )
    for actual in other_results:
        assert_same_rows(actual, expected)


def test_linear_model_matches_least_squares_despite_aggregating_duplicate_features(
    spark,
):
    rng = np.random.default_rng(4)
    kinds = rng.choice(["", "a", "b"], 300, p=[0.1, 0.2, 0.7])
    x = rng.integers(0, 4, 300).astype(float)
    y = x**2 + 5 * (kinds == "a") + rng.normal(size=300)
    df = create_df(
        spark,
        list(zip(range(300), kinds.tolist(), x, y)),
        "id int, kind string, x double, y double",
    )
    design_matrix = np.column_stack([x, *(kinds == kind for kind in set(kinds))])

    model = fit(TOY_SPEC, df)
    predictions = model.transform(df).select("prediction").toPandas().prediction
    np.testing.assert_allclose(
        predictions, design_matrix @ np.linalg.lstsq(design_matrix, y)[0], atol=1e-4
    )
    unseen_df = create_df(
        spark,
        [("new", 1.0), (None, None), ("a", 1e300), ("b", float("nan"))],
        "kind string, x double",
    )
    assert all(
        y.min() < row.prediction < y.max()
        for row in model.transform(unseen_df).collect()
    )


def test_feature_importance_is_attributed_to_predictive_category(spark):
    df = create_rare_category_df(spark)
    importances = dict(
        compute_feature_importances(
            fit(replace(TOY_SPEC, regressors=[Boosted(1, 1, 0.1)]), df), df
        ).collect()
    )
    # The single split raises the prediction by 3.75 for a quarter of the rows and lowers it by 1.25 for the rest.
    expected = {
        "kind_SOFT": 3 / 4,
        "kind_": 1 / 12,
        "kind_HARD": 1 / 12,
        "kind_guest3": 1 / 12_000,
        "x": 0,
    }
    assert {name: importances[name] for name in expected} == pytest.approx(expected)
    assert len(importances) == 1_004 and sum(importances.values()) == pytest.approx(1)


def test_rare_category_can_be_top_feature(spark):
    kind_expr = "IF(id < 12, 'rare', string(id % 50)) AS kind"
    df = spark.range(20_000).selectExpr(
        "id", kind_expr, "id % 7 / 7 AS x", "IF(id < 12, 100, 0) + id % 7 / 7 AS y"
    )
    rows = top_features(
        fit(replace(TOY_SPEC, regressors=[Boosted(2, 2, 0.1)]), df), df, 5
    ).collect()
    assert (
        len(rows) == 5
        and [row.feature for row in rows[:2]] == ["kind_rare", "x"]
        and rows[0].importance > 0.9
    )


def test_category_encoding_avoids_target_leakage(spark):
    df = spark.range(3_000).selectExpr(
        "id", "string(id) AS kind", "id / 3000 AS x", "id / 3000 + randn(1) AS y"
    )
    (top_row,) = top_features(
        fit(replace(TOY_SPEC, regressors=[Boosted(2, 2, 0.1)]), df), df, 1
    ).collect()
    assert (top_row.feature, top_row.importance) == ("x", 1)


def test_distributed_forest_fit_is_independent_of_row_order(spark):
    df = create_rare_category_df(spark)
    spec = replace(TOY_SPEC, regressors=[Forest(4, 4)])
    first_df, second_df = (
        fit(spec, train_df).transform(df).select("x", "prediction")
        for train_df in (df, df.repartition(5))
    )
    assert_same_rows(first_df.collect(), second_df.collect())


@pytest.mark.parametrize(
    "regressor", [Forest(20, 3), Boosted(2, 2, 0.1), Linear()], ids=repr
)
@pytest.mark.parametrize("kinds", [1, 2])
def test_fit_handles_many_rows_with_few_distinct_feature_values(
    spark, regressor, kinds
):
    df = spark.range(600).selectExpr(
        "id",
        f"string(id % {kinds}) AS kind",
        "double(NULL) AS x",
        f"90D + id % {kinds} AS y",
    )
    assert (
        error_metrics(
            fit(replace(TOY_SPEC, regressors=[regressor]), df).transform(df), "y"
        )
        .first()
        .mae
        < 1e-3
    )


def test_forest_fitted_on_two_rows_predicts_within_label_range(spark):
    df = spark.range(2).selectExpr("id", "string(id) AS kind", "90D + id AS y")
    scored_rows = (
        fit(replace(TOY_SPEC, regressors=[Forest(30, 3)]), df).transform(df).collect()
    )
    assert all(90 < row.prediction < 91 for row in scored_rows)


def test_each_rare_category_gets_unique_one_hot_index(spark):
    df = create_rare_category_df(spark)
    index_by_category = {
        row.kind: row[INDICATORS].indices[-1]
        for row in fit(TOY_SPEC, df).transform(df).collect()
    }
    assert len(set(index_by_category.values())) == len(index_by_category) == 1_003


def test_linear_model_fits_cardinality_above_broadcast_and_direct_solver_limits(spark):
    df = spark.range(15_000).selectExpr(
        "id", "string(id % 5000) AS kind", "id % 7 * 1D AS x", "x + id % 50 AS y"
    )
    with settings(spark, {BROADCAST_BYTES_CONF: "0"}):
        assert error_metrics(fit(TOY_SPEC, df).transform(df), "y").first().mae < 0.01


def test_single_forest_trains_on_all_rows_with_high_cardinality_feature(
    spark, tmp_path
):
    label_expr = "80D + pmod(xxhash64(id % 1200), 20) AS y"
    df = spark.range(120_000).selectExpr(
        "id", "string(id % 1200) AS kind", "id / 7 AS x", label_expr
    )
    model = fit(replace(TOY_SPEC, regressors=[Forest(6, 3)]).with_forest_depth(5), df)
    (forest,) = [
        stage for stage in model.stages.stages if hasattr(stage, "treeWeights")
    ]
    assert (forest.getNumTrees, forest.getMaxDepth(), forest.getBootstrap()) == (
        6,
        5,
        True,
    )
    sample_counts = [
        tree._java_obj.rootNode().impurityStats().count() for tree in forest.trees
    ]
    assert sample_counts == pytest.approx([120_000] * 6, rel=0.02)

    model.save(f"{tmp_path}/model")
    loaded_model = LapModel.load(spark, f"{tmp_path}/model")
    metrics, loaded_metrics = (
        error_metrics(m.transform(df), "y").collect() for m in (model, loaded_model)
    )
    assert_same_rows(metrics, loaded_metrics)
    assert metrics[0].r2 > 0.99 and loaded_model.categories.table.count() == 1_200


def test_scoring_jobs_train_model_when_none_is_provided(spark, odd_dir, tmp_path):
    jobs = {
        "lap_time_ensemble": models.score_new_laps,
        "lap_time_forest": live.stream_score_lap_times,
    }
    options = {"output_dir": str(tmp_path), "forest_depth": 3}
    results = run_concurrently(
        spark, *(partial(job, spark, odd_dir, **options) for job in jobs.values())
    )
    for (name, job), scored_df in zip(jobs.items(), results):
        rows = scored_df.collect()
        assert rows and np.isfinite([row.prediction for row in rows]).all()
        assert_same_rows(
            job(spark, odd_dir, model=f"{tmp_path}/models/{name}/model").collect(), rows
        )


def test_tyre_model_raises_when_store_lacks_all_features(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables")
    store_path = f"{tmp_path}/store"
    spark.range(50).selectExpr(
        "id AS doc_id", "1L AS race_id", "'90' AS lap_time"
    ).write.parquet(store_path)
    with pytest.raises(
        MissingColumnsError, match="compound, driver, driver_performance"
    ):
        models.degradation_boosted_model(
            spark, data_dir, store=store_path, output_dir=f"{tmp_path}/output"
        )
    assert (
        not spark.read.json(f"{tmp_path}/output/models/tyre_degradation")
        .first()
        .trained
    )


def test_forest_logs_missing_features_and_trains_on_the_rest(spark, tmp_path, caplog):
    documents = to_lap_documents(make_driver_laps(1, "AAA"))
    write_table(
        tmp_path / "lap_docs.parquet",
        "lap_docs",
        documents,
        without=("stint", "compound"),
    )
    assert models.lap_time_forest_model(spark, str(tmp_path)).dropna().count() == len(
        documents
    )
    assert "lacks compound, stint" in caplog.text


def test_model_uses_available_features_and_raises_without_features_label_or_rows(spark):
    df = spark.range(10).selectExpr("id", "double(id) AS x", "id * 2D AS y")
    assert error_metrics(
        fit(TOY_SPEC, examples(TOY_SPEC, df)).transform(df), "y"
    ).first().r2 == pytest.approx(1)
    with pytest.raises(MissingColumnsError, match="kind, x"):
        examples(TOY_SPEC, df.drop("x"))
    with pytest.raises(MissingColumnsError, match="columns: y"):
        examples(TOY_SPEC, df.drop("y"))
    with pytest.raises(EmptyInputError, match="no training rows"):
        fit(TOY_SPEC, df.where("id < 0"))
