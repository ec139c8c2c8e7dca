"""Check tree training and scoring on large tables against Spark ML. All data is synthetic."""

import gc
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor

from stintwise.ml import binned, models
from stintwise.ml.evaluation import error_metrics
from stintwise.ml.models import LapModel, ModelSpec, fit
from stintwise.ml.regressors import Boosted, Forest, Linear
from stintwise.operators.cleaning import build_lap_features
from stintwise.operators.messages import extract_laps
from stintwise.plans import analysis, analysis_sql, live
from stintwise.runtime import TREE_ROWS_CONF
from stintwise.sources.tables import Tables
from tests.support import assert_matches_sql, assert_same_rows, settings

TOY_SPEC = ModelSpec("toy", "y", ["id"], ["kind"], ["x", "z", "age"], [])


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed, continuous and tied features, with few enough rows that Spark ML finds splits without sampling."""
    features = [
        "exp(randn(1)) AS x",
        "IF(id % 9 = 0, NULL, rand(2)) AS z",
        "double(int(-8 * ln(rand(3)))) AS age",
    ]
    label = "id % 7 + ln(x) * coalesce(z, 2) + sqrt(age) + randn(4) AS y"
    return spark.range(4_000, numPartitions=2).selectExpr(
        "id", "string(id % 7) AS kind", *features, label
    )


@contextmanager
def as_if_large(spark) -> Iterator[None]:
    """Force the large-table code path and fail the test if Spark ML's row-based tree fitting is used."""
    with settings(spark, {TREE_ROWS_CONF: "0"}), pytest.MonkeyPatch.context() as patch:
        for estimator in (GBTRegressor, RandomForestRegressor):
            patch.setattr(
                estimator, "fit", lambda *_: pytest.fail("trees were fitted row by row")
            )
        yield


def fit_toy_model(df, *regressors) -> LapModel:
    return fit(replace(TOY_SPEC, regressors=regressors), df)


def predictions(model, df):
    return model.transform(df).select("id", "prediction").collect()


def test_histogram_boosted_trees_match_spark_ml(spark, rows):
    reference = fit_toy_model(rows, Boosted(12, 4, 0.05))
    with as_if_large(spark):
        model = fit_toy_model(rows, Boosted(12, 4, 0.05))
    assert_same_rows(predictions(model, rows), predictions(reference, rows))
    # The last two features, the level and band of `kind`, give the same splits, so compare their summed importance.
    importances = (
        m.stages.stages[-2].featureImportances.toArray() for m in (model, reference)
    )
    np.testing.assert_allclose(
        *(np.add.reduceat(by_feature, range(4)) for by_feature in importances)
    )


def test_large_forest_bootstraps_all_rows_and_is_consistent_after_repartition_and_reload(
    spark, tmp_path
):
    label = "80D + pmod(xxhash64(id % 1200), 20) AS y"
    df = spark.range(120_000).selectExpr(
        "id", "string(id % 1200) AS kind", "id / 7 AS x", label
    )
    with as_if_large(spark):
        model = fit_toy_model(df, Forest(60, 5))
        refitted_model = fit_toy_model(df.repartition(5), Forest(60, 5))
    model.save(f"{tmp_path}/model")
    loaded_model = LapModel.load(spark, f"{tmp_path}/model")
    forest = loaded_model.stages.stages[-3]
    assert (forest.getNumTrees, forest.getMaxDepth(), forest.getBootstrap()) == (
        60,
        5,
        True,
    )
    sample_sizes = [
        tree._java_obj.rootNode().impurityStats().count() for tree in forest.trees
    ]
    assert sample_sizes == pytest.approx([120_000] * 60, rel=0.02)
    assert np.std(sample_sizes) == pytest.approx(120_000**0.5, rel=0.3)

    subset_df = df.filter("id % 49 = 0")
    for other_model in (refitted_model, loaded_model):
        assert_same_rows(
            predictions(other_model, subset_df), predictions(model, subset_df)
        )
    assert (
        model.transform(subset_df)
        .selectExpr("1 - avg(pow(y - prediction, 2)) / var_pop(y)")
        .first()[0]
        > 0.99
    )


@pytest.mark.parametrize("size", [1, 2])
def test_histogram_trees_handle_empty_samples_and_constant_features(spark, size):
    # Checkpoint so that the null literal is not constant-folded into the category join.
    df = spark.range(size).selectExpr(
        "id", "string(NULL) AS kind", "double(NULL) AS x", "90D + id AS y"
    )
    df = df.checkpoint()
    with as_if_large(spark):
        scored = predictions(fit_toy_model(df, Forest(30, 3), Boosted(7, 2, 0.1)), df)
    assert len(scored) == size and all(
        90 <= row.prediction <= 89 + size for row in scored
    )


def test_large_ensemble_on_edge_case_laps_is_independent_of_row_order(spark, odd_dir):
    spec = replace(
        models.LAP_TIME_ENSEMBLE,
        regressors=[Forest(5, 3), Boosted(3, 2, 0.1), Linear()],
    )
    laps = models.examples(
        spec, build_lap_features(Tables(spark, odd_dir).laps())
    ).checkpoint()
    with as_if_large(spark):
        fitted_models = fit(spec, laps), fit(spec, laps.repartition(5))
    first, second = (
        model.transform(laps).select("doc_id", "prediction").collect()
        for model in fitted_models
    )
    assert (
        len(first) == laps.count()
        and np.isfinite([row.prediction for row in first]).all()
    )
    assert_same_rows(first, second)


def test_full_analysis_of_large_topic_trains_both_models(
    spark, odd_dir, tmp_path, monkeypatch
):
    regressors = [Forest(5, 3), Boosted(3, 2, 0.1)]
    monkeypatch.setattr(
        analysis,
        "LAP_TIME_ENSEMBLE",
        replace(models.LAP_TIME_ENSEMBLE, regressors=regressors),
    )
    monkeypatch.setattr(
        models,
        "TYRE_DEGRADATION",
        replace(models.TYRE_DEGRADATION, regressors=regressors[1:]),
    )
    with as_if_large(spark):
        forecast = analysis.full_analysis_from_topic(
            spark, odd_dir, output_dir=str(tmp_path)
        )
    assert_matches_sql(forecast, analysis_sql.TOPIC_FORECAST, odd_dir)
    assert np.isfinite(
        spark.read.parquet(f"{tmp_path}/models/lap_time_ensemble/metrics").first().mae
    )
    assert (
        spark.read.parquet(f"{tmp_path}/models/tyre_degradation/top_features").count()
        == 5
    )


def test_boosting_runs_fewer_jobs_than_total_tree_levels(spark, rows):
    def count_jobs(num_trees: int) -> int:
        spark.sparkContext.setJobGroup(group_id := uuid.uuid4().hex, "boosting")
        fit_toy_model(rows, Boosted(num_trees, 2, 0.05))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group_id))

    with as_if_large(spark):
        assert 15 <= count_jobs(21) - count_jobs(1) <= 30


def test_histogram_forest_matches_spark_ml_accuracy(spark, rows):
    train_df = rows.filter("id % 5 > 0")
    test_df = rows.filter("id % 5 = 0")
    reference = fit_toy_model(train_df, Forest(100, 7))
    with as_if_large(spark):
        model = fit_toy_model(train_df, Forest(100, 7))
    mse, expected_mse = (
        error_metrics(m.transform(test_df), "y").first().mse for m in (model, reference)
    )
    assert mse == pytest.approx(expected_mse, rel=0.02)


def test_stream_scoring_with_large_forest_matches_spark_ml(spark, odd_dir, tmp_path):
    with as_if_large(spark):
        streamed_df = live.stream_score_lap_times(
            spark, odd_dir, output_dir=str(tmp_path)
        )
    model = LapModel.load(spark, f"{tmp_path}/models/lap_time_forest/model")
    laps = extract_laps(
        Tables(spark, odd_dir)["lap_messages"], models.LAP_TIME_FOREST.features
    )
    expected_df = model.stages.transform(model.categories.transform(laps))
    assert_same_rows(
        *(
            df.select("msg_offset", "prediction").collect()
            for df in (streamed_df, expected_df)
        )
    )


def test_histogram_trees_match_pre_aggregated_fit_on_duplicate_stint_features(spark):
    key_exprs = [
        "id AS race_id",
        "string(id % 11) AS driver",
        "1D AS stint",
        "string(id % 3) AS compound",
    ]
    label = "id % 11 / 9 + id % 3 + sqrt(id % 40) + randn(1) AS degradation_per_lap"
    stints = spark.range(6_000, numPartitions=2).selectExpr(
        *key_exprs, "double(id % 40) AS stint_length", label
    )
    spec = replace(models.STINT_DEGRADATION, regressors=[Boosted(7, 3, 0.1)])
    reference = fit(spec, stints)
    with as_if_large(spark):
        model = fit(spec, stints)
    assert_same_rows(
        *(
            m.transform(stints).select("race_id", "prediction").collect()
            for m in (model, reference)
        )
    )


@pytest.mark.parametrize("kind", ["nullif(kind, '3') AS kind", "0 AS unused"])
def test_large_linear_regression_fits_on_few_rows_and_matches_full_fit(
    spark, rows, monkeypatch, kind
):
    rows = rows.selectExpr("id", kind, "x", "5D AS z", "age", "y").checkpoint()
    reference = fit_toy_model(rows, Linear())
    row_counts = []
    real_fit = LinearRegression.fit
    monkeypatch.setattr(
        LinearRegression,
        "fit",
        lambda self, df: row_counts.append(df.count()) or real_fit(self, df),
    )
    with as_if_large(spark):
        model = fit_toy_model(rows, Linear())
    assert len(row_counts) == 1 and row_counts[0] < 20
    assert_same_rows(predictions(model, rows), predictions(reference, rows))


def make_random_block(num_rows: int, num_features: int):
    rng = np.random.default_rng(1)
    bins = rng.integers(binned.BINS, size=(num_features, num_rows), dtype=np.uint8)
    return (
        bins,
        rng.normal(size=num_rows),
        rng.integers(2**64, size=num_rows, dtype=np.uint64),
    )


def test_boosting_pass_updates_residuals_only_for_aggregated_rows(monkeypatch):
    bins, targets, _ = block = make_random_block(5_000, 3)
    tree = {((1, 9, True),): 2.0, ((1, 9, False),): -1.0}
    node_mask = bins[0] <= 3
    row_counts, real_update = [], binned._updated
    monkeypatch.setattr(
        binned,
        "_updated",
        lambda trees, rows: row_counts.append(len(rows[1])) or real_update(trees, rows),
    )
    outside_block = tuple(column[..., ~node_mask] for column in block)
    ((_, (histogram,)),) = binned._compute_histograms(
        {((0, 3, True),): [binned.ALL_ROWS]}, [tree], 3, [block, outside_block]
    )
    residuals = targets - np.where(bins[1] <= 9, 2, -1)
    expected = [
        np.bincount(feature, node_mask)
        + 1j * np.bincount(feature, node_mask * residuals)
        for feature in bins
    ]
    np.testing.assert_allclose(histogram, expected)
    assert row_counts == [node_mask.sum(), 0]


def test_freeze_worker_gc_excludes_imports_from_garbage_collection(spark):
    frozen_rdd = spark.sparkContext.range(1, numSlices=1).mapPartitions(
        binned._freeze_worker_gc
    )
    assert frozen_rdd.map(lambda _: len(gc.get_objects())).sum() < 31_000


@pytest.mark.parametrize("path", [(), ((2, 20, True),)])
def test_batched_histograms_for_shared_node_match_per_tree_histograms(
    monkeypatch, path
):
    block = make_random_block(20_000, 3)
    samples = (make_random_block(20, 1)[2] | 1).tolist()
    expected = [
        dict(binned._compute_histograms({path: [sample]}, [], 3, [block]))[0][0]
        for sample in samples
    ]
    calls, real_tally = [], binned._tally_together
    monkeypatch.setattr(binned, "_HELD_WEIGHTS", 70_000)
    monkeypatch.setattr(binned, "_CACHED_WEIGHTS", 1_000)
    monkeypatch.setattr(
        binned,
        "_tally_together",
        lambda *args: calls.append(args[0]) or real_tally(*args),
    )
    np.testing.assert_allclose(
        dict(binned._compute_histograms({path: samples}, [], 3, [block]))[0],
        expected,
        1e-12,
    )
    assert calls == [samples]
