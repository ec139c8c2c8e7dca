"""Jobs that train, evaluate, save and apply the models, plus standalone preprocessing steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from stintwise.ml import models
from stintwise.ml.categories import fit_category_slots, with_category_slots
from stintwise.ml.evaluation import (
    error_metrics,
    with_group_mean_prediction,
    with_holdout,
)
from stintwise.ml.importance import top_features
from stintwise.ml.scaling import fit_scales, load_scales, standardise
from stintwise.ml.training import TrainedModel, train
from stintwise.operators.cleaning import (
    MEASURED_LAP_TIME,
    clean,
    build_lap_features,
    impute_laps,
    with_sector_features,
)
from stintwise.operators.conversion import cast_session_laps
from stintwise.operators.messages import extract_laps
from stintwise.operators.stints import compute_first_to_last_degradation
from stintwise.plans.strategy import compute_degradation_boxplots
from stintwise.runtime import checkpoint, run_concurrently, repartition_small_scan
from stintwise.schema import (
    CAR_KEYS,
    RACE_KEYS,
    REQUIRED_COLUMNS,
    SECTOR_RATIOS,
    SECTOR_TIMES,
    TYRE_SET_KEYS,
)
from stintwise.sources.output import Output
from stintwise.sources.store import read_stored_laps
from stintwise.sources.tables import Tables
from stintwise.validation import get_existing_columns

__all__ = [
    "lap_time_ensemble_model",
    "lap_time_forest_model",
    "degradation_boosted_model",
    "degradation_feature_importance",
    "stint_degradation_model",
    "score_new_laps",
    "holdout_split",
    "standardise_features",
    "one_hot_encode",
    "regression_metrics",
]

TOP_FEATURES = 5
# Computing medians and modes is the expensive part of cleaning, so clean only the columns each model needs.
_FOREST_SOURCES = [*TYRE_SET_KEYS, "lap_number", "lap_time"]
_ENSEMBLE_SOURCES = [*_FOREST_SOURCES, *SECTOR_TIMES]
_DEGRADATION_SOURCES = [*_ENSEMBLE_SOURCES, "team", "tyre_life", "pit_in_time"]
# A degradation model feature is dropped if none of its source columns exist in the store.
_FEATURE_SOURCES = {
    **{feature: [feature] for feature in ("driver", "compound", "tyre_life", "stint")},
    **dict.fromkeys(["team", "team_performance"], ["driver", "team"]),
    **dict(zip(SECTOR_RATIOS, ([sector] for sector in SECTOR_TIMES))),
    "driver_performance": ["driver"],
}
_ID_AND_LABEL_EXPRS = ["doc_id", f"{MEASURED_LAP_TIME} AS lap_time", "is_test"]


def train_forest(
    laps: DataFrame, output: Output, depth: int = models.FOREST_DEPTH
) -> TrainedModel:
    """Impute missing values in typed `laps` and train the random forest lap time model."""
    return train(
        models.LAP_TIME_FOREST.with_forest_depth(depth),
        impute_laps(_select_source_columns(laps, _FOREST_SOURCES)),
        output,
    )


def train_degradation(cleaned: DataFrame, output: Output) -> TrainedModel:
    """Train the tyre degradation model on cleaned laps and save its top feature importances."""
    trained = train(models.TYRE_DEGRADATION, cleaned, output)
    trained.reports.write(
        "top_features",
        top_features(trained.model, trained.training_rows(), TOP_FEATURES),
    )
    return trained


def train_stint_degradation(laps: DataFrame, output: Output) -> TrainedModel:
    """Train the stint degradation model on typed `laps` and save its label distribution by compound."""
    degradation_by_stint = checkpoint(compute_first_to_last_degradation(laps))
    trained = train(models.STINT_DEGRADATION, degradation_by_stint, output)
    trained.reports.write(
        "degradation_by_compound", compute_degradation_boxplots(degradation_by_stint)
    )
    return trained


def lap_time_ensemble_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    store: str | None = None,
    forest_depth: int = models.FOREST_DEPTH,
) -> DataFrame:
    """Train, evaluate and save the main lap time model, which averages random forest, GBT and linear regression."""
    scored = _train_ensemble(
        Tables(spark, data_dir), Output(spark, output_dir), store, forest_depth
    ).predictions()
    base_prediction_columns = [
        "forest_prediction",
        "boosted_prediction",
        "linear_prediction",
    ]
    return scored.selectExpr(
        *_ID_AND_LABEL_EXPRS, *base_prediction_columns, "prediction"
    )


def lap_time_forest_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    store: str | None = None,
    forest_depth: int = models.FOREST_DEPTH,
) -> DataFrame:
    """Train, evaluate and save the random forest lap time model, using only features known before a lap starts."""
    laps = read_stored_laps(
        Tables(spark, data_dir),
        store,
        REQUIRED_COLUMNS["lap_time_model"],
        optional=_FOREST_SOURCES,
    )
    trained = train_forest(laps, Output(spark, output_dir), forest_depth)
    return trained.predictions().selectExpr(*_ID_AND_LABEL_EXPRS, "prediction")


def degradation_boosted_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Train, evaluate and save the tyre degradation model, using driver, team, tyre and sector ratio features."""
    trained = _clean_and_train_degradation(
        Tables(spark, data_dir), Output(spark, output_dir), store
    )
    return trained.predictions().select(
        "doc_id", "degradation_rate", "is_test", "prediction"
    )


def degradation_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Train the tyre degradation model and return its five most important features or categories."""
    trained = _clean_and_train_degradation(
        Tables(spark, data_dir), Output(spark, output_dir), store
    )
    return spark.read.parquet(trained.reports.path("top_features")).orderBy("place")


def stint_degradation_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Train, evaluate and save the model that predicts time lost per lap over a whole stint."""
    laps = read_stored_laps(
        Tables(spark, data_dir), store, REQUIRED_COLUMNS["stint_degradation"]
    )
    scored = train_stint_degradation(laps, Output(spark, output_dir)).predictions()
    return scored.select(
        *TYRE_SET_KEYS, "stint_length", "degradation_per_lap", "is_test", "prediction"
    )


def score_new_laps(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model: str | None = None,
    store: str | None = None,
    forest_depth: int = models.FOREST_DEPTH,
) -> DataFrame:
    """Score downloaded laps with the lap time ensemble saved at `model`, training one on the store if omitted."""
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    original_keys = struct("driver", "lap_number").alias("own")
    laps = cast_session_laps(repartition_small_scan(tables["session_laps"])).select(
        *_ENSEMBLE_SOURCES, original_keys
    )
    ensemble, lap_features = run_concurrently(
        spark,
        lambda: models.LapModel.load(
            spark, model or _train_ensemble(tables, output, store, forest_depth).path
        ),
        lambda: build_lap_features(laps),
    )
    scored = models.with_residual(
        lap_features.filter(f"{MEASURED_LAP_TIME} IS NOT NULL"), ensemble
    )
    return output.table(
        "scored_laps",
        scored.select(*RACE_KEYS, "own.*", "lap_time", "prediction", "residual"),
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign timed laps to a deterministic 80/20 train/test split."""
    timed_laps = Tables(spark, data_dir).laps().filter("lap_time IS NOT NULL")
    return with_holdout(timed_laps.select("doc_id", *RACE_KEYS, "lap_time"), ["doc_id"])


def standardise_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Standardise the numeric model features and save the scaling parameters for reuse on new data."""
    features = ["lap_number", "stint", "tyre_life", *SECTOR_RATIOS]
    laps = with_sector_features(Tables(spark, data_dir).laps())
    scales = load_scales(
        Output(spark, output_dir).table("feature_scales", fit_scales(laps, features))
    )
    return standardise(laps, scales).select(
        "doc_id", *(f"{feature}_z" for feature in features)
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit and save one-hot indices for the store's drivers and compounds, then encode the topic's laps."""
    tables = Tables(spark, data_dir)
    features = ["driver", "compound"]
    category_indices = Output(spark, output_dir).table(
        "category_slots", fit_category_slots(tables["lap_docs"], features)
    )
    return with_category_slots(
        extract_laps(tables["lap_messages"], features).drop(*RACE_KEYS),
        category_indices,
        features,
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for a baseline that predicts the mean lap time per car and compound."""
    scored = with_group_mean_prediction(
        Tables(spark, data_dir).laps(), [*CAR_KEYS, "compound"], "lap_time"
    )
    return error_metrics(scored, "lap_time").withColumnRenamed("rows", "laps")


def _train_ensemble(
    tables: Tables, output: Output, store: str | None, forest_depth: int
) -> TrainedModel:
    laps = read_stored_laps(
        tables, store, REQUIRED_COLUMNS["lap_time_model"], optional=_ENSEMBLE_SOURCES
    )
    spec = models.LAP_TIME_ENSEMBLE.with_forest_depth(forest_depth)
    return train(
        spec,
        build_lap_features(_select_source_columns(laps, _ENSEMBLE_SOURCES)),
        output,
    )


def _clean_and_train_degradation(
    tables: Tables, output: Output, store: str | None
) -> TrainedModel:
    stored_laps = read_stored_laps(
        tables, store, REQUIRED_COLUMNS["lap_time_model"], optional=_DEGRADATION_SOURCES
    )
    missing_features = [
        feature
        for feature, columns in _FEATURE_SOURCES.items()
        if not get_existing_columns(stored_laps, columns)
    ]
    # Treat missing columns as null when computing the label, consistent with the other jobs.
    laps = _select_source_columns(read_stored_laps(tables, store), _DEGRADATION_SOURCES)
    return train_degradation(
        clean(laps, tables["drivers"], tables["teams"]).drop(*missing_features), output
    )


def _select_source_columns(laps: DataFrame, columns: list[str]) -> DataFrame:
    return laps.select("doc_id", *get_existing_columns(laps, columns))
