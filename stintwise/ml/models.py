"""Specifications, training and persistence for the four models."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import chain

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stintwise.ml.evaluation import with_holdout
from stintwise.ml.preparation import (
    INDICATORS,
    CategoryEncoder,
    category_statistics,
    category_table,
    build_vector_stages,
)
from stintwise.ml.regressors import Boosted, Forest, Linear, Regressor, averaging_stage
from stintwise.ml.scaling import fit_scales, load_scales, sql_double
from stintwise.ml.scoring import batch_transform
from stintwise.operators.cleaning import MEASURED_LAP_TIME
from stintwise.operators.degradation import IS_PLAUSIBLE_RATE
from stintwise.operators.stints import STINT_FEATURES
from stintwise.runtime import run_concurrently
from stintwise.schema import SECTOR_RATIOS, TYRE_SET_KEYS
from stintwise.validation import (
    EmptyInputError,
    MissingColumnsError,
    get_existing_columns,
    require_columns,
)

# Spark requires a maximum tree depth of at most 30. Each level adds a pass and doubles the model size.
FOREST_DEPTH = 7

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelSpec:
    """A model's label, feature columns and regressors. The regressors' predictions are averaged.

    With more than one fold, trees are trained on out-of-fold target encodings. Otherwise a rare
    category's encoding would leak the row's label and bias the splits toward that feature.
    """

    name: str
    label: str
    row_key: Sequence[str]
    categories: Sequence[str]
    numbers: Sequence[str]
    regressors: Sequence[Regressor]
    eligible: str = "true"
    folds: int = 5

    @property
    def features(self) -> list[str]:
        return [*self.categories, *self.numbers]

    def with_forest_depth(self, depth: int) -> "ModelSpec":
        regressors = [
            replace(reg, depth=depth) if isinstance(reg, Forest) else reg
            for reg in self.regressors
        ]
        return replace(self, regressors=regressors)


@dataclass(frozen=True)
class LapModel:
    """A fitted model: a join-based category encoder followed by a Spark ML pipeline."""

    categories: CategoryEncoder
    stages: PipelineModel

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each regressor's prediction column, and their mean as `prediction`."""
        for step in self._steps:
            df = step(df)
        return df

    @cached_property
    def _steps(self) -> list[Callable[[DataFrame], DataFrame]]:
        return [
            self.categories.transform,
            *(batch_transform(stage, self.stages) for stage in self.stages.stages),
        ]

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        spark = self.categories.table.sparkSession
        columns_df = spark.range(1, numPartitions=1).select(
            lit(self.categories.columns).cast("array<string>")
        )
        run_concurrently(
            spark,
            lambda: self.stages.save(f"{path}/stages"),
            lambda: self.categories.table.write.parquet(f"{path}/categories"),
            lambda: columns_df.toDF("columns").write.parquet(
                f"{path}/category_columns"
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LapModel":
        """Load a model written by `save`. The category table stays distributed."""
        (columns,) = spark.read.parquet(f"{path}/category_columns").first()
        encoder = CategoryEncoder(spark.read.parquet(f"{path}/categories"), columns)
        return cls(encoder, PipelineModel.load(f"{path}/stages"))


# Sector ratios and stint features are derived from the lap time itself, so this model only scores
# completed laps. Use LAP_TIME_FOREST to forecast future laps.
LAP_TIME_ENSEMBLE = ModelSpec(
    name="lap_time_ensemble",
    label=MEASURED_LAP_TIME,
    row_key=["doc_id"],
    categories=["driver", "compound"],
    numbers=[
        "lap_number",
        "stint",
        *SECTOR_RATIOS,
        "sector_consistency",
        *STINT_FEATURES,
    ],
    regressors=[
        Forest(trees=200, depth=FOREST_DEPTH),
        Boosted(trees=100, depth=3, rate=0.1),
        Linear(),
    ],
)
LAP_TIME_FOREST = ModelSpec(
    name="lap_time_forest",
    label=MEASURED_LAP_TIME,
    row_key=["doc_id"],
    categories=["driver", "compound"],
    numbers=["lap_number", "stint"],
    regressors=[Forest(trees=100, depth=FOREST_DEPTH)],
)
TYRE_DEGRADATION = ModelSpec(
    name="tyre_degradation",
    label="degradation_rate",
    row_key=["doc_id"],
    categories=["driver", "team", "compound"],
    numbers=[
        "tyre_life",
        "stint",
        *SECTOR_RATIOS,
        "team_performance",
        "driver_performance",
    ],
    regressors=[Boosted(trees=200, depth=4, rate=0.05)],
    eligible=IS_PLAUSIBLE_RATE,
)
STINT_DEGRADATION = ModelSpec(
    name="stint_degradation",
    label="degradation_per_lap",
    row_key=TYRE_SET_KEYS,
    categories=["driver", "compound"],
    numbers=["stint_length"],
    regressors=[Boosted(trees=100, depth=3, rate=0.1)],
    # This label is mostly noise. Trees only reliably beat its mean when trained on the encodings used at inference.
    folds=1,
)


def examples(spec: ModelSpec, df: DataFrame) -> DataFrame:
    """Return the eligible labelled rows with their key, the available features and an `is_test` flag."""
    input_name = f"the input of the {spec.name} model"
    require_columns(df, [*spec.row_key, spec.label], input_name)
    features = get_existing_columns(df, spec.features)
    if not features:
        raise MissingColumnsError(input_name, spec.features)
    if missing := sorted(set(spec.features) - set(features)):
        _log.warning(
            "%s lacks %s; going on with the other features",
            input_name,
            ", ".join(missing),
        )
    labelled_df = df.filter(f"{spec.label} IS NOT NULL").filter(spec.eligible)
    return with_holdout(
        labelled_df.select(*dict.fromkeys([*spec.row_key, *features, spec.label])),
        spec.row_key,
    )


def fit(spec: ModelSpec, training_df: DataFrame) -> LapModel:
    """Fit the preprocessing stages and all regressors on every row of `training_df`."""
    if not (row_count := training_df.count()):
        raise EmptyInputError(f"there are no training rows with a {spec.label}")
    category_cols = get_existing_columns(training_df, spec.categories)
    scales = load_scales(
        fit_scales(
            training_df, [*get_existing_columns(training_df, spec.numbers), spec.label]
        )
    )
    label_scale = scales.pop(spec.label)
    row_hash = f"xxhash64({', '.join(spec.row_key)})"
    df = training_df.selectExpr(
        *get_existing_columns(training_df, spec.features),
        f"{spec.label} AS label",
        f"{spec.label} - {sql_double(label_scale.mean)} AS excess",
        f"{row_hash} AS draw",
        f"pmod({row_hash}, {spec.folds}) AS fold",
    )

    stats_df = category_statistics(df, category_cols)
    encoder = tree_encoder = CategoryEncoder(category_table(stats_df), category_cols)
    if spec.folds > 1:
        out_of_fold_df = stats_df.withColumns(
            {"level": col("outside_level"), "slot": lit(0)}
        )
        tree_encoder = CategoryEncoder(out_of_fold_df, category_cols, ["fold"])
    vector_stages = build_vector_stages(
        scales, label_scale, encoder, {reg.vector for reg in spec.regressors}
    )

    def prepare_features(features_col: str) -> DataFrame:
        return vector_stages.transform(
            (encoder if features_col == INDICATORS else tree_encoder).transform(df)
        )

    fit_fns = [
        partial(
            reg.fit, prepare_features(reg.vector), label_scale, vector_stages, row_count
        )
        for reg in spec.regressors
    ]
    regressor_stages = run_concurrently(training_df.sparkSession, *fit_fns)
    mean_stage = averaging_stage([reg.column for reg in spec.regressors], "prediction")
    return LapModel(
        encoder,
        PipelineModel(
            [*vector_stages.stages, *chain.from_iterable(regressor_stages), mean_stage]
        ),
    )


def with_residual(laps_df: DataFrame, model: LapModel) -> DataFrame:
    """Add a lap time model's `prediction` and the `residual`, which is positive for laps slower than predicted."""
    return model.transform(laps_df).selectExpr(
        *laps_df.columns, "prediction", "lap_time - prediction AS residual"
    )
