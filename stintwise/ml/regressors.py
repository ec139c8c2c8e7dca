"""Regressors that can be combined into a model.

Each is fitted on all `row_count` training rows, which have a `label`, a pseudo-random `draw` and the outputs of
`vector_stages`, and returns the pipeline stages that add its prediction `column`. Trees are trained with Spark ML on
small tables, for its lower startup cost per pass, and with the `trees` module on large ones, for its lower per-row cost.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit

from stintwise.ml.evaluation import SEED
from stintwise.ml.moments import compress_by_moments
from stintwise.ml.preparation import (
    BANDED,
    COMPACT,
    INDICATORS,
    IndicatorLayout,
    add_columns_stage,
    as_array,
)
from stintwise.ml.scaling import Scale, sql_double
from stintwise.ml.trees import fit_boosted_trees, fit_random_forest
from stintwise.runtime import checkpoint, get_tree_binning_threshold

_MAX_TASK_ROWS = 500_000
# Small tables are still split into up to this many partitions, regardless of cluster size.
_SMALL_TABLE_TASKS = 8


@dataclass(frozen=True)
class Forest:
    """Random forest in which each tree has its own bootstrap sample of all rows and splits consider all features."""

    column: ClassVar[str] = "forest_prediction"
    vector: ClassVar[str] = COMPACT

    trees: int
    depth: int

    def fit(
        self,
        df: DataFrame,
        label_scale: Scale,
        vector_stages: PipelineModel,
        row_count: int,
    ) -> list[Transformer]:
        estimator = RandomForestRegressor(
            featuresCol=self.vector,
            predictionCol="forest_excess",
            numTrees=self.trees,
            maxDepth=self.depth,
            featureSubsetStrategy="all",
            seed=SEED,
        )
        # Centre the labels: on tiny inputs a tree can get an empty sample and predict 0, which is then the mean.
        mean_sql = sql_double(label_scale.mean)
        centred_sql = f"label - {mean_sql}"
        if row_count > get_tree_binning_threshold(df.sparkSession):
            # Prefer `rint`: `round` converts through a decimal string, which costs as much as all of a row's features.
            label = expr(
                f"IF(abs({centred_sql}) < 1e6D, rint(({centred_sql}) * 1e9D) / 1e9D, round({centred_sql}, 9))"
            )
            forest = fit_random_forest(
                estimator,
                _with_feature_array(
                    df.withColumn("label", label), vector_stages, self.vector
                ),
                row_count,
            )
        else:
            centred_df = df.selectExpr(
                "draw", self.vector, f"round({centred_sql}, 9) AS label"
            )
            # All trees are trained in the same few passes, so even small partitions have enough work.
            forest = estimator.fit(
                _repartition_deterministically(centred_df, "draw", min_task_rows=1_000)
            )
        return [
            forest,
            add_columns_stage(
                {self.column: label_scale.within_range(f"forest_excess + {mean_sql}")}
            ),
        ]


@dataclass(frozen=True)
class Boosted:
    """Gradient-boosted trees with squared error loss."""

    column: ClassVar[str] = "boosted_prediction"
    vector: ClassVar[str] = BANDED

    trees: int
    depth: int
    rate: float

    def fit(
        self,
        df: DataFrame,
        label_scale: Scale,
        vector_stages: PipelineModel,
        row_count: int,
    ) -> list[Transformer]:
        estimator = GBTRegressor(
            featuresCol=self.vector,
            predictionCol=self.column,
            weightCol="weight",
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.rate,
            seed=SEED,
        )
        if row_count > get_tree_binning_threshold(df.sparkSession):
            return [
                fit_boosted_trees(
                    estimator,
                    _with_feature_array(df, vector_stages, self.vector),
                    row_count,
                )
            ]
        # Each level of each tree is a separate lightweight pass, so small partitions would only add overhead.
        return [
            estimator.fit(
                _repartition_deterministically(
                    _aggregate_duplicate_vectors(df, self.vector),
                    self.vector,
                    min_task_rows=15_000,
                )
            )
        ]


@dataclass(frozen=True)
class Linear:
    """Least-squares linear regression with an intercept."""

    column: ClassVar[str] = "linear_prediction"
    vector: ClassVar[str] = INDICATORS

    def fit(
        self,
        df: DataFrame,
        label_scale: Scale,
        vector_stages: PipelineModel,
        row_count: int,
    ) -> list[Transformer]:
        # One-hot features are collinear with the intercept. A tiny L2 penalty selects the minimum-norm
        # solution, which keeps predictions for unseen categories reasonable.
        estimator = LinearRegression(
            featuresCol=self.vector,
            predictionCol=self.column,
            weightCol="weight",
            regParam=1e-6,
            maxIter=500,
        )
        if row_count <= get_tree_binning_threshold(df.sparkSession):
            return [estimator.fit(_aggregate_duplicate_vectors(df, self.vector))]
        # Compress first: with thousands of categories the solver is iterative, and each iteration would scan all rows.
        layout = IndicatorLayout(vector_stages)
        label_mean = lit(label_scale.mean)
        centred_df = df.withColumn("label", col("label") - label_mean)
        compressed_df = compress_by_moments(
            centred_df, list(layout.slots), [*layout.numbers, "label"]
        )
        return [
            estimator.fit(
                layout.assemble(
                    compressed_df.withColumn("label", col("label") + label_mean)
                )
            )
        ]


Regressor = Forest | Boosted | Linear


def averaging_stage(input_cols: Sequence[str], output_col: str) -> Transformer:
    """Build a stage that adds the unweighted mean of `input_cols` as `output_col`."""
    return add_columns_stage(
        {output_col: f"({' + '.join(input_cols)}) / {len(input_cols)}"}
    )


def _with_feature_array(
    df: DataFrame, vector_stages: PipelineModel, features_col: str
) -> DataFrame:
    return df.withColumn(features_col, as_array(vector_stages, features_col, "float"))


def _aggregate_duplicate_vectors(df: DataFrame, features_col: str) -> DataFrame:
    """Aggregate duplicate vectors to a mean label and weight. Equivalent under squared error without sampling."""
    return checkpoint(
        df.groupBy(features_col).agg(
            avg("label").alias("label"), count("*").alias("weight")
        )
    )


def _repartition_deterministically(
    df: DataFrame, partition_key: str, min_task_rows: int
) -> DataFrame:
    """Partition and sort based only on the data, so seeded sampling is reproducible across clusters and retries."""
    row_count = df.count()
    num_partitions = max(
        1,
        min(row_count // min_task_rows, _SMALL_TABLE_TASKS),
        row_count // _MAX_TASK_ROWS,
    )
    return checkpoint(
        df.repartition(num_partitions, partition_key).sortWithinPartitions(*df.columns)
    )
