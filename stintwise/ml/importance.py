"""Feature importances for gradient-boosted models, broken down by category."""

from collections.abc import Iterator

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from stintwise.ml.models import LapModel
from stintwise.ml.preparation import as_array, source_columns
from stintwise.ml.scoring import leaf_sums
from stintwise.runtime import checkpoint


def compute_feature_importances(model: LapModel, training_df: DataFrame) -> DataFrame:
    """Return the gain-based `importance` of each `feature`, with one row per category, e.g. 'compound_SOFT'.

    A split changes each row's prediction from the parent's value to a child's. Its gain (the reduction in
    squared error) is the sum of these squared changes, and is attributed to the split feature. For a
    categorical feature, each row's gain goes to that row's category, or to the plain feature name if the
    category is null. Importances sum to 1, unless no tree has a split.
    """
    gbt = next(
        stage for stage in model.stages.stages if isinstance(stage, GBTRegressionModel)
    )
    source_cols = source_columns(model.stages, gbt.getFeaturesCol())
    category_cols = model.categories.columns
    features = sorted(set(source_cols))
    leaf_gains = [
        np.array(
            [
                [gains[c] for c in features]
                for gains in _gains_by_leaf(tree._java_obj.rootNode(), source_cols)
            ]
        )
        for tree in gbt.trees
    ]
    row_gains = leaf_sums(gbt, leaf_gains, as_array(model.stages, gbt.getFeaturesCol()))
    row_gains_df = model.transform(training_df).select(
        *category_cols, row_gains.alias("moves")
    )
    totals_df = row_gains_df.groupBy(*category_cols).agg(
        *(expr(f"sum(moves[{i}]) AS {c}_gain") for i, c in enumerate(features))
    )

    name_exprs = {
        c: f"concat_ws('_', '{c}', {c})" if c in category_cols else f"'{c}'"
        for c in features
    }
    stack_args = ", ".join(
        f"{name_expr}, {c}_gain" for c, name_expr in name_exprs.items()
    )
    by_feature = totals_df.selectExpr(
        f"stack({len(name_exprs)}, {stack_args}) AS (feature, gain)"
    ).groupBy("feature")
    gains_df = checkpoint(by_feature.agg(F.sum("gain").alias("gain")))
    return gains_df.select(
        "feature",
        (col("gain") / (gains_df.agg(F.sum("gain")).first()[0] or 1)).alias(
            "importance"
        ),
    )


def top_features(model: LapModel, training_df: DataFrame, places: int) -> DataFrame:
    """Return the top `places` rows of `compute_feature_importances`, with their rank in `place`."""
    top_rows = (
        compute_feature_importances(model, training_df)
        .orderBy(desc("importance"), "feature")
        .take(places)
    )
    ranked_rows = [(rank, *row) for rank, row in enumerate(top_rows, 1)]
    return training_df.sparkSession.createDataFrame(
        ranked_rows, "place int, feature string, importance double"
    )


def _gains_by_leaf(node, names: list[str]) -> Iterator[dict[str, float]]:
    """For each leaf under a JVM tree node, left to right, yield its path's squared prediction changes by feature."""
    if not node.numDescendants():
        yield dict.fromkeys(names, 0.0)
        return
    feature = names[node.split().featureIndex()]
    parent_prediction = node.prediction()
    for child in (node.leftChild(), node.rightChild()):
        delta = child.prediction() - parent_prediction
        for gains in _gains_by_leaf(child, names):
            yield gains | {feature: gains[feature] + delta**2}
