"""Fit weights for the components of a forecast race time, using official gaps as labels."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stintwise.operators.lookup import attach
from stintwise.runtime import checkpoint
from stintwise.schema import RACE_KEYS

# Weather is excluded because it affects every car in a race equally and so cannot explain gaps.
GAP_FEATURES = [
    "base_time",
    "degradation_impact",
    "consistency_impact",
    "team_impact",
    "driver_impact",
]
DEFAULT_GAP_WEIGHTS = dict.fromkeys(GAP_FEATURES, 1.0)


def fit_gap_weights(cars_df: DataFrame) -> dict[str, float]:
    """Fit a ridge regression of `actual_gap` on within-race differences, regularised toward the default weights.

    The penalty is the squared distance from the defaults, so they are returned unchanged if no gaps are known.
    """
    columns = [*GAP_FEATURES, "actual_gap"]
    moments = [
        expr(f"count(*) * covar_pop({a}, {b}) AS {a}_{b}")
        for a in GAP_FEATURES
        for b in columns
    ]
    per_race_df = (
        cars_df.filter("actual_gap IS NOT NULL")
        .groupBy(*RACE_KEYS)
        .agg(*moments)
        .drop(*RACE_KEYS)
    )
    scatter = np.reshape(
        per_race_df.groupBy().sum().fillna(0).first(), (len(GAP_FEATURES), len(columns))
    )
    weights = np.linalg.solve(
        scatter[:, :-1] + np.eye(len(GAP_FEATURES)), scatter[:, -1] + 1
    )
    return dict(zip(GAP_FEATURES, weights.tolist()))


def with_predicted_gap(cars_df: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Add `prediction`: each car's weighted race time minus the fastest in its race."""
    scored_df = checkpoint(
        cars_df.withColumn(
            "score", sum(col(name) * weights[name] for name in GAP_FEATURES)
        )
    )
    best_scores_df = scored_df.groupBy(*RACE_KEYS).agg(
        F.min("score").alias("best_score")
    )
    return attach(scored_df, best_scores_df, RACE_KEYS).selectExpr(
        *cars_df.columns, "score - best_score AS prediction"
    )
