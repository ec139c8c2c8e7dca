"""Centring and scaling numeric features."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame


def sql_double(value: float) -> str:
    """Format `value` as a SQL double expression with no loss of precision."""
    return f"double('{value!r}')"


class Scale(NamedTuple):
    """Fitted scaling statistics for one feature. Methods return SQL expressions, which can be saved in a model."""

    mean: float
    deviation: float
    lowest: float
    highest: float

    def z_score(self, value: str) -> str:
        """Return SQL that subtracts the mean from `value` and divides by the standard deviation."""
        return f"({value} - {sql_double(self.mean)}) / {sql_double(self.deviation)}"

    def within_range(self, value: str) -> str:
        """Return SQL that clips `value` to the fitted range, imputing null and NaN with the mean."""
        imputed = f"coalesce(nanvl({value}, NULL), {sql_double(self.mean)})"
        return f"least(greatest({imputed}, {sql_double(self.lowest)}), {sql_double(self.highest)})"


def fit_scales(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the mean, population standard deviation and range of each `feature`, ignoring nulls.

    Constant features get a standard deviation of 1. All-null features are treated as a constant 0.
    """
    agg_exprs = [
        f"""struct(coalesce(IF(min({c}) = max({c}), min({c}), avg({c})), 0) AS mean,
                   coalesce(nullif(stddev_pop({c}), 0), 1) AS deviation,
                   coalesce(min({c}), 0D) AS lowest, coalesce(max({c}), 0D) AS highest) AS {c}"""
        for c in features
    ]
    return (
        df.selectExpr(*agg_exprs)
        .unpivot([], list(features), "feature", "scale")
        .select("feature", "scale.*")
    )


def load_scales(scales_df: DataFrame) -> dict[str, Scale]:
    """Collect the output of `fit_scales`, new or saved, to the driver as one `Scale` per feature."""
    return {
        feature: Scale(*stats)
        for feature, *stats in scales_df.select("feature", *Scale._fields).collect()
    }


def standardise(df: DataFrame, scales: Mapping[str, Scale]) -> DataFrame:
    """Add a z-score column `<feature>_z` for each feature in `scales`. Nulls are preserved."""
    return df.selectExpr(
        "*",
        *(
            f"{scale.z_score(feature)} AS {feature}_z"
            for feature, scale in scales.items()
        ),
    )
