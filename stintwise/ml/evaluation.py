"""Train/test splitting and regression metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from stintwise.operators.groups import filter_not_null
from stintwise.operators.lookup import attach

SEED = 42
TEST_PERCENT = 20


def with_holdout(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Flag a pseudo-random 20% of the rows as `is_test`.

    The flag is derived from a hash of `key_cols`, so unlike `randomSplit` it does not depend on
    row order, cluster size or task retries.
    """
    return df.withColumn(
        "is_test",
        expr(f"pmod(xxhash64({SEED}, {', '.join(key_cols)}), 100) < {TEST_PERCENT}"),
    )


def with_group_mean_prediction(
    df: DataFrame, group_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Add each group's mean label as a baseline `prediction`, dropping rows with a null key or label."""
    valid_df = filter_not_null(df, [*group_cols, label_col])
    return attach(
        valid_df,
        valid_df.groupBy(*group_cols).agg(avg(label_col).alias("prediction")),
        group_cols,
    )


def error_metrics(predictions_df: DataFrame, label_col: str) -> DataFrame:
    """Return a single row with the row count (`rows`) and the `mse`, `mae` and `r2` of `prediction`."""
    errors_df = predictions_df.selectExpr(
        f"{label_col} AS label", f"{label_col} - prediction AS error"
    )
    metrics_df = errors_df.selectExpr(
        "count(*) AS rows",
        "avg(error * error) AS mse",
        "avg(abs(error)) AS mae",
        "var_pop(label) AS variance",
    )
    return metrics_df.selectExpr(
        "rows", "mse", "mae", "IF(variance = 0, 1, 1 - mse / variance) AS r2"
    )
