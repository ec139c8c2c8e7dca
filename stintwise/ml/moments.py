"""Compress a large table into a few weighted rows that define the same least-squares problem."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from stintwise.ml.scaling import sql_double
from stintwise.runtime import checkpoint


def compress_by_moments(
    df: DataFrame, group_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Reduce `df` to about one row per group, with a `weight`. The input must be non-empty and have no nulls.

    A linear fit on `numeric_cols` and one-hot encoded `group_cols` depends only on per-group counts and sums,
    and on the overall sums of cross products. Weighted group means preserve the former. Pairs of rows placed
    symmetrically around the largest group's mean restore the within-group scatter lost by averaging.
    """
    col_pairs = list(combinations_with_replacement(numeric_cols, 2))
    scatter_sql = ", ".join(
        f"sum(double({a}) * {b}) - sum({a}) * sum({b}) / count(*)" for a, b in col_pairs
    )
    agg_exprs = [
        "double(count(*)) AS weight",
        *(f"sum({c}) / count(*) AS {c}" for c in numeric_cols),
    ]
    groups_df = checkpoint(
        df.groupBy(*group_cols).agg(
            *map(expr, [f"array({scatter_sql}) AS scatter", *agg_exprs])
        )
    )

    group_id = f"to_json(struct({', '.join(['weight', *group_cols])}))"
    totals = (f"sum(scatter[{index}])" for index in range(len(col_pairs)))
    largest_id, *upper_triangle = groups_df.selectExpr(
        f"max_by({group_id}, struct(weight, {group_id}))", *totals
    ).first()
    offsets = _moment_matching_offsets(upper_triangle, len(numeric_cols))
    offsets_sql = f"IF({group_id} = largest, {_matrix_to_sql(offsets)}, {_matrix_to_sql(np.zeros((1, len(numeric_cols))))})"
    offsets_df = groups_df.withColumn("largest", lit(largest_id)).withColumn(
        "pulls", expr(offsets_sql)
    )
    return offsets_df.withColumn("pull", explode("pulls")).selectExpr(
        *group_cols,
        *(
            f"{c} + pull[{index}] / sqrt(weight) AS {c}"
            for index, c in enumerate(numeric_cols)
        ),
        "weight / size(pulls) AS weight",
    )


def _moment_matching_offsets(
    upper_triangle: Sequence[float], num_cols: int
) -> np.ndarray:
    """Return zero-mean points whose second moments equal the symmetric matrix defined by `upper_triangle`."""
    scatter = np.zeros((num_cols, num_cols))
    scatter[np.triu_indices(num_cols)] = upper_triangle
    eigenvalues, eigenvectors = np.linalg.eigh(scatter, "U")
    # Keep constant columns exactly constant: standardisation would amplify rounding noise into a spurious feature.
    offsets = (eigenvectors * np.sqrt(num_cols * eigenvalues.clip(0))).T * (
        scatter.diagonal() > 0
    )
    return np.concatenate([offsets, -offsets])


def _matrix_to_sql(matrix: np.ndarray) -> str:
    row_exprs = (f"array({', '.join(map(sql_double, row))})" for row in matrix.tolist())
    return f"array({', '.join(row_exprs)})"
