"""Grouped aggregations. All except `reduce_small_groups` combine map-side, so they support groups of any size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, row_number

from stintwise.runtime import get_hot_group_threshold


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def find_hot_groups(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Return the groups that are too large for one task, with their row count in `group_rows`."""
    group_sizes = df.groupBy(*keys).agg(expr("count(*) AS group_rows"))
    return group_sizes.filter(
        f"group_rows > {get_hot_group_threshold(df.sparkSession)}"
    )


def reduce_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    reducer: Callable[[pa.Table, np.ndarray], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    """Reduce each group to one row with its keys and the columns in `schema`. `df` must not contain hot groups.

    `reducer` receives a table of complete groups and their start offsets, and returns the `schema` columns by name.
    """

    def find_group_offsets(table: pa.Table) -> np.ndarray:
        codes = [
            pc.dictionary_encode(
                table[key].combine_chunks(), "encode"
            ).indices.to_numpy()
            for key in keys
        ]
        return np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))

    def reduce_groups(table: pa.Table, offsets: np.ndarray) -> list[pa.RecordBatch]:
        return pa.table(
            {key: table[key].take(offsets) for key in keys} | reducer(table, offsets)
        ).to_batches()

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Buffer the last group of each batch, since it may continue in the next one.
        pending = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*pending, batch])
            offsets = find_group_offsets(table)
            if len(offsets) > 1:
                yield from reduce_groups(table.slice(0, offsets[-1]), offsets[:-1])
            pending = table.slice(offsets[-1]).to_batches()
        if pending:
            yield from reduce_groups(pa.Table.from_batches(pending), np.zeros(1, int))

    partitioned = df.repartition(*keys).sortWithinPartitions(*keys)
    return partitioned.mapInArrow(
        reduce_partition, f"{df.select(*keys).schema.toNullable().toDDL()}, {schema}"
    )


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count the `occurrences` of each distinct non-null value of `column` per group."""
    return (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(*keys, column)
        .agg(expr("count(*) AS occurrences"))
    )


def compute_group_mode(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the most frequent non-null value of `column` per group, choosing the smallest on ties.

    Unlike the built-in `mode`, this never holds all values of a group in one task's memory.
    """
    mode_expr = expr(f"min(struct(-occurrences, {column})).{column} AS {column}")
    return value_counts(df, keys, column).groupBy(*keys).agg(mode_expr)


def newest(
    df: DataFrame, keys: Sequence[str], version: str, *aggregates: Column
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `version` and adding any per-group `aggregates`.

    `version` is a column name or SQL expression. Rows with the same keys and version must be exact duplicates.
    """
    value_columns_sql = ", ".join(column for column in df.columns if column not in keys)
    latest = df.groupBy(*keys).agg(
        expr(f"max_by(struct({value_columns_sql}), {version}) AS _winner"), *aggregates
    )
    return latest.selectExpr("*", "_winner.*").drop("_winner")


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], top_n: int
) -> DataFrame:
    """Return the first `top_n` rows of each group, with a 1-based row number in `place`.

    Spark also applies the limit before the shuffle, so each task sends at most `top_n` rows per group.
    """
    ranked = df.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"place <= {top_n}")
