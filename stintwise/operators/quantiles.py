"""Exact per-group quantiles that scale to groups of any size.

The quantile q of n sorted values is at position q(n - 1), linearly interpolated between the two adjacent values.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from stintwise.operators.groups import reduce_small_groups
from stintwise.operators.lookup import attach, dispatch_by_group_size
from stintwise.operators.running import total, with_running
from stintwise.runtime import checkpoint

# Accuracy of the approximate variants: the relative rank error is at most 1/2,000.
SKETCH_ACCURACY = 2_000
# Minimum column count at which sorting as one matrix outweighs the cost of transferring the rows to NumPy.
_MANY_COLUMNS = 4
_UNIT_WEIGHT = "1L"
# Order-preserving, log-scale buckets (`_band`), each about 0.4% wide. All doubles fit in under 400,000 buckets.
_BUCKET_SQL = "int(256 * greatest(least(signum(_value) * log1p(abs(double(_value))), 710D), -710D))"
# Number of Arrow batches (10,000 rows each by default) that a task sorts at a time.
_SORTED_BATCHES = 25
_RUN_SCHEMA = "column_name string, _band long, _weight long, _values array<double>, _counts array<int>"


class Quantile(NamedTuple):
    column: str
    fraction: float


def compute_exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    wanted: Mapping[str, Quantile],
    weight: str = _UNIT_WEIGHT,
) -> DataFrame:
    """Return one row per group with a column for each quantile in `wanted`, ignoring nulls.

    `weight` names a frequency column. The built-in `percentile` buffers all of a group's values in
    one task, so it is only used for groups known to be small. For hot groups, values are counted
    per bucket, and those in a bucket containing a quantile are ranked across the cluster.
    """
    return dispatch_by_group_size(
        rows,
        keys,
        _compute_quantiles_in_memory,
        _compute_quantiles_by_rank,
        keys,
        wanted,
        weight,
    )


def build_sorted_runs(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null value in `columns`, in one pass and without a shuffle.

    Each output row is a run: the sorted distinct values and counts for one chunk of `rows`, `column_name` and bucket.
    """

    def build_column_runs(name: str, column: pa.ChunkedArray) -> pa.RecordBatch:
        # Adding zero normalises -0.0 to 0.0, matching Spark's grouping.
        values, counts = np.unique(
            column.drop_null().to_numpy() + 0, return_counts=True
        )
        # Here the bucket ID comes from the sign, the exponent and the top eight mantissa bits.
        buckets = (np.abs(values).view(np.int64) >> 44) * np.where(values < 0, -1, 1)
        bucket_ids, offsets = np.unique(buckets, return_index=True)
        lists = (
            pa.ListArray.from_arrays(np.r_[offsets, len(values)], arr)
            for arr in (values, np.int32(counts))
        )
        names = ["column_name", "_band", "_weight", "_values", "_counts"]
        return pa.record_batch(
            [
                pa.repeat(name, len(bucket_ids)),
                bucket_ids,
                np.add.reduceat(counts, offsets),
                *lists,
            ],
            names,
        )

    def build_partition_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.Table.from_batches, batched(batches, _SORTED_BATCHES)):
            yield from (
                build_column_runs(name, chunk[name])
                for name in columns
                if chunk[name].null_count < len(chunk)
            )

    return checkpoint(
        rows.selectExpr(*(f"double({c}) AS {c}" for c in columns)).mapInArrow(
            build_partition_runs, _RUN_SCHEMA
        )
    )


def explode_runs(runs: DataFrame) -> DataFrame:
    """Explode the output of `build_sorted_runs` into one row per `value`, with its `occurrences` in that run."""
    exploded = runs.selectExpr("*", "posexplode(_values) AS (_index, value)")
    return exploded.withColumn("occurrences", expr("bigint(_counts[_index])")).drop(
        "_values", "_counts", "_index"
    )


def compute_quantiles_from_runs(
    runs: DataFrame, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles per `column_name` from `build_sorted_runs` output, exploding only the buckets needed."""
    keys = ["column_name"]
    wanted = {name: Quantile("value", fraction) for name, fraction in fractions.items()}
    values = explode_runs(
        _filter_quantile_buckets(runs.withColumn("_column", lit("value")), keys, wanted)
    )
    return _interpolate_quantiles(
        values.withColumns({"_value": col("value"), "_weight": col("occurrences")}),
        keys,
        wanted,
    )


def _compute_quantiles_in_memory(
    rows: DataFrame, keys: Sequence[str], wanted: Mapping[str, Quantile], weight: str
) -> DataFrame:
    if (
        weight == _UNIT_WEIGHT
        and len({quantile.column for quantile in wanted.values()}) >= _MANY_COLUMNS
    ):
        return _compute_quantiles_vectorised(rows, list(keys), wanted)

    def build_quantile_expr(quantile: Quantile) -> Column:
        # Spark computes identical aggregates once, so all quantiles of a column share one buffer.
        fractions = [
            other.fraction
            for other in wanted.values()
            if other.column == quantile.column
        ]
        fractions_sql = ", ".join(f"{fraction}D" for fraction in fractions)
        index = fractions.index(quantile.fraction)
        return expr(
            f"percentile({quantile.column}, array({fractions_sql}), {weight})[{index}]"
        )

    return rows.groupBy(*keys).agg(
        *(
            build_quantile_expr(quantile).alias(name)
            for name, quantile in wanted.items()
        )
    )


def _compute_quantiles_vectorised(
    rows: DataFrame, keys: list[str], wanted: Mapping[str, Quantile]
) -> DataFrame:
    """Reproduce `percentile` for small groups in NumPy, avoiding its map of boxed values per group and column."""
    fractions = np.array([quantile.fraction for quantile in wanted.values()])

    def compute_group_quantiles(
        table: pa.Table, offsets: np.ndarray
    ) -> dict[str, pa.Array]:
        flat_values = table["_values"].combine_chunks().flatten()
        values, is_valid = (
            arr.to_numpy(False).reshape(len(table), -1)
            for arr in (flat_values, flat_values.is_valid())
        )
        # Nulls are converted to NaN, which sorts last.
        values = np.concatenate(
            [np.sort(group, axis=0) for group in np.split(values, offsets[1:])]
        )
        counts = np.add.reduceat(is_valid, offsets, dtype=int)
        position = (counts - 1).clip(0) * fractions
        lower_pos = np.floor(position)
        upper_pos = np.ceil(position)
        lower, upper = (
            np.take_along_axis(values, offsets[:, None] + pos.astype(int), 0)
            for pos in (lower_pos, upper_pos)
        )
        quantiles = np.where(
            lower == upper,
            lower,
            (upper_pos - position) * lower + (position - lower_pos) * upper,
        )
        flat_quantiles = pa.array(quantiles.ravel(), mask=counts.ravel() == 0)
        return {
            "_values": pa.ListArray.from_arrays(
                np.arange(0, quantiles.size + 1, len(fractions)), flat_quantiles
            )
        }

    values = array(
        *(expr(f"double({quantile.column})") for quantile in wanted.values())
    )
    result = reduce_small_groups(
        rows.select(*keys, values.alias("_values")),
        keys,
        compute_group_quantiles,
        "_values array<double>",
    )
    return result.select(
        *keys, *(col("_values")[index].alias(name) for index, name in enumerate(wanted))
    )


def _compute_quantiles_by_rank(
    rows: DataFrame, keys: Sequence[str], wanted: Mapping[str, Quantile], weight: str
) -> DataFrame:
    columns = sorted({quantile.column for quantile in wanted.values()})
    values = rows.withColumn("_weight", expr(weight)).unpivot(
        [*keys, "_weight"], columns, "_column", "_value"
    )
    # Keep nulls with zero weight so that an all-null series still appears in the output.
    bucketed = values.withColumns(
        {"_band": expr(_BUCKET_SQL), "_weight": expr("IF(_value IS NULL, 0, _weight)")}
    )
    return _interpolate_quantiles(
        _filter_quantile_buckets(bucketed, keys, wanted), keys, wanted
    )


def _quantile_position_sql(quantile: Quantile) -> str:
    return f"(_size - 1) * {quantile.fraction}D"


def _filter_quantile_buckets(
    rows: DataFrame, keys: Sequence[str], wanted: Mapping[str, Quantile]
) -> DataFrame:
    """Keep rows in buckets needed for interpolation; add `_below` (weight of lower buckets) and `_size` (total weight)."""
    bucket_keys = [*keys, "_column", "_band"]
    series_window = Window.partitionBy(*keys, "_column")
    bucket_weights = rows.groupBy(*bucket_keys).agg(
        expr("coalesce(sum(_weight), 0) AS _weight")
    )
    weight_below = F.sum("_weight").over(series_window.orderBy("_band")) - col(
        "_weight"
    )
    bucket_stats = bucket_weights.withColumns(
        {"_size": F.sum("_weight").over(series_window), "_below": weight_below}
    )
    predicates = (
        f"_column = '{q.column}' AND _below <= ceil({_quantile_position_sql(q)}) AND _below + _weight > floor({_quantile_position_sql(q)})"
        for q in wanted.values()
    )
    return attach(
        rows,
        bucket_stats.filter(" OR ".join(["_size = 0", *predicates])).drop("_weight"),
        bucket_keys,
        "inner",
    )


def _interpolate_quantiles(
    values: DataFrame, keys: Sequence[str], wanted: Mapping[str, Quantile]
) -> DataFrame:
    """Interpolate quantiles from the `_value` and `_weight` pairs in the selected buckets."""
    bucket_keys = [*keys, "_column", "_band"]
    counts = values.groupBy(*bucket_keys, "_size", "_below", "_value").agg(
        F.sum("_weight").alias("_weight")
    )
    ranked = with_running(counts, bucket_keys, ["_value"], _rank=total("_weight"))

    def build_quantile_expr(quantile: Quantile) -> Column:
        column_filter = f"_column = '{quantile.column}'"
        position = _quantile_position_sql(quantile)
        lower, upper = (
            f"min(IF({column_filter} AND _below + _rank > {round_fn}({position}), _value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        upper_weight = f"max(IF({column_filter}, ({position}) % 1, NULL))"
        return expr(
            f"IF({lower} = {upper}, {lower}, (1 - {upper_weight}) * {lower} + {upper_weight} * {upper})"
        )

    return ranked.groupBy(*keys).agg(
        *(
            build_quantile_expr(quantile).alias(name)
            for name, quantile in wanted.items()
        )
    )
