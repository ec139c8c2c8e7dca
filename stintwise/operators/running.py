"""Running sums, minima and maxima within ordered groups, without sorting a hot group in one task.

Finishing positions, exact quantiles and as-of joins all use running aggregates. A regular window
processes each group in one task. When a group is too large for that, the rows are range-partitioned
into slices that are scanned in parallel, and each is combined with the aggregate of the preceding slices.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    spark_partition_id,
)

from stintwise.operators.groups import find_hot_groups
from stintwise.operators.lookup import attach
from stintwise.runtime import checkpoint


class RunningAggregate(NamedTuple):
    """An input value, its aggregate function, and a function that merges in a nullable previous result."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    resume: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Define a running sum. `value` must never be null."""
    return RunningAggregate(
        value, F.sum, lambda previous, current: coalesce(previous + current, current)
    )


def lowest(value: Column | str) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, least)


def highest(value: Column | str) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, greatest)


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **columns: RunningAggregate
) -> DataFrame:
    """Add `columns` as running aggregates over the current and preceding rows of each group.

    Rows that tie on `order` are processed in arbitrary order by a single task, so ties must be few.
    """
    df = checkpoint(df)
    if find_hot_groups(df, keys).isEmpty():
        running_window = _cumulative_window(keys, order, Window.currentRow)
        return df.withColumns(
            {
                name: agg.aggregate(agg.value).over(running_window)
                for name, agg in columns.items()
            }
        )
    return _with_sliced_running_aggregates(df, keys, order, columns)


def _with_sliced_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to ensure both consumers below see the same slices.
    sliced = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )
    slice_keys = [*keys, "_slice"]

    slice_aggregates = sliced.groupBy(*slice_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
    )
    preceding_window = _cumulative_window(keys, ["_slice"], -1)
    prefix_aggregates = slice_aggregates.select(
        *slice_keys,
        count("*").over(preceding_window).alias("_slices_before"),
        *(
            agg.aggregate(name).over(preceding_window).alias(name)
            for name, agg in columns.items()
        ),
    )
    # Only a slice's first group can start in an earlier slice, so this leaves at most one row per slice.
    prefix_aggregates = prefix_aggregates.filter("_slices_before > 0").drop(
        "_slices_before"
    )

    running_window = _cumulative_window(slice_keys, order, Window.currentRow)
    merged = {
        name: agg.resume(col(name), agg.aggregate(agg.value).over(running_window))
        for name, agg in columns.items()
    }
    return (
        attach(sliced, prefix_aggregates, slice_keys).withColumns(merged).drop("_slice")
    )


def _cumulative_window(
    keys: Sequence[str], order: Sequence[Column | str], frame_end: int
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
