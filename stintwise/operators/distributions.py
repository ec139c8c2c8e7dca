"""Summary statistics, box plots, histograms and density curves as DataFrames.

Value counts are computed first: timing has a fixed resolution, so there are far fewer distinct values
than laps, and later passes read only the counts. Session times have high cardinality, so
whole-column summaries store their counts compactly in sorted runs.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    when,
)

from stintwise.operators.groups import value_counts
from stintwise.operators.lookup import attach
from stintwise.operators.quantiles import (
    SKETCH_ACCURACY,
    Quantile,
    compute_exact_quantiles,
    compute_quantiles_from_runs,
    explode_runs,
    build_sorted_runs,
)
from stintwise.runtime import checkpoint

# The IQR multiplier for box plot fences, and the tolerance within which a value still counts as inside.
FENCE_DISTANCE, FENCE_TOLERANCE = 1.5, 1e-9
DENSITY_POINTS = 200
# Binning at this resolution and truncating the kernel at this many bandwidths keeps the error under 0.3%.
_CELLS_PER_BANDWIDTH, _KERNEL_REACH = 64, 9
_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each of `columns`."""
    runs = build_sorted_runs(df, columns)
    # Centre the moments on the median to avoid losing precision when values are large and close together.
    moments = (
        explode_runs(
            attach(runs, compute_quantiles_from_runs(runs, _QUARTILES), ["column_name"])
        )
        .groupBy("column_name", "q1", "median", "q3")
        .agg(
            expr("sum(occurrences) AS value_count"),
            expr("sum(occurrences * (value - median)) AS offsets"),
            expr("sum(occurrences * (value - median) * (value - median)) AS squares"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
        )
    )
    summary = moments.selectExpr(
        "column_name",
        "value_count",
        "median + offsets / value_count AS mean_value",
        "sqrt(try_divide(squares - offsets * offsets / value_count, value_count - 1)) AS std_value",
        "min_value",
        "q1 AS p25",
        "median AS p50",
        "q3 AS p75",
        "max_value",
    )
    column_names = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    return column_names.join(summary, "column_name", "left").fillna({"value_count": 0})


def describe_approx(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact count, mean, min and max, and approximate quartiles, of each of `columns` in one pass."""
    summary = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name")
        .agg(
            F.count("value").alias("value_count"),
            avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            percentile_approx("value", [0.25, 0.5, 0.75], SKETCH_ACCURACY).alias(
                "quartiles"
            ),
            F.max("value").alias("max_value"),
        )
    )
    quartiles = [
        f"quartiles[{index}] AS {name}"
        for index, name in enumerate(["p25", "p50", "p75"])
    ]
    return summary.selectExpr(
        "column_name", "value_count", "mean_value", "min_value", *quartiles, "max_value"
    )


def compute_boxplot_stats(
    df: DataFrame, key: str, column: str, count_name: str
) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of `column` for each non-null `key`."""
    counts, quartiles = _compute_counts_and_quartiles(
        df.filter(f"{key} IS NOT NULL"), [key], column
    )
    fence_offset = f"{FENCE_DISTANCE}D * (q3 - q1) + {FENCE_TOLERANCE}D"
    return (
        attach(counts, quartiles, [key])
        .withColumn(
            "is_inside",
            expr(f"{column} BETWEEN q1 - ({fence_offset}) AND q3 + ({fence_offset})"),
        )
        .groupBy(key)
        .agg(
            F.sum("occurrences").alias(count_name),
            *(F.max(quartile).alias(quartile) for quartile in ("q1", "median", "q3")),
            expr(f"min({column}) FILTER (WHERE is_inside) AS whisker_low"),
            expr(f"max({column}) FILTER (WHERE is_inside) AS whisker_high"),
            expr("sum(IF(is_inside, 0, occurrences)) AS outliers"),
        )
    )


def histogram(
    df: DataFrame, keys: Sequence[str], column: str, count_name: str
) -> DataFrame:
    """Compute an equal-width histogram of `column` for each group, omitting empty bins.

    The number of bins is the larger of those given by Sturges' rule and the Freedman-Diaconis rule.
    """
    counts, quartiles = _compute_counts_and_quartiles(df, keys, column)
    ranges = counts.groupBy(*keys).agg(
        F.sum("occurrences").alias("n"),
        F.min(column).alias("low"),
        F.max(column).alias("high"),
    )
    # The bit length of n - 1 is the ceiling of log2(n), without rounding errors at powers of two.
    sturges = "length(bin(n - 1)) + 1"
    freedman_diaconis = "ceil(try_divide((high - low) * cbrt(n), 2 * (q3 - q1)))"
    bin_specs = ranges.join(quartiles, list(keys)).selectExpr(
        *keys,
        "low",
        "high",
        f"IF(high = low, 1, greatest({sturges}, {freedman_diaconis})) AS bins",
    )
    bin_number = (
        f"least(floor(try_divide({column} - low, high - low) * bins), bins - 1) + 1"
    )
    return (
        attach(counts, bin_specs, keys)
        .groupBy(
            *keys,
            expr(bin_number).alias("bin"),
            "bins",
            "low",
            expr("(high - low) / bins AS width"),
        )
        .agg(F.sum("occurrences").alias(count_name))
        .selectExpr(
            *keys,
            "bin",
            "bins",
            "low + (bin - 1) * width AS bin_start",
            "low + bin * width AS bin_end",
            count_name,
        )
    )


def density(df: DataFrame, column: str, num_points: int = DENSITY_POINTS) -> DataFrame:
    """Compute a Gaussian kernel density estimate of `column` on an evenly spaced grid, using Scott's bandwidth.

    Values are grouped into weighted bins, and each bin contributes only to nearby grid points.
    The result is empty if `column` has fewer than two distinct values.
    """
    spark = df.sparkSession
    count, low, high, stddev = df.agg(
        F.count(column), F.min(column), F.max(column), F.stddev(column)
    ).first()
    if low == high:
        return spark.createDataFrame(
            [], f"point int, {column} double, bandwidth double, density double"
        )
    bandwidth = stddev * count**-0.2
    step = (high - low) / (num_points - 1)
    point, centre = col("point"), col("centre")
    position = when(point == num_points - 1, high).otherwise(low + point * step)

    bins = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(floor((col(column) - low) / bandwidth * _CELLS_PER_BANDWIDTH))
        .agg(avg(column).alias("centre"), F.count("*").alias("weight"))
    )
    first_point = greatest(
        floor((centre - low - _KERNEL_REACH * bandwidth) / step), lit(0)
    )
    last_point = least(
        ceil((centre - low + _KERNEL_REACH * bandwidth) / step), lit(num_points - 1)
    )
    kernel = exp(-0.5 * ((position - centre) / bandwidth) ** 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    densities = (
        bins.withColumn("point", explode(sequence(first_point, last_point)))
        .groupBy("point")
        .agg((F.sum(kernel * col("weight")) / count).alias("density"))
    )
    return (
        spark.range(num_points)
        .toDF("point")
        .join(densities, "point", "left")
        .select(
            point.cast("int"),
            position.alias(column),
            lit(bandwidth).alias("bandwidth"),
            "density",
        )
        .fillna({"density": 0.0})
    )


def _compute_counts_and_quartiles(
    df: DataFrame, keys: Sequence[str], column: str
) -> tuple[DataFrame, DataFrame]:
    counts = checkpoint(value_counts(df, keys, column))
    quantile_specs = {
        name: Quantile(column, fraction) for name, fraction in _QUARTILES.items()
    }
    return counts, compute_exact_quantiles(
        counts, keys, quantile_specs, weight="occurrences"
    )
