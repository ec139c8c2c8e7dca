"""Build feature vectors from lap columns.

All three vectors contain the standardised numeric features. Nulls are imputed with the mean and values
are clipped to the training range, so one corrupt lap cannot cause an extreme linear prediction.

`INDICATORS`, for linear models, adds one-hot encoded categories. `COMPACT`, for trees, adds one target
encoding (`level`) per categorical column: the category's mean label minus the overall mean. A tree can
then separate slow categories from fast ones in a single split. Spark also stores tree training rows
densely and scans every feature in each of hundreds of passes, so a dozen features are much cheaper
than a one-hot encoding.

Spark only splits a feature at its quantiles, which cannot isolate a rare category, however extreme it
is. `BANDED` therefore adds each level's order of magnitude, whose few values are all split candidates.

Every category, however rare, has its own slot and level, stored in a lookup table that is joined to the input.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    OneHotEncoderModel,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from stintwise.ml.scaling import Scale, sql_double
from stintwise.operators.lookup import LookupTable
from stintwise.operators.running import total, with_running
from stintwise.runtime import checkpoint, run_concurrently

BANDED = "banded_features"
COMPACT = "compact_features"
INDICATORS = "indicator_features"

# Target encoding smoothing: shrink each category's mean as if this many rows at the overall mean were added.
_PRIOR_ROWS = 20


class CategoryEncoder:
    """Encodes categorical `columns` by joining a lookup `table` of `feature`, `category`, `slot` and `level`.

    Null and unseen categories get slot 0 and level 0. Any `extra_join_keys` must also match.
    """

    def __init__(
        self,
        table: DataFrame,
        columns: Sequence[str],
        extra_join_keys: Sequence[str] = (),
    ):
        self.table, self.columns = table, list(columns)

        def build_lookup(column: str) -> LookupTable:
            select_exprs = [
                f"category AS {column}",
                f"slot AS {column}_slot",
                f"level AS {column}_level",
            ]
            lookup_df = table.filter(col("feature") == column).selectExpr(
                *select_exprs, *extra_join_keys
            )
            return LookupTable(lookup_df, [column, *extra_join_keys])

        self._lookups = run_concurrently(
            table.sparkSession, *(partial(build_lookup, column) for column in columns)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `<column>_slot` and `<column>_level` for each categorical column."""
        for lookup in self._lookups:
            df = lookup.attach(df)
        return df.fillna(
            0,
            [
                f"{column}_{suffix}"
                for column in self.columns
                for suffix in ("slot", "level")
            ],
        )


def category_statistics(training_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the target encoding (`level`) of each `feature` and `category` from the centred label (`excess`).

    Returns one row per category and `fold`, with the out-of-fold encoding in `outside_level`.
    """
    map_args = ", ".join(f"'{column}', {column}" for column in columns)
    explode_expr = (
        f"explode(CAST(map({map_args}) AS map<string, string>)) AS (feature, category)"
    )
    fold_stats_df = (
        training_df.selectExpr("fold", "excess", explode_expr)
        .filter("category IS NOT NULL")
        .groupBy("feature", "category", "fold")
        .agg(count("*").alias("rows"), F.sum("excess").alias("excess"))
    )
    window = Window.partitionBy("feature", "category")
    totals_df = fold_stats_df.withColumns(
        {f"all_{name}": F.sum(name).over(window) for name in ("rows", "excess")}
    )

    def smooth_mean(mean_expr: str) -> str:
        # Round off floating-point noise that depends on summation order, so refits get identical vectors.
        return f"float(round({mean_expr} * all_rows / (all_rows + {_PRIOR_ROWS}), 9))"

    out_of_fold_mean = "coalesce(try_divide(all_excess - excess, all_rows - rows), 0)"
    levels = [
        f"{smooth_mean('all_excess / all_rows')} AS level",
        f"{smooth_mean(out_of_fold_mean)} AS outside_level",
    ]
    return checkpoint(totals_df.selectExpr("feature", "category", "fold", *levels))


def category_table(stats_df: DataFrame) -> DataFrame:
    """Return one row per category with its `level` and `slot`, a one-based index per feature in code point order."""
    categories_df = stats_df.groupBy("feature", "category").agg(
        F.min("level").alias("level")
    )
    return checkpoint(
        with_running(categories_df, ["feature"], ["category"], slot=total(lit(1)))
    )


def build_vector_stages(
    scales: dict[str, Scale],
    label_scale: Scale,
    encoder: CategoryEncoder,
    output_cols: set[str],
) -> PipelineModel:
    """Build a pipeline that adds the feature vectors in `output_cols` to rows already transformed by `encoder`."""
    scaled = {
        f"{c}_z": f"float({scale.z_score(scale.within_range(c))})"
        for c, scale in scales.items()
    }
    band_unit = sql_double(label_scale.deviation / 8)
    level_cols = [f"{c}_level" for c in encoder.columns]
    bands = {
        f"{c}_band": f"int(sign({c}_level) * log2(1 + abs({c}_level) / {band_unit}))"
        for c in encoder.columns
    }
    stages = [add_columns_stage(scaled | bands)]
    if BANDED in output_cols:
        stages.append(
            VectorAssembler(inputCols=[*scaled, *level_cols, *bands], outputCol=BANDED)
        )
    if COMPACT in output_cols:
        stages.append(
            VectorAssembler(inputCols=[*scaled, *level_cols], outputCol=COMPACT)
        )
    if INDICATORS in output_cols:
        slot_cols, one_hot_cols = (
            [f"{c}_{suffix}" for c in encoder.columns]
            for suffix in ("slot", "indicators")
        )
        if slot_cols:
            max_slots = (
                f"greatest(max(IF(feature = '{c}', slot, 0)), 1) AS {c}_slot"
                for c in encoder.columns
            )
            one_hot_encoder = OneHotEncoder(
                inputCols=slot_cols, outputCols=one_hot_cols, dropLast=False
            )
            stages.append(one_hot_encoder.fit(encoder.table.selectExpr(*max_slots)))
        stages.append(
            VectorAssembler(inputCols=[*scaled, *one_hot_cols], outputCol=INDICATORS)
        )
    return PipelineModel(stages)


def source_columns(pipeline: PipelineModel, features_col: str) -> list[str]:
    """Return the source column of each element in a tree feature vector."""
    return [
        column.rpartition("_")[0]
        for column in _find_assembler(pipeline, features_col).getInputCols()
    ]


def as_array(
    pipeline: PipelineModel, features_col: str, dtype: str = "double"
) -> Column:
    """Build a tree feature vector as an array column, which is much cheaper than assembling and converting it."""
    return expr(
        f"array({', '.join(f'{dtype}({c})' for c in _find_assembler(pipeline, features_col).getInputCols())})"
    )


class IndicatorLayout:
    """Layout of `INDICATORS`: the numeric columns in `numbers`, then one-hot blocks with the sizes in `slots`."""

    def __init__(self, pipeline: PipelineModel):
        encoders = [
            stage for stage in pipeline.stages if isinstance(stage, OneHotEncoderModel)
        ]
        assembler = _find_assembler(pipeline, INDICATORS)
        self.slots = {
            c: size
            for encoder in encoders
            for c, size in zip(encoder.getInputCols(), encoder.categorySizes)
        }
        self.numbers = assembler.getInputCols()[: -len(self.slots) or None]
        self.assemble = PipelineModel([*encoders, assembler]).transform


def add_columns_stage(expressions: dict[str, str]) -> SQLTransformer:
    """Build a stage that adds columns from a mapping of column name to SQL expression."""
    projections = "".join(
        f", {expression} AS {name}" for name, expression in expressions.items()
    )
    return SQLTransformer(statement=f"SELECT *{projections} FROM __THIS__")


def _find_assembler(pipeline: PipelineModel, output_col: str) -> VectorAssembler:
    return next(
        s
        for s in pipeline.stages
        if isinstance(s, VectorAssembler) and s.getOutputCol() == output_col
    )
