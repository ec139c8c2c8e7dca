"""Imputation of missing lap values using per-race medians and modes."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.operators.groups import compute_group_mode, reduce_small_groups
from stintwise.operators.lookup import LookupTable, dispatch_by_group_size
from stintwise.operators.quantiles import (
    SKETCH_ACCURACY,
    Quantile,
    compute_exact_quantiles,
)
from stintwise.schema import (
    LAP_COLUMNS,
    NUMERIC_COLUMNS,
    PIT_TIMES,
    RACE_KEYS,
    STORED_TYPES,
    TEXT_COLUMNS,
    UNKNOWN,
)
from stintwise.validation import get_existing_columns

# Pit times are not imputed, because a null means the car did not stop.
IMPUTABLE_COLUMNS = [column for column in LAP_COLUMNS if column not in PIT_TIMES]
# With at least this many columns, shuffling each lap once is cheaper than unpivoting and counting its values.
_MANY_MODES = 6


class RaceImputer:
    """Imputes lap columns with per-race fill values that are computed once and reused.

    Numeric columns use the median, which is approximate unless `exact` is set. String and boolean columns
    use the mode, choosing the smallest value on ties. If a column is entirely null in a race, strings
    become 'Unknown' and other types stay null. Additional quantiles in `further` are computed in the same
    pass as the exact medians and added as columns of `lookup`.
    """

    def __init__(
        self,
        laps: DataFrame,
        columns: Sequence[str] = IMPUTABLE_COLUMNS,
        exact: bool = True,
        further: Mapping[str, Quantile] | None = None,
    ):
        self.columns = get_existing_columns(laps, columns)
        numeric = [column for column in self.columns if column in NUMERIC_COLUMNS]
        categorical = [
            column for column in self.columns if column not in NUMERIC_COLUMNS
        ]
        if numeric and categorical:
            fill_values = _compute_medians(laps, numeric, exact, further or {}).join(
                _compute_modes(laps, categorical), RACE_KEYS, "left"
            )
        else:
            fill_values = (
                _compute_medians(laps, numeric, exact, further or {})
                if numeric
                else _compute_modes(laps, categorical)
            )
        self.lookup = LookupTable(
            fill_values.withColumnsRenamed(
                {c: _fill_column_name(c) for c in self.columns}
            ),
            RACE_KEYS,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute nulls in `df` and record the number of imputed values per row in `filled`.

        The join is skipped if `df` already has the `lookup` columns.
        """
        base_columns = [
            column
            for column in df.columns
            if column in RACE_KEYS or column not in self.lookup.table.columns
        ]
        joined = self.lookup.attach(df) if base_columns == df.columns else df
        fill_exprs = {
            column: (
                f"coalesce({_fill_column_name(column)}, '{UNKNOWN}')"
                if column in TEXT_COLUMNS
                else _fill_column_name(column)
            )
            for column in get_existing_columns(df, self.columns)
        }
        imputed_count_sql = " + ".join(
            f"int({column} IS NULL AND {expr} IS NOT NULL)"
            for column, expr in fill_exprs.items()
        )
        return joined.selectExpr(
            *(
                f"coalesce({c}, {fill_exprs[c]}) AS {c}" if c in fill_exprs else c
                for c in base_columns
                if c != "filled"
            ),
            f"{imputed_count_sql} AS filled",
        )


def fill_gaps(
    laps: DataFrame, columns: Sequence[str] = IMPUTABLE_COLUMNS, exact: bool = True
) -> DataFrame:
    """Impute `columns` of typed laps using fill values computed from the same laps. See `RaceImputer`."""
    return RaceImputer(laps, columns, exact).apply(laps)


def _fill_column_name(column: str) -> str:
    return f"_typical_{column}"


def _compute_medians(
    laps: DataFrame,
    columns: Sequence[str],
    exact: bool,
    further: Mapping[str, Quantile],
) -> DataFrame:
    if exact:
        return compute_exact_quantiles(
            laps,
            RACE_KEYS,
            {column: Quantile(column, 0.5) for column in columns} | dict(further),
        )
    return laps.groupBy(*RACE_KEYS).agg(
        *(
            F.expr(f"percentile_approx({c}, 0.5, {SKETCH_ACCURACY}) AS {c}")
            for c in columns
        )
    )


def _compute_modes(laps: DataFrame, columns: Sequence[str]) -> DataFrame:
    if len(columns) < _MANY_MODES:
        return _compute_modes_by_value(laps, columns)
    return dispatch_by_group_size(
        laps, RACE_KEYS, _modes_by_race, _compute_modes_by_value, columns
    )


def _modes_by_race(laps: DataFrame, columns: Sequence[str]) -> DataFrame:
    def compute_batch_modes(
        table: pa.Table, offsets: np.ndarray
    ) -> dict[str, pa.Array]:
        race_indices, modes = np.arange(len(offsets)), {}
        lap_race_indices = np.repeat(race_indices, np.diff(offsets, append=len(table)))
        for column in columns:
            pairs = pa.table({"race": lap_race_indices, "value": table[column]})
            counts = (
                pairs.group_by(["race", "value"], use_threads=False)
                .aggregate([([], "count_all")])
                .drop_null()
            )
            ranked = counts.sort_by(
                [("count_all", "descending"), ("value", "ascending")]
            )
            modes[column] = (
                ranked["value"]
                .take(pc.index_in(race_indices, ranked["race"]))
                .combine_chunks()
            )
        return modes

    typed_laps = laps.selectExpr(
        *RACE_KEYS, *(f"{STORED_TYPES[c]}({c}) AS {c}" for c in columns)
    )
    return reduce_small_groups(
        typed_laps,
        RACE_KEYS,
        compute_batch_modes,
        ", ".join(f"{c} {STORED_TYPES[c]}" for c in columns),
    )


def _compute_modes_by_value(laps: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Cast to string to count all columns in one pass. Boolean order is preserved: 'false' sorts before 'true'.
    string_values = laps.selectExpr(
        *RACE_KEYS, *(f"string({column}) AS {column}" for column in columns)
    )
    modes = compute_group_mode(
        string_values.unpivot(RACE_KEYS, list(columns), "field", "value"),
        [*RACE_KEYS, "field"],
        "value",
    )
    return modes.groupBy(*RACE_KEYS).agg(
        *(
            F.expr(f"{STORED_TYPES[c]}(max(IF(field = '{c}', value, NULL))) AS {c}")
            for c in columns
        )
    )
