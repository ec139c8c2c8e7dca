"""Completeness profiling for stored laps. Operates on raw documents, before type casting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr

from stintwise.functions.numbers import is_blank, is_malformed_number
from stintwise.schema import (
    FLAG_COLUMNS,
    LAP_COLUMNS,
    NUMERIC_COLUMNS,
    RACE_KEYS,
    REQUIRED_COLUMNS,
)


def profile_fields(documents: DataFrame) -> DataFrame:
    """Return each lap field's `kind` and its counts of null, blank, malformed and usable values."""
    count_exprs = [expr("count(*) AS total_rows")]
    stack_rows = []
    for column in LAP_COLUMNS:
        kind = (
            "numeric"
            if column in NUMERIC_COLUMNS
            else "flag" if column in FLAG_COLUMNS else "text"
        )
        count_exprs += [
            expr(f"count_if({column} IS NULL) AS {column}_nulls"),
            (expr("0L") if kind == "flag" else count_if(is_blank(column))).alias(
                f"{column}_blanks"
            ),
            (
                count_if(is_malformed_number(column))
                if kind == "numeric"
                else expr("0L")
            ).alias(f"{column}_junk"),
        ]
        stack_rows.append(
            f"'{column}', '{kind}', total_rows, {column}_nulls, {column}_blanks, {column}_junk"
        )
    output_columns_sql = (
        "column_name, kind, total_rows, null_count, blank_count, junk_count"
    )
    return (
        documents.agg(*count_exprs)
        .selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({output_columns_sql})"
        )
        .selectExpr(
            "*", "total_rows - null_count - blank_count - junk_count AS usable_count"
        )
    )


def check_required_fields(documents: DataFrame) -> DataFrame:
    """For each race and analysis, list the required fields that are null in every lap of the race."""

    def build_missing_fields_sql(columns: list[str]) -> str:
        null_checks_sql = ", ".join(
            f"IF(count({column}) = 0, '{column}', NULL)" for column in sorted(columns)
        )
        return f"concat_ws(',', {null_checks_sql})"

    per_race = documents.groupBy(*RACE_KEYS).agg(
        expr("count(*) AS documents"),
        *(
            expr(build_missing_fields_sql(columns)).alias(analysis)
            for analysis, columns in REQUIRED_COLUMNS.items()
        ),
    )
    return per_race.unpivot(
        [*RACE_KEYS, "documents"], list(REQUIRED_COLUMNS), "analysis", "missing_fields"
    ).selectExpr(
        *RACE_KEYS,
        "analysis",
        "missing_fields",
        "missing_fields = '' AS can_run",
        "documents",
    )


def describe_table_shape(df: DataFrame, dtypes: list[tuple[str, str]]) -> DataFrame:
    """Return one row per column in `dtypes`, with its position, name, data type and the `row_count` of `df`."""
    stack_args = ", ".join(
        f"{position}, '{name}', '{dtype}'"
        for position, (name, dtype) in enumerate(dtypes, 1)
    )
    stack_sql = (
        f"stack({len(dtypes)}, {stack_args}) AS (position, column_name, data_type)"
    )
    return df.agg(count("*").alias("row_count")).selectExpr(stack_sql, "row_count")
