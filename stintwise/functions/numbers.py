"""Numeric parsing and safe arithmetic that returns null instead of NaN or infinity.

All functions take column names or SQL expressions.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Restrict the character set, because Spark's cast also accepts '1d', '7f', 'nan' and hexadecimal numbers.
# Failed casts are slow, so common missing-value placeholders such as ' ' and '-' are rejected up front too.
_NUMERIC_CHARS_PATTERN = r"\A[ +.-]*+[ +.0123456789eE-]++\z"


def finite_or_null(value: str) -> Column:
    """Return `value`, or null if it is NaN or infinite."""
    # x % infinity is x for a finite x and NaN otherwise, so `value` is evaluated only once.
    return expr(f"nanvl(({value}) % double('infinity'), NULL)")


def parse_number(text: str) -> Column:
    """Parse `text` as a finite double, ignoring surrounding spaces. Return null if invalid."""
    return finite_or_null(
        f"CASE WHEN {text} RLIKE r'{_NUMERIC_CHARS_PATTERN}' THEN try_cast({text} AS double) END"
    )


def is_blank(text: str) -> Column:
    """Check whether `text` is empty or contains only spaces. Null is not considered blank."""
    return expr(f"trim({text}) <=> ''")


def is_malformed_number(text: str) -> Column:
    """Check whether `text` is neither null nor blank but fails to parse as a number."""
    return expr(f"coalesce(trim({text}), '') <> ''") & parse_number(text).isNull()


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return the quotient, or null if either operand is null, the denominator is zero or the result is not finite."""
    return finite_or_null(f"try_divide({numerator}, {denominator})")


def row_stddev(columns: Sequence[str]) -> Column:
    """Compute the row-wise sample standard deviation of non-null `columns`, or null with fewer than two values."""
    count = " + ".join(f"int({column} IS NOT NULL)" for column in columns)
    # The sum of squared pairwise differences equals n(n - 1) times the variance.
    sum_sq_diffs = " + ".join(
        f"coalesce(({a} - {b}) * ({a} - {b}), 0)" for a, b in combinations(columns, 2)
    )
    return finite_or_null(
        f"sqrt(try_divide({sum_sq_diffs}, ({count}) * ({count} - 1)))"
    )


def round_seconds(seconds: str, decimals: int = 9) -> Column:
    """Round a computed time in seconds, to nanosecond precision by default.

    The low-order bits of a floating-point mean depend on task completion order. Rounding them
    off keeps ties and half-up rounding deterministic across runs.
    """
    return expr(f"round({seconds}, {decimals})")
