"""Input validation checks that fail fast with a descriptive error message."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


class InputError(ValueError):
    """The input cannot be analysed."""


class EmptyInputError(InputError):
    """The input has no rows to process."""


class MissingColumnsError(InputError):
    """The input is missing required columns."""

    def __init__(self, source: str, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__(f"{source} lacks required columns: {', '.join(self.missing)}")


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise `MissingColumnsError` listing any `columns` missing from `df`."""
    if missing := set(columns) - set(df.columns):
        raise MissingColumnsError(source, missing)


def require_values(df: DataFrame, columns: Sequence[str], source: str) -> None:
    """Like `require_columns`, but for schemaless input: a column with no non-null values counts as missing."""
    counts = df.selectExpr(*(f"count({column})" for column in columns)).first()
    if missing := [column for column, count in zip(columns, counts) if not count]:
        raise MissingColumnsError(source, missing)


def require_laps(laps: DataFrame, source: str = "the lap store") -> DataFrame:
    """Return `laps`, or raise `EmptyInputError` if it is empty."""
    if laps.isEmpty():
        raise EmptyInputError(f"{source} holds no laps, so there is nothing to analyse")
    return laps


def get_existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the `columns` that exist in `df`, in the given order."""
    available = set(df.columns)
    return [column for column in columns if column in available]
