"""Validation of arguments before a job starts, and of its results before they are published."""

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

RANK_SUM_TOLERANCE = 1e-6


class DataError(Exception):
    """Raised when a job cannot complete because of its data rather than an invalid argument."""


def require_at_least(name: str, value: int, minimum: int) -> None:
    """Raise ``ValueError`` unless ``value`` is an integer of at least ``minimum``."""
    if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
        raise ValueError(
            f"{name} must be a whole number of at least {minimum}, not {value!r}"
        )


def require_probability(name: str, value: float) -> None:
    """Raise ``ValueError`` if ``value`` is NaN or outside [0, 1]."""
    if not 0 <= value <= 1:
        raise ValueError(f"{name} must lie between 0 and 1, not {value!r}")


def require_id_columns(name: str, df: DataFrame, *columns: str) -> None:
    """Raise ``ValueError`` if any of ``columns`` is missing or has a non-integer type."""
    column_types = {field.name: field.dataType for field in df.schema}
    for column in columns:
        if column not in column_types:
            raise ValueError(
                f"{name} must have a column {column!r}, but has only {df.columns}"
            )
        if not isinstance(column_types[column], IntegralType):
            raise ValueError(
                f"{name}.{column} must hold integers, not {column_types[column].simpleString()}"
            )


def require_unit_sum(rank_sum: float) -> None:
    """Raise ``DataError`` unless the ranks sum to 1 within ``RANK_SUM_TOLERANCE``."""
    if not abs(rank_sum - 1) <= RANK_SUM_TOLERANCE:
        raise DataError(f"the ranks sum to {rank_sum}, not to 1")
