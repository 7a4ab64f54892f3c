"""Arithmetic helpers that handle null and undefined values consistently across jobs."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from monthwise.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def safe_ratio(
    numerator: ColumnOrName,
    divisor: ColumnOrName,
    eps: float = 0.0,
    default: float | None = 0.0,
) -> Column:
    """Return ``numerator / (divisor + eps)``, or ``default`` where the result is undefined."""
    return coalesce(try_divide(numerator, as_column(divisor) + eps), lit(default))


def row_stats(columns: Sequence[ColumnOrName]) -> dict[str, Column]:
    """Compute the row-wise mean, max, min and sum, ignoring nulls. Each is null if all columns are null."""
    values = array(*columns)
    non_null_count = reduce(add, (isnotnull(column).cast("int") for column in columns))
    total = reduce(add, (zeroifnull(column) for column in columns))
    return {
        "mean": try_divide(total, non_null_count),
        "max": array_max(values),
        "min": array_min(values),
        "sum": when(non_null_count > 0, total),
    }
