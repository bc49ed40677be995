"""Monetary measures. Sums use decimal arithmetic, so results do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, zeroifnull


def gross_profit() -> Column:
    """Return a sale's revenue minus its cost of goods, or null if any input is null."""
    return col("total_amount") - col("quantity") * col("unit_cost")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero or null."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def exact_mean(amount: Column | str) -> Column:
    """Compute the mean as a double, avoiding the six-digit scale of Spark's decimal average."""
    return safe_divide(F.sum(amount), count(amount))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning zero if there are none."""
    return zeroifnull(F.sum(value))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
