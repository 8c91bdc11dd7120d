"""Null-aware arithmetic. Null means "not submitted" and is never implicitly converted to a number."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def cap(value: Column, upper: float = 1.0) -> Column:
    """Cap a value at ``upper``, preserving nulls. ``least`` would return the cap for null, causing a full payment."""
    return F.when(value > upper, upper).otherwise(value)


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a value between ``lower`` and ``upper``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def null_safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide two columns, returning null on division by zero regardless of ANSI mode."""
    return F.try_divide(dividend, divisor)


def positive_ratio(
    dividend: Column, divisor: Column, default: Column | float | None = None
) -> Column:
    """Return the ratio of two positive values, or ``default`` if either is zero, negative or null."""
    return F.when((dividend > 0) & (divisor > 0), dividend / divisor).otherwise(default)


def row_mean(*values: Column) -> Column:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    total = reduce(add, map(F.zeroifnull, values))
    non_null_count = reduce(add, (value.isNotNull().cast("int") for value in values))
    return null_safe_divide(total, non_null_count)


def differs(left: Column, right: Column, tolerance: float) -> Column:
    """Check whether exactly one value is null or the two differ by more than ``tolerance``. Never returns null."""
    return F.coalesce(F.abs(left - right) > tolerance, left.isNull() != right.isNull())
