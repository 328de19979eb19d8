"""Means and ratios with explicit handling of missing values and division by zero."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    isnan,
    lit,
    pmod,
    rint,
    try_divide,
    when,
)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, because Spark orders NaN above every number."""
    return when(~isnan(value), value)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return null_as_false(condition).cast("int")


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers exactly, rounding toward negative infinity. The divisor must be positive."""
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def exact_mean(value: Column) -> Column:
    """Aggregate the mean from the exact sum cast to double. ``avg`` loses precision on decimals."""
    return try_divide(F.sum(value).cast("double"), count(value))


def mean_is_lower(value: Column, other: Column) -> Column:
    """Aggregate whether ``value`` has a strictly lower mean than ``other``, without dividing."""
    return F.sum(value) * count(other) < F.sum(other) * count(value)


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio to two decimal places, or 1 if the denominator is 0.

    Rounds half to even, so 0.125 becomes 0.12.
    """
    return when(denominator == 0, 1.0).otherwise(
        rint(numerator / denominator * 100) / 100
    )
