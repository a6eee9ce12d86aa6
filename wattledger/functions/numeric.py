"""Numeric parsing and arithmetic helpers that return null instead of raising."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, as_column

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as an int, returning null for any other input."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation as a double, returning null for any other input.

    Stricter than a plain cast, which also accepts ``1d``, ``inf`` and surrounding whitespace.
    """
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(as_column(part) * 100.0, total)


def min_max_scale(value: Column, min_value: Column, max_value: Column) -> Column:
    """Min-max scale the value to the range 0 to 100, returning 0 if the bounds are equal."""
    value_range = F.when(max_value > min_value, max_value - min_value).otherwise(1.0)
    return (value - min_value) / value_range * 100


def interpolate(x: Column, x0: Column, x1: Column, y0: Column, y1: Column) -> Column:
    """Linearly interpolate at ``x`` between ``(x0, y0)`` and ``(x1, y1)``, where ``y0 <= y1``."""
    interpolated = y0 + (y1 - y0) * F.try_divide(x - x0, x1 - x0)
    return F.when(x == x1, y1).otherwise(F.least(interpolated, y1))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Return whether a group has more than one distinct value. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def stable_mean(value: ColumnOrName) -> Column:
    """Return the group mean, avoiding floating-point error when all values are equal."""
    return F.when(has_multiple_values(value), F.avg(value)).otherwise(F.min(value))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the group sum, or 0 if the group has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
