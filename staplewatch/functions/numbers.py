"""Null-safe arithmetic that returns null for undefined results instead of NaN or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point sums vary slightly with row order. Values are compared at these precisions so
# that threshold checks, ties and classifications do not depend on partitioning.
EPSILON = 1e-9
PRICE_DECIMALS = 9
RATIO_DECIMALS = 6


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that it does not propagate through a sum or mean."""
    return F.nanvl(value, F.lit(None))


def finite_or_null(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    value = as_column(value)
    # Infinity times zero is NaN. Unlike a CASE, this form lets Spark evaluate ``value`` once.
    return nan_to_null(value + value * 0.0)


def positive_or_null(value: Column | str) -> Column:
    """Return the value, or null if it is zero or negative."""
    value = as_column(value)
    return value * F.when(value > 0, 1.0)


def pct_change(value: Column | str, previous: Column | str) -> Column:
    """Return the percent change from ``previous``, or null if ``previous`` is null or zero."""
    return F.try_divide(as_column(value) - as_column(previous), previous) * 100
