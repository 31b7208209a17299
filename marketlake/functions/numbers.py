"""Numeric helpers for provider values, which may be null, NaN, infinite or out of range."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    greatest,
    least,
    lit,
    nanvl,
    signum,
    sort_array,
    when,
)

# Prices within this tolerance count as equal, so floating-point error never triggers a signal.
PRICE_TOLERANCE = 1e-6

_LONG_LIMIT = 2.0**63


def is_finite(value: Column | str) -> Column:
    """Check whether a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def is_finite_positive(value: Column | str) -> Column:
    """Check whether a value is finite and greater than zero."""
    return is_finite(value) & (signum(value) > 0)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None).cast("double"))


def finite_or(value: Column, fallback: Column | float) -> Column:
    """Return ``value`` if it is finite, otherwise ``fallback``."""
    return when(is_finite(value), value).otherwise(fallback)


def clamp(value: Column | str, low: Column | float, high: Column | float) -> Column:
    """Clamp a non-null value to the range from ``low`` to ``high``."""
    return greatest(lit(low), least(value, lit(high)))


def truncate_to_long(value: Column) -> Column:
    """Truncate a double toward zero, returning null if it is NaN or overflows a long."""
    return when((value >= -_LONG_LIMIT) & (value < _LONG_LIMIT), value.try_cast("long"))


def ordered_sum(value: Column | str) -> Column:
    """Sum floats in sorted order, so the result is independent of row order.

    Collects each group into an array, so use it only for groups bounded by the number of dates.
    """
    return aggregate(sort_array(collect_list(value)), lit(0.0), lambda acc, x: acc + x)
