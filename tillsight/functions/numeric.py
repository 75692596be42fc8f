"""Numeric expressions that handle edge cases. Undefined results are always null, never NaN."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Adding and then subtracting this constant rounds a value to a multiple of 2^-16.
_SPLITTER = 1.5 * 2.0**36


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def all_finite(columns: Iterable[str]) -> Column:
    """Return true where no column is null, NaN or infinite. Spark sorts NaN above infinity."""
    return F.expr(
        " AND ".join(f"abs(double(`{name}`)) < double('inf')" for name in columns)
    )


def as_doubles(columns: Iterable[str]) -> list[Column]:
    """Cast the columns to double, preserving their names."""
    return [F.expr(f"double(`{name}`) AS `{name}`") for name in columns]


def clamp(value: Column, low: float, high: float) -> Column:
    """Cast ``value`` to double and clamp it to ``[low, high]``. Null and NaN return null."""
    value = value.cast("double")
    return F.when(
        value <= math.inf, F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(100.0 * part, total)


def log_bucket(column: str, buckets_per_log_unit: int) -> list[Column]:
    """Return grouping keys for log-scale buckets. The bucket count is bounded for any input."""
    return [
        F.signum(column),
        F.expr(f"floor(ln(abs(`{column}`)) * {buckets_per_log_unit})"),
    ]


def stable_sum(value: Column) -> Column:
    """Sum doubles deterministically, regardless of row order.

    A plain sum varies in its last bits between runs, which is enough to move a customer across a
    tree's split threshold. The high- and low-order parts are summed separately, so neither sum
    needs rounding for amounts of typical size. Unlike decimals, this is fast and cannot overflow.
    """
    high_part = (value + _SPLITTER) - _SPLITTER
    return F.sum(high_part) + F.nanvl(F.sum(value - high_part), F.lit(0.0))


def stable_mean(value: Column) -> Column:
    """Compute the mean using ``stable_sum``, returning null if there are no non-null values."""
    return F.try_divide(stable_sum(value), F.count(value))


def double_sql(value: float) -> str:
    """Format a finite number as a full-precision SQL double literal."""
    return f"({float(value)!r}D)"
