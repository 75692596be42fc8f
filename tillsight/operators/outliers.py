"""Outlier limits, capping and box plot statistics."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numeric import all_finite, clamp
from tillsight.operators.quantiles import OrderStatistics, order_statistics
from tillsight.operators.summaries import summary_rows

# Limits extend 1.5 times the interpercentile range beyond a pair of percentiles. Capping uses a
# wide pair so that only extreme values change; reporting uses the quartiles.
CAPPING_PERCENTILES = (0.01, 0.99)
QUARTILES = (0.25, 0.75)
RANGE_MULTIPLIER = 1.5

# Values within this tolerance of a limit are treated as equal to it.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Limits:
    """Outlier limits derived from a lower and an upper percentile. Unbounded by default."""

    lower_percentile: float = -math.inf
    upper_percentile: float = math.inf

    @classmethod
    def of(
        cls, stats: OrderStatistics, percentiles: Sequence[float] = CAPPING_PERCENTILES
    ) -> "Limits":
        """Build limits from a column's order statistics; unbounded if it has no values."""
        return cls(*map(stats.percentile, percentiles)) if stats.n else cls()

    @property
    def spread(self) -> float:
        """The interpercentile range."""
        return self.upper_percentile - self.lower_percentile

    @property
    def low(self) -> float:
        """The lower limit, which may be negative."""
        return self.lower_percentile - RANGE_MULTIPLIER * self.spread

    @property
    def high(self) -> float:
        """The upper limit."""
        return self.upper_percentile + RANGE_MULTIPLIER * self.spread

    def cap(self, value: Column) -> Column:
        """Clamp ``value`` to the limits."""
        return clamp(value, self.low, self.high)

    def is_below(self, value: Column) -> Column:
        """Check whether ``value`` is below the lower limit."""
        return value < self.low - TOLERANCE

    def is_above(self, value: Column) -> Column:
        """Check whether ``value`` is above the upper limit."""
        return value > self.high + TOLERANCE

    def is_outside(self, value: Column) -> Column:
        """Check whether ``value`` is outside either limit."""
        return self.is_below(value) | self.is_above(value)


def fit_limits(
    frame: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[float] = CAPPING_PERCENTILES,
) -> dict[str, Limits]:
    """Compute each column's limits from its exact percentiles."""
    column_stats = order_statistics(frame, columns, percentiles)
    return {name: Limits.of(stats, percentiles) for name, stats in column_stats.items()}


def cap_columns(frame: DataFrame, limits: Mapping[str, Limits]) -> DataFrame:
    """Clamp each column to its limits. The columns become doubles and no row is dropped."""
    return frame.withColumns(
        {name: bounds.cap(F.col(name)) for name, bounds in limits.items()}
    )


def limit_report(frame: DataFrame, limits: Mapping[str, Limits]) -> DataFrame:
    """Return one row per column with its percentiles, limits and outlier counts."""
    rows = [
        {
            "column_name": name,
            "p01": bounds.lower_percentile,
            "p99": bounds.upper_percentile,
            "low_limit": bounds.low,
            "up_limit": bounds.high,
            "n_lines": F.count("*"),
            "n_below": F.count_if(bounds.is_below(F.col(name))),
            "n_above": F.count_if(bounds.is_above(F.col(name))),
        }
        for name, bounds in limits.items()
    ]
    return summary_rows(frame, rows)


def estimate_limits(
    frame: DataFrame, columns: Sequence[str], rank_error: float = 0.0002
) -> DataFrame:
    """Estimate capping limits with a single-pass quantile sketch and no intermediate storage."""

    def estimate_percentiles(name: str) -> Column:
        value = F.when(all_finite([name]), F.col(name).cast("double"))
        return F.percentile_approx(
            value, list(CAPPING_PERCENTILES), math.ceil(1 / rank_error)
        )

    rows = [
        {"column_name": name, "n_lines": F.count("*"), "p": estimate_percentiles(name)}
        for name in columns
    ]
    return summary_rows(frame, rows).selectExpr(
        "column_name",
        "n_lines",
        "p[0] AS p01",
        "p[1] AS p99",
        f"p[0] - {RANGE_MULTIPLIER}D * (p[1] - p[0]) AS low_limit",
        f"p[1] + {RANGE_MULTIPLIER}D * (p[1] - p[0]) AS up_limit",
    )


def iter_capping_stages(
    frame: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    before: str = "raw",
) -> Iterator[tuple[str, str, Column, OrderStatistics]]:
    """Yield (stage, name, value, order statistics) for each column, before and after capping."""
    column_stats = order_statistics(
        frame, columns, [*probabilities, *CAPPING_PERCENTILES]
    )
    for name, stats in column_stats.items():
        value = F.when(all_finite([name]), F.col(name).cast("double"))
        limits = Limits.of(stats)
        yield before, name, value, stats
        yield "capped", name, limits.cap(value), stats.clamped(limits.low, limits.high)


def box_plots(
    frame: DataFrame, columns: Sequence[str], before: str = "raw"
) -> DataFrame:
    """Compute column quartiles, bounds, whiskers and outlier counts, before and after capping."""
    rows = []
    stages = iter_capping_stages(frame, columns, [*QUARTILES, 0.5], before)
    for stage, name, value, stats in stages:
        bounds = Limits.of(stats, QUARTILES)
        inliers = F.when(~bounds.is_outside(value), value)
        rows.append(
            {
                "stage": stage,
                "column_name": name,
                "q1": bounds.lower_percentile,
                "q2": stats.percentile(0.5),
                "q3": bounds.upper_percentile,
                "lower_bound": bounds.low,
                "upper_bound": bounds.high,
                "whisker_low": F.min(inliers),
                "whisker_high": F.max(inliers),
                "n_low": F.count_if(bounds.is_below(value)),
                "n_high": F.count_if(bounds.is_above(value)),
            }
        )
    return summary_rows(frame, rows)


def flag_outliers(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a boolean ``<column>_outlier`` flag for each column, using the 1.5 * IQR rule."""
    limits = fit_limits(frame, columns, QUARTILES)
    return frame.withColumns(
        {
            f"{name}_outlier": bounds.is_outside(F.col(name))
            for name, bounds in limits.items()
        }
    )
