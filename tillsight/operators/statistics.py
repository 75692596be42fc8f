"""Descriptive statistics of feature columns. The features must be finite."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.outliers import iter_capping_stages
from tillsight.operators.summaries import summary_rows
from tillsight.runtime import checkpoint_dataframe

DESCRIBED_PERCENTILES = (5, 25, 50, 75, 95, 99)

# A value less than this many bin widths below a bin edge is treated as lying on the edge.
EDGE_TOLERANCE = 1e-9

# The density is aggregated over cells 1/8 of a bandwidth wide. With SERIES_TERMS terms per cell
# and a cutoff of KERNEL_RADIUS bandwidths, the truncation error is below the rounding error.
CELLS_PER_BANDWIDTH = 8
SERIES_TERMS = 14
KERNEL_RADIUS = 12
MIN_DENSITY = 1e-12


def describe(frame: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact percentiles, pre- and post-capping."""
    probabilities = {
        f"p{percent:02d}": percent / 100 for percent in DESCRIBED_PERCENTILES
    }
    stages = iter_capping_stages(frame, features, list(probabilities.values()))
    rows = [
        {
            "stage": stage,
            "feature": name,
            "n": F.count(value),
            "mean_value": F.avg(value),
            "std_value": F.stddev_samp(value),
            "min_value": F.min(value),
            **{label: statistics.percentile(p) for label, p in probabilities.items()},
            "max_value": F.max(value),
        }
        for stage, name, value, statistics in stages
    ]
    return summary_rows(frame, rows)


def _unpivot_features(frame: DataFrame, features: Sequence[str]) -> DataFrame:
    stack_args = ", ".join(f"'{name}', double(`{name}`)" for name in features)
    return frame.selectExpr(f"stack({len(features)}, {stack_args}) AS (feature, value)")


def skew_and_kurtosis(frame: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute population and bias-corrected skewness and excess kurtosis; null if constant."""
    rows = [
        {
            "feature": name,
            "n": F.count(name),
            "g1": F.when(F.min(name) < F.max(name), F.skewness(name)),
            "g2": F.when(F.min(name) < F.max(name), F.kurtosis(name)),
        }
        for name in features
    ]
    return summary_rows(frame, rows).selectExpr(
        "feature",
        "n",
        "g1 AS skew_population",
        "g2 AS kurtosis_population",
        "if(n > 2, g1 * sqrt(n * (n - 1D)) / (n - 2), NULL) AS skew_sample",
        "if(n > 3, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2D) * (n - 3)), NULL) AS kurtosis_sample",
    )


def correlations(frame: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered feature pair; null if either is constant."""

    def build_entry_sql(a: str, b: str) -> str:
        both_vary = f"min(`{a}`) < max(`{a}`) AND min(`{b}`) < max(`{b}`)"
        x, y = sorted((a, b))
        corr = f"try_divide(covar_pop(`{x}`, `{y}`), stddev_pop(`{x}`) * stddev_pop(`{y}`))"
        return f"""named_struct('feature_a', '{a}', 'feature_b', '{b}', 'n', count(*),
                                'correlation', if({both_vary}, {"1D" if a == b else corr}, NULL))"""

    entries = ", ".join(build_entry_sql(a, b) for a in features for b in features)
    return frame.selectExpr(f"array({entries}) AS entries").select(F.inline("entries"))


def _feature_ranges(frame: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return count, min, range and stddev. One row per feature, so always safe to broadcast."""
    rows = [
        {
            "feature": name,
            "total": F.count(name),
            "least": F.min(name).cast("double"),
            "extent": (F.max(name) - F.min(name)).cast("double"),
            "deviation": F.stddev_samp(name),
        }
        for name in features
    ]
    return summary_rows(frame, rows)


def histograms(
    frame: DataFrame, features: Sequence[str], bin_counts: Sequence[int]
) -> DataFrame:
    """Compute an equal-width histogram for each feature and bin count, including empty bins."""
    bin_specs = (
        _feature_ranges(frame, features)
        .withColumn("n_bins", F.explode(F.lit(list(bin_counts))))
        .selectExpr(
            "feature",
            "n_bins",
            "total",
            "if(extent > 0, least, least - 0.5D) AS origin",
            "if(extent > 0, extent, 1D) / n_bins AS width",
        )
    )
    bin_specs = checkpoint_dataframe(bin_specs)
    bin_no = (
        f"int(least(floor((value - origin) / width + {EDGE_TOLERANCE}), n_bins - 1))"
    )
    binned = _unpivot_features(frame, features).join(F.broadcast(bin_specs), "feature")
    binned = binned.selectExpr(*bin_specs.columns, f"{bin_no} AS bin_no", "1 AS n")
    all_bins = bin_specs.selectExpr(
        "*", "explode(sequence(0, n_bins - 1)) AS bin_no", "0 AS n"
    )
    counts = (
        binned.union(all_bins)
        .groupBy(*bin_specs.columns, "bin_no")
        .agg(F.sum("n").alias("n"))
    )
    return counts.selectExpr(
        "feature",
        "n_bins",
        "bin_no",
        "origin + bin_no * width AS bin_low",
        "origin + (bin_no + 1) * width AS bin_high",
        "n",
        "n / total / width AS density",
    )


def densities(
    frame: DataFrame, features: Sequence[str], grid_points: int = 1000
) -> DataFrame:
    """Compute Gaussian kernel density estimates (Scott's bandwidth) for non-constant features.

    Uses the fast Gauss transform (Greengard and Strain, 1991) to avoid cross joining values with
    grid points. For a value and a grid point ``u`` and ``s`` bandwidths from the midpoint of a
    narrow cell, the kernel is exp(-s^2/2) * sum_k s^k * exp(-u^2/2) * u^k / k!. The factors in
    ``u`` are summed per cell in one aggregation, and each cell's series is then evaluated and
    summed at nearby grid points.
    """
    grid_specs = (
        _feature_ranges(frame, features)
        .filter("extent > 0")
        .selectExpr(
            "feature",
            "total",
            "least - extent / 2 AS origin",
            f"2 * extent / {grid_points - 1} AS step",
            "deviation * power(total, -0.2D) AS bandwidth",
        )
    )
    grid_specs = checkpoint_dataframe(grid_specs)
    terms = [
        f"sum({' * '.join(['bell'] + ['u'] * k)}) / {math.factorial(k)}D AS term_{k}"
        for k in range(SERIES_TERMS)
    ]
    cells = (
        _unpivot_features(frame, features)
        .join(F.broadcast(grid_specs), "feature")
        .selectExpr("feature", "(value - origin) / bandwidth AS place")
        .selectExpr(
            "*",
            f"rint(place * {CELLS_PER_BANDWIDTH}) / {CELLS_PER_BANDWIDTH} AS middle",
        )
        .selectExpr("*", "place - middle AS u")
        .selectExpr("*", "exp(-u * u / 2) AS bell")
        .groupBy("feature", "middle")
        .agg(*map(F.expr, terms))
    )
    first_index = f"greatest(floor((middle - {KERNEL_RADIUS}) * bandwidth / step), 0)"
    last_index = (
        f"least(ceil((middle + {KERNEL_RADIUS}) * bandwidth / step), {grid_points - 1})"
    )
    series = " + s * (".join(f"term_{k}" for k in range(SERIES_TERMS)) + ")" * (
        SERIES_TERMS - 1
    )
    contributions = (
        cells.join(F.broadcast(grid_specs), "feature")
        .selectExpr(
            "*", f"explode(sequence(int({first_index}), int({last_index}))) AS grid_no"
        )
        .selectExpr("*", "grid_no * step / bandwidth - middle AS s")
        .selectExpr(
            *grid_specs.columns, "grid_no", f"exp(-s * s / 2) * ({series}) AS mass"
        )
    )
    grid = grid_specs.selectExpr("*", f"explode(sequence(0, {grid_points - 1}))", "0D")
    grouped = contributions.union(grid).groupBy(*grid_specs.columns, "grid_no")
    curve = grouped.agg(
        F.expr("sum(mass) / (total * bandwidth * sqrt(2 * pi())) AS density")
    )
    return curve.selectExpr(
        "feature",
        "grid_no",
        "origin + grid_no * step AS x",
        "bandwidth",
        f"if(density < {MIN_DENSITY}, 0D, density) AS density",
    )
