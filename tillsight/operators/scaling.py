"""Feature standardization and principal component analysis (PCA)."""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.numeric import clamp, double_sql, stable_mean
from tillsight.operators.outliers import Limits, fit_limits
from tillsight.runtime import collect_bounded, create_small_dataframe

MAX_FEATURES = 1000


@dataclass(frozen=True)
class FeatureScale:
    """A feature's capping limits, and its mean and population standard deviation after capping."""

    feature: str
    low: float
    high: float
    mean: float
    deviation: float

    def capped(self) -> Column:
        """Return the feature clamped to its limits."""
        return clamp(F.col(self.feature), self.low, self.high)

    def z_score(self) -> Column:
        """Return the z-score of the capped feature."""
        return (self.capped() - self.mean) / (self.deviation or 1.0)


@dataclass(frozen=True)
class Scaler:
    """Caps and standardizes features. A feature that is constant after capping has z-score 0."""

    scales: tuple[FeatureScale, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Self:
        """Fit capping limits, means and standard deviations. All feature values must be finite."""
        limits = fit_limits(df, features)
        moments = df.agg(*(_moments(name, limits[name]) for name in features)).first()
        scales = []
        for name, (first_moment, second_moment) in zip(features, moments):
            bounds = limits[name]
            mean, stddev = bounds.lower_percentile, 0.0
            if first_moment is not None:
                mean += bounds.spread * first_moment
                stddev = bounds.spread * math.sqrt(second_moment - first_moment**2)
            scales.append(FeatureScale(name, bounds.low, bounds.high, mean, stddev))
        return cls(tuple(scales))

    @property
    def features(self) -> list[str]:
        """The names of the input feature columns."""
        return [scale.feature for scale in self.scales]

    @property
    def columns(self) -> list[str]:
        """The names of the z-score columns."""
        return [f"{name}_z" for name in self.features]

    @property
    def has_seen_rows(self) -> bool:
        """False if the scaler was fitted on an empty DataFrame and has no usable parameters."""
        return all(math.isfinite(scale.mean) for scale in self.scales)

    def with_z_scores(self, df: DataFrame) -> DataFrame:
        """Add the z-score of each capped feature as ``<feature>_z``."""
        z_scores = {
            name: scale.z_score() for name, scale in zip(self.columns, self.scales)
        }
        return df.withColumns(z_scores)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the z-score columns and replace each feature with its capped value."""
        capped = {scale.feature: scale.capped() for scale in self.scales}
        return self.with_z_scores(df).withColumns(capped)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the fitted parameters to a DataFrame that ``from_frame`` can load."""
        schema = "position int, feature string, low double, high double, mean double, std double"
        return create_small_dataframe(
            spark, [(i, *astuple(s)) for i, s in enumerate(self.scales)], schema
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> Self:
        """Load a scaler from the output of ``to_frame``."""
        rows = sorted(collect_bounded(df, MAX_FEATURES, "scaled features"))
        return cls(tuple(FeatureScale(*row[1:]) for row in rows))


def _moments(name: str, limits: Limits) -> Column:
    """Return the mean and mean square of ``(capped value - lower percentile) / spread``.

    The normalized values lie between -1.5 and 2.5, which avoids catastrophic cancellation in the
    variance. Both moments are null for a constant feature.
    """
    shifted = limits.cap(F.col(name)) - limits.lower_percentile
    normalized = F.try_divide(shifted, F.lit(limits.spread))
    return F.array(stable_mean(normalized), stable_mean(normalized * normalized))


def principal_components(
    df: DataFrame, columns: Sequence[str], n_components: int = 2
) -> DataFrame:
    """Add the PCA projections ``pc<n>`` and their explained variance ratios ``explained_<n>``.

    Each component is signed so that its largest loading is positive, which makes runs comparable.
    """
    covariances_sql = ", ".join(
        f"covar_pop(`{a}`, `{b}`)" for a in columns for b in columns
    )
    means_sql = ", ".join(f"avg(`{name}`)" for name in columns)
    moments = df.selectExpr(f"array({means_sql})", f"array({covariances_sql})").first()
    means, covariance = (np.nan_to_num(np.array(values, float)) for values in moments)
    variances, eigenvectors = np.linalg.eigh(covariance.reshape(len(columns), -1))

    projections, variance_ratios = {}, {}
    for i in range(1, n_components + 1):
        vector = eigenvectors[:, -i]
        vector = vector * np.sign(vector[np.abs(vector).round(12).argmax()])
        terms = [
            f"(`{name}` - {double_sql(mean)}) * {double_sql(weight)}"
            for name, mean, weight in zip(columns, means, vector)
        ]
        projections[f"pc{i}"] = F.expr(" + ".join(terms))
        variance = F.lit(max(float(variances[-i]), 0.0))
        variance_ratios[f"explained_{i}"] = F.try_divide(
            variance, F.lit(float(variances.sum()))
        )
    return df.withColumns(projections | variance_ratios)
