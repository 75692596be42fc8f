"""Customer segmentation that compares several clustering methods on the same scaled features."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from tillsight.operators import profiles
from tillsight.operators.clustering.fuzzy import FuzzyCMeans
from tillsight.operators.clustering.kmeans import Elbow, find_elbow, fit_kmeans
from tillsight.operators.clustering.meanshift import estimate_bandwidth, fit_meanshift
from tillsight.operators.clustering.silhouette import (
    estimated_silhouettes,
    rank_schemes,
)
from tillsight.operators.clustering.spectral import spectral_labels
from tillsight.operators.lookups import shuffle_join
from tillsight.operators.points import PointSet
from tillsight.operators.scaling import Scaler, principal_components
from tillsight.reporting import log
from tillsight.runtime import checkpoint_dataframe, run_concurrently
from tillsight.settings import DEFAULTS, Settings

# Display name of each clustering method, used in reports.
METHOD_NAMES = {
    "kmeans": "K-Means",
    "fuzzy": "Fuzzy C-Means",
    "spectral": "Spectral",
    "meanshift": "MeanShift",
}

Labeller = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Segmentation:
    """Customers with their capped features, z-scores and a ``<method>_cluster`` for each method.

    ``elbow`` is the cost curve used to choose ``k``, or None if ``k`` was fixed.
    """

    customers: DataFrame
    scaler: Scaler
    k: int
    elbow: Elbow | None

    @classmethod
    def fit(
        cls,
        customers: DataFrame,
        features: Sequence[str],
        methods: Sequence[str] = tuple(METHOD_NAMES),
        settings: Settings = DEFAULTS,
    ) -> Self:
        """Cap and scale the features once, then fit the methods concurrently on a shared cache."""
        scaler = Scaler.fit(customers, features)
        labelled_df = scaler.transform(customers)
        with PointSet(labelled_df, scaler.columns) as points:
            k, elbow = resolve_n_clusters(points, settings)
            fit_tasks = [
                partial(_FITTERS[method], points, k, settings) for method in methods
            ]
            labellers = run_concurrently(customers.sparkSession, *fit_tasks)
        for method, labeller in zip(methods, labellers):
            labelled_df = labeller(labelled_df).selectExpr(
                *labelled_df.columns, f"cluster AS {method}_cluster"
            )
        return cls(checkpoint_dataframe(labelled_df), scaler, k, elbow)

    def table(self) -> DataFrame:
        """Return the capped features and cluster labels, without the z-scores."""
        return self.customers.drop(*self.scaler.columns)

    def members(self) -> DataFrame:
        """Return one row per customer and method (``scheme``), with the label as ``segment_id``."""
        return stack_labels(self.customers, METHOD_NAMES)

    def sizes(self) -> DataFrame:
        """Return the count and percentage of customers in each cluster."""
        renames = {"scheme": "algorithm", "segment_id": "cluster"}
        return profiles.sizes(self.members()).withColumnsRenamed(renames)

    def scatter(self) -> DataFrame:
        """Return each customer's labels and projection onto the first two principal components."""
        projected_df = principal_components(self.customers, self.scaler.columns)
        return projected_df.drop(*self.scaler.features, *self.scaler.columns)

    def silhouettes(self) -> DataFrame:
        """Rank the methods that found at least two clusters by estimated silhouette score."""
        scores_df = estimated_silhouettes(self.members(), self.scaler.columns)
        return rank_schemes(scores_df).withColumnRenamed("scheme", "algorithm")


def compute_cost_curve(points: PointSet, settings: Settings) -> Elbow:
    """Compute the k-means cost over the configured range of k."""
    ks = range(settings.min_k, settings.max_k + 1)
    return find_elbow(points, ks, settings.n_clusters, settings.seed)


def resolve_n_clusters(
    points: PointSet, settings: Settings
) -> tuple[int, Elbow | None]:
    """Return k and the elbow curve used to choose it. The curve is None if k is fixed."""
    if not settings.choose_k:
        return settings.n_clusters, None
    elbow = compute_cost_curve(points, settings)
    log.info("Using k = %d", elbow.chosen)
    return elbow.chosen, elbow


def stack_labels(customers: DataFrame, method_names: Mapping[str, str]) -> DataFrame:
    """Unpivot the available ``<method>_cluster`` columns into ``scheme`` and ``segment_id``."""
    label_cols = {name: f"{method}_cluster" for method, name in method_names.items()}
    pairs = [
        f"'{name}', {col}"
        for name, col in label_cols.items()
        if col in customers.columns
    ]
    stack_sql = f"stack({len(pairs)}, {', '.join(pairs)}) AS (scheme, segment_id)"
    return customers.selectExpr("*", stack_sql).drop(*label_cols.values())


def _fit_kmeans_labeller(points: PointSet, k: int, settings: Settings) -> Labeller:
    fit = fit_kmeans(points, k, settings.seed)
    log.info("K-means inertia: %.4f", fit.inertia)
    return partial(fit.label, columns=points.columns)


def _fit_fuzzy_labeller(points: PointSet, k: int, settings: Settings) -> Labeller:
    fit = FuzzyCMeans.of(settings).fit(points, k, settings.seed)
    log.info("Fuzzy partition coefficient: %.4f", fit.partition_coefficient)
    return partial(fit.label, columns=points.columns)


def _fit_spectral_labeller(points: PointSet, k: int, settings: Settings) -> Labeller:
    labels_df = spectral_labels(points, k, settings.graph_neighbours, settings.seed)
    return lambda customers: shuffle_join(
        customers, labels_df, points.key, points.count
    )


def _fit_meanshift_labeller(points: PointSet, k: int, settings: Settings) -> Labeller:
    bandwidth = estimate_bandwidth(
        points, settings.bandwidth_quantile, seed=settings.seed
    )
    fit = fit_meanshift(points, bandwidth.value)
    log.info(
        "Mean shift found %d clusters with bandwidth %.4f",
        len(fit.modes),
        fit.bandwidth,
    )
    return partial(fit.label, columns=points.columns)


_FITTERS = {
    "kmeans": _fit_kmeans_labeller,
    "fuzzy": _fit_fuzzy_labeller,
    "spectral": _fit_spectral_labeller,
    "meanshift": _fit_meanshift_labeller,
}
