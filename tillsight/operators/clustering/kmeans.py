"""K-means with multiple restarts, and the elbow method for choosing the number of clusters.

MLlib fits one restart of one k at a time, so an elbow curve would take ninety separate fits. Here
all restarts for all k share each pass over the data. Each is initialised on a weighted sample and
then run to convergence on all points.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.distances import (
    distances_to,
    array_argmin,
    squared_distances,
    squared_distances_to,
)
from tillsight.operators.points import PointSet, Statistic
from tillsight.runtime import create_small_dataframe
from tillsight.settings import MAX_K, MIN_K, N_CLUSTERS, SEED

N_INIT = 10
INIT_SAMPLE_SIZE = 1024
MAX_ITERATIONS = 300
ELBOW_RANGE = range(MIN_K, MAX_K + 1)
# A run has converged when the sum of its squared centre shifts is at most this value.
TOLERANCE = 1e-4
# Tighter tolerance for when the labels are used, not just the cost, so fewer points still change.
LABEL_TOLERANCE = 2e-5


@dataclass(frozen=True)
class KMeansFit:
    """Cluster centres, with each cluster's size, sum of squared distances and mean."""

    centres: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    means: np.ndarray

    @classmethod
    def of(cls, centres: np.ndarray, sums: np.ndarray) -> Self:
        """Build a fit from the sums of one pass. An empty cluster uses its centre as its mean."""
        sizes, costs = sums[:, 0], sums[:, 1]
        means = sums[:, 2:] / np.maximum(sizes, 1)[:, None]
        return cls(centres, sizes, costs, np.where(costs[:, None] > 0, means, centres))

    @property
    def inertia(self) -> float:
        """The sum of squared distances from all points to their nearest centres."""
        return float(self.costs.sum())

    @property
    def order(self) -> np.ndarray:
        """The centre indices, sorted by descending cluster size."""
        return np.lexsort([*self.means.round(9).T, -self.sizes])

    def numbered_means(self) -> np.ndarray:
        """Return the means of the non-empty clusters in label order."""
        return self.means[self.order][: np.count_nonzero(self.sizes)]

    def label(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``cluster``, numbered by descending size, and the ``distance`` to its mean."""
        labels = self.order.argsort().tolist()
        return (
            df.withColumn("_squared", squared_distances_to(self.centres, columns))
            .withColumn("_nearest", array_argmin(F.col("_squared")))
            .withColumn("cluster", F.get(F.lit(labels).cast("array<int>"), "_nearest"))
            .withColumn(
                "distance", F.get(distances_to(self.means, columns), "_nearest")
            )
            .drop("_squared", "_nearest")
        )


@dataclass(frozen=True)
class Elbow:
    """An elbow curve: the inertia for each k, its gap below the diagonal, and the chosen k."""

    ks: list[int]
    inertias: list[float]
    gaps: list[float]
    chosen: int

    @classmethod
    def of(
        cls, ks: Sequence[int], inertias: Sequence[float], fallback: int = N_CLUSTERS
    ) -> Self:
        """Choose the k with the largest gap below the diagonal (Kneedle, Satopaa et al., 2011).

        Both axes are normalised to [0, 1]. If no gap exceeds one step of k, use ``fallback``.
        """
        gaps = np.zeros(len(ks))
        if np.ptp(inertias) > 0:
            x_norm, y_norm = (
                (np.array(axis) - min(axis)) / np.ptp(axis) for axis in (ks, inertias)
            )
            gaps = 1 - x_norm - y_norm
        chosen = ks[gaps.argmax()] if gaps.max() * (len(ks) - 1) > 1 else fallback
        return cls(list(ks), list(inertias), gaps.tolist(), chosen)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the curve as a DataFrame with one row per k."""
        rows = zip(
            self.ks, self.inertias, self.gaps, (k == self.chosen for k in self.ks)
        )
        return create_small_dataframe(
            spark, rows, "k int, inertia double, gap double, is_chosen boolean"
        )


def fit_kmeans(points: PointSet, k: int = N_CLUSTERS, seed: int = SEED) -> KMeansFit:
    """Return the best of ten k-means++ restarts, with k centres unless there are too few points."""
    return _select_best_fit(fit_restarts(points, [k], seed, LABEL_TOLERANCE)[0])


def find_elbow(
    points: PointSet,
    ks: Sequence[int] = ELBOW_RANGE,
    fallback: int = N_CLUSTERS,
    seed: int = SEED,
) -> Elbow:
    """Fit k-means for every k and choose one with the elbow method."""
    inertias = [
        _select_best_fit(runs).inertia for runs in fit_restarts(points, ks, seed)
    ]
    return Elbow.of(ks, inertias, fallback)


def refit_kmeans(points: PointSet, centres: np.ndarray) -> KMeansFit:
    """Warm-start from the given centres, preserving order. Empty clusters are not relocated."""
    final_centres = _converge(points.total, [centres], TOLERANCE)[0].means
    return KMeansFit.of(
        final_centres, points.total(partial(_cluster_sums, [final_centres]))
    )


def fit_restarts(
    points: PointSet, ks: Sequence[int], seed: int = SEED, tolerance: float = TOLERANCE
) -> list[Sequence[KMeansFit]]:
    """Fit ten restarts per k on all points, and return the fits grouped by k."""
    n_features = len(points.columns)
    if points.count == 0:
        return [
            [KMeansFit.of(np.empty((0, n_features)), np.empty((0, n_features + 2)))]
            for _ in ks
        ]
    sample, weights = points.weighted_sample(INIT_SAMPLE_SIZE, seed, "k-means")
    if len(np.unique(sample, axis=0)) < max(ks):
        distinct_df = points.frame.select(*points.columns).distinct()
        extra_rows = distinct_df.orderBy(*points.columns).take(max(ks))
        sample, weights = np.vstack([sample, extra_rows]), np.append(
            weights, np.ones(len(extra_rows))
        )

    rngs = {k: np.random.default_rng([seed % 2**64, k]) for k in ks}
    initial_centres = [
        _init_kmeans_plus_plus(sample, weights, k, rngs[k])
        for k in ks
        for _ in range(N_INIT)
    ]
    # Early iterations move the centres most, so run them on the sample to save full passes.
    sample_fits = _converge(
        lambda statistic: statistic(sample, weights),
        initial_centres,
        TOLERANCE,
        spare=sample,
    )
    fits = _converge(
        points.total, [fit.means for fit in sample_fits], tolerance, spare=sample
    )
    return list(batched(fits, N_INIT))


def _select_best_fit(runs: Sequence[KMeansFit]) -> KMeansFit:
    """Return the first lowest-inertia run, ignoring rounding error between equivalent fits."""
    min_inertia = min(run.inertia for run in runs)
    return next(run for run in runs if run.inertia <= min_inertia * (1 + 1e-10))


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: add the best of a few distance-weighted candidates at each step."""
    centres = points[rng.choice(len(points), 1, p=weights / weights.sum())]
    costs = squared_distances(centres, points)[0] * weights
    while len(centres) < k and costs.any():
        candidates = points[
            rng.choice(len(points), 2 + int(math.log(k)), p=costs / costs.sum())
        ]
        candidate_costs = np.minimum(
            costs, squared_distances(candidates, points) * weights
        )
        best = candidate_costs.sum(axis=1).argmin()
        centres = np.vstack([centres, candidates[best]])
        costs = candidate_costs[best]
    return centres


def _converge(
    aggregate: Callable[[Statistic], np.ndarray],
    initial_centres: Sequence[np.ndarray],
    tolerance: float,
    spare: np.ndarray | None = None,
) -> list[KMeansFit]:
    """Iterate all runs in lockstep, relocating empty clusters to the farthest ``spare`` point."""
    fits: dict[int, KMeansFit] = {}
    active = dict(enumerate(initial_centres))
    for _ in range(MAX_ITERATIONS):
        runs = list(active.values())
        sums = np.split(
            aggregate(partial(_cluster_sums, runs)),
            np.cumsum(list(map(len, runs)))[:-1],
        )
        fits.update(zip(active, map(KMeansFit.of, runs, sums)))
        for run_id in list(active):
            fit = fits[run_id]
            active[run_id] = fit.means.copy()
            squared_shift = ((fit.means - fit.centres) ** 2).sum()
            if spare is not None and not fit.sizes.all():
                farthest = squared_distances(fit.means, spare).min(axis=0).argmax()
                active[run_id][fit.sizes.argmin()] = spare[farthest]
            elif squared_shift <= tolerance:
                del active[run_id]
        if not active:
            break
    return list(fits.values())


def _cluster_sums(
    runs: Sequence[np.ndarray], block: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Sum the weighted counts, squared distances and coordinates for each cluster of each run."""
    weights = np.full(len(block), weights, float)
    weighted_coordinates = block.T * weights
    sums_per_run = []
    for centres in runs:
        sq_distances = squared_distances(centres, block)
        nearest = sq_distances.argmin(axis=0)
        values = (weights, sq_distances.min(axis=0) * weights, *weighted_coordinates)
        sums_per_run.append(
            np.column_stack([np.bincount(nearest, v, len(centres)) for v in values])
        )
    return np.vstack(sums_per_run)
