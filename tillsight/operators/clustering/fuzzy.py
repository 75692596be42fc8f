"""Fuzzy c-means clustering: each customer has a degree of membership in every cluster.

The membership matrix is never materialised. Each pass recomputes the previous and current
memberships from the corresponding centres, so the iteration state is just two sets of centres.
This lets any number of fits share a pass over the data.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import attrgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.distances import (
    double_array,
    array_argmax,
    squared_distances,
    squared_distances_to,
)
from tillsight.functions.numeric import double_sql
from tillsight.operators.points import PointSet, Statistic
from tillsight.settings import (
    FUZZIFIER,
    FUZZY_MAX_ITERATIONS,
    FUZZY_TOLERANCE,
    N_CLUSTERS,
    SEED,
    Settings,
)

N_INIT = 5
INIT_SAMPLE_SIZE = 2048
STEPS_PER_EXTRAPOLATION = 5


@dataclass(frozen=True)
class FuzzyFit:
    """Cluster centres and their statistics from one pass over the points."""

    centres: np.ndarray
    fuzzifier: float
    sizes: np.ndarray
    partition_coefficient: float
    objective: float
    membership_change: float
    next_centres: np.ndarray

    def label(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add the ``membership`` array, largest cluster first, and its argmax as ``cluster``."""
        order = np.argsort(-self.sizes, kind="stable")
        df = with_memberships(df, self.centres[order], columns, self.fuzzifier)
        return df.withColumn("cluster", array_argmax(F.col("membership")))


# A running fit is a coroutine that yields (previous centres, current centres, fuzzifier) and
# receives the corresponding sums from one pass over the data.
PassRequest = tuple[np.ndarray, np.ndarray, float]
FitCoroutine = Generator[PassRequest, np.ndarray, FuzzyFit]


@dataclass(frozen=True)
class FuzzyCMeans:
    """Fuzzy c-means estimator. A higher fuzzifier gives more overlap between clusters.

    A run converges when the Frobenius norm of the membership change is below ``tolerance``.
    """

    fuzzifier: float = FUZZIFIER
    tolerance: float = FUZZY_TOLERANCE
    max_iterations: int = FUZZY_MAX_ITERATIONS

    def __post_init__(self) -> None:
        if self.fuzzifier <= 1:
            raise ValueError("the fuzzifier must be above 1")

    @classmethod
    def of(cls, settings: Settings) -> Self:
        """Create an estimator from the settings."""
        return cls(
            settings.fuzzifier, settings.fuzzy_tolerance, settings.fuzzy_iterations
        )

    def fit(self, points: PointSet, k: int = N_CLUSTERS, seed: int = SEED) -> FuzzyFit:
        """Fit several random initialisations on a sample, then refine the best on all points."""
        return fit_multiple(points, [(self, k)], seed)[0]

    def refit(self, points: PointSet, centres: np.ndarray) -> FuzzyFit:
        """Warm-start from the given centres without extrapolation, preserving their order."""
        return _run_in_lockstep(points.total, [self._converge(centres, jump=False)])[0]

    def _best_start(self, sample: np.ndarray, k: int, seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed % 2**64)
        runs = []
        for _ in range(N_INIT):
            weights = rng.dirichlet(np.ones(k), len(sample)).T ** self.fuzzifier
            initial_centres = weights / weights.sum(axis=1, keepdims=True) @ sample
            runs.append(self._converge(initial_centres, jump=False))
        fits = _run_in_lockstep(lambda statistic: statistic(sample), runs)
        return min(fits, key=attrgetter("objective")).centres

    def _converge(self, centres: np.ndarray, jump: bool) -> FitCoroutine:
        """Run the fit. With ``jump``, periodically extrapolate if that lowers the objective."""
        state = yield from self._evaluate(centres, centres)
        history = [state]
        for _ in range(self.max_iterations):
            state = yield from self._evaluate(state.centres, state.next_centres)
            if state.membership_change < self.tolerance:
                break
            history.append(state)
            if jump and len(history) == STEPS_PER_EXTRAPOLATION:
                extrapolated = _extrapolate(history)
                candidate = yield from self._evaluate(extrapolated, extrapolated)
                state = min(state, candidate, key=attrgetter("objective"))
                history = [state]
        return state

    def _evaluate(
        self, previous_centres: np.ndarray, centres: np.ndarray
    ) -> FitCoroutine:
        sums = yield previous_centres, centres, self.fuzzifier
        sizes, squared_memberships, costs, squared_changes, weights = sums[:, :5].T
        has_weight = weights[:, None] > 0
        return FuzzyFit(
            centres=centres,
            fuzzifier=self.fuzzifier,
            sizes=sizes,
            partition_coefficient=float(
                squared_memberships.sum() / max(sizes.sum(), 1)
            ),
            objective=float(costs.sum()),
            membership_change=float(np.sqrt(squared_changes.sum())),
            next_centres=np.divide(
                sums[:, 5:], weights[:, None], centres.copy(), where=has_weight
            ),
        )


def fit_multiple(
    points: PointSet, configs: Sequence[tuple[FuzzyCMeans, int]], seed: int = SEED
) -> list[FuzzyFit]:
    """Fit each (estimator, k) pair like ``fit``, sharing passes until the slowest finishes."""
    if not configs:
        return []
    sample = points.sample(INIT_SAMPLE_SIZE, seed, "fuzzy c-means")

    def init_centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for config_id in (
            config_id for batch in batches for config_id in batch["id"].to_pylist()
        ):
            estimator, k = configs[config_id]
            centres = estimator._best_start(np.asfortranarray(sample), k, seed)
            yield pa.record_batch({"id": [config_id], "centres": [centres.tolist()]})

    ids_df = points.frame.sparkSession.range(
        0, len(configs), numPartitions=len(configs)
    )
    initial_centres = dict(
        ids_df.mapInArrow(
            init_centres, "id long, centres array<array<double>>"
        ).collect()
    )
    runs = [
        estimator._converge(np.array(initial_centres[config_id]), jump=True)
        for config_id, (estimator, _) in enumerate(configs)
    ]
    return _run_in_lockstep(points.total, runs)


def with_memberships(
    df: DataFrame,
    centres: np.ndarray,
    columns: Sequence[str],
    fuzzifier: float = FUZZIFIER,
) -> DataFrame:
    """Add a ``membership`` array that sums to 1. Centres at distance 0 split the total equally."""
    indices = range(len(centres))
    exponent = double_sql(1 / (fuzzifier - 1))
    affinities = (
        f"if(_squared[{i}] = 0, 1D, power(_least / _squared[{i}], {exponent}))"
        for i in indices
    )
    return (
        df.withColumn("_squared", squared_distances_to(centres, columns))
        .withColumn("_least", F.array_min("_squared"))
        .withColumn("_pull", double_array(affinities))
        .withColumn(
            "_total", F.expr(" + ".join(["0D", *(f"_pull[{i}]" for i in indices)]))
        )
        .withColumn("membership", double_array(f"_pull[{i}] / _total" for i in indices))
        .drop("_squared", "_least", "_pull", "_total")
    )


def _run_in_lockstep(
    aggregate: Callable[[Statistic], np.ndarray], runs: Sequence[FitCoroutine]
) -> list[FuzzyFit]:
    """Advance all active runs with one shared pass per step, until every run has finished."""
    pending = {run: next(run) for run in runs}
    fits = {}
    while pending:
        requests = list(pending.values())
        offsets = np.cumsum([len(centres) for _, centres, _ in requests])
        sums_per_run = np.split(
            aggregate(partial(_batched_centre_sums, requests)), offsets
        )
        for run, sums in zip(list(pending), sums_per_run):
            try:
                pending[run] = run.send(sums)
            except StopIteration as stop:
                fits[run] = stop.value
                del pending[run]
    return [fits[run] for run in runs]


def _batched_centre_sums(
    requests: Sequence[PassRequest], block: np.ndarray
) -> np.ndarray:
    return np.vstack([_centre_sums(*request, block) for request in requests])


def _memberships(sq_distances: np.ndarray, fuzzifier: float) -> np.ndarray:
    affinities = np.divide(
        sq_distances.min(axis=0),
        sq_distances,
        np.ones_like(sq_distances),
        where=sq_distances > 0,
    )
    affinities **= 1 / (fuzzifier - 1)
    return affinities / affinities.sum(axis=0)


def _centre_sums(
    previous_centres: np.ndarray,
    centres: np.ndarray,
    fuzzifier: float,
    block: np.ndarray,
) -> np.ndarray:
    """Return, per centre, the five sums ``_evaluate`` unpacks and the weighted coordinate sums."""
    sq_distances = squared_distances(centres, block)
    memberships = _memberships(sq_distances, fuzzifier)
    changes = memberships - _memberships(
        squared_distances(previous_centres, block), fuzzifier
    )
    weights = memberships**fuzzifier
    sizes = np.bincount(memberships.argmax(axis=0), minlength=len(centres))
    terms = (memberships**2, weights * sq_distances, changes**2, weights)
    # A matrix product may round identical rows differently, making identical centres diverge.
    coordinate_sums = ((weights * column).sum(axis=1) for column in block.T)
    return np.column_stack(
        [sizes, *(term.sum(axis=1) for term in terms), *coordinate_sums]
    )


def _extrapolate(history: Sequence[FuzzyFit]) -> np.ndarray:
    """Return the combination of recent iterates that minimises the residual (Anderson mixing)."""
    iterates = np.array([state.next_centres.ravel() for state in history])
    residuals = iterates - [state.centres.ravel() for state in history]
    coeffs = np.linalg.lstsq(np.diff(residuals, axis=0).T, residuals[-1], rcond=1e-6)[0]
    return (iterates[-1] - coeffs @ np.diff(iterates, axis=0)).reshape(
        history[0].centres.shape
    )
