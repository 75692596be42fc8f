"""Mean shift clustering with a flat kernel, which infers the number of clusters.

There is one seed per occupied grid cell, with cells one bandwidth wide, so the seed count depends
on the data's extent rather than its size. Seeds are shifted together, one pass per iteration.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.distances import (
    distance_factors,
    nearest_centre_index,
    pieces,
    squared_distances,
)
from tillsight.operators.points import PointSet
from tillsight.runtime import iter_row_batches, create_small_dataframe
from tillsight.settings import BANDWIDTH_QUANTILE, SEED

BANDWIDTH_SAMPLE_SIZE = 500
MAX_ITERATIONS = 300
# A seed has converged when its shift is at most this fraction of the bandwidth.
TOLERANCE = 1e-3

STARTS_PER_BATCH = 4096
MAX_CANDIDATE_MODES = 200_000
POINTS_PER_RUN = 512


@dataclass(frozen=True)
class Bandwidth:
    """The mean distance from a point to its ``n_neighbours``-th nearest neighbour in a sample."""

    n_sample: int
    n_neighbours: int
    value: float


@dataclass(frozen=True)
class MeanShiftFit:
    """The fitted modes, sorted by descending density."""

    modes: np.ndarray
    bandwidth: float

    def label(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``cluster``, the index of the nearest mode."""
        return df.withColumn("cluster", nearest_centre_index(self.modes, columns))

    def with_mode(self, labelled_df: DataFrame) -> DataFrame:
        """Add mode coordinates as ``mode_z``. Broadcasts at most ``MAX_CANDIDATE_MODES`` rows."""
        rows = enumerate(self.modes.tolist())
        modes_df = create_small_dataframe(
            labelled_df.sparkSession, rows, "cluster int, mode_z array<double>"
        )
        return labelled_df.join(F.broadcast(modes_df), "cluster", "left")


def estimate_bandwidth(
    points: PointSet,
    quantile: float = BANDWIDTH_QUANTILE,
    seed: int = SEED,
    sample_size: int = BANDWIDTH_SAMPLE_SIZE,
) -> Bandwidth:
    """Estimate the mean radius that contains ``quantile`` of the points, using a sample."""
    sample = points.sample(sample_size, seed, "bandwidth")
    rank = max(1, int(round(len(sample) * quantile, 9)))
    radius_sums = (
        np.sqrt(
            np.partition(squared_distances(sample[chunk], sample), rank - 1)[
                :, rank - 1
            ]
        ).sum()
        for chunk in pieces(len(sample), len(sample))
    )
    return Bandwidth(len(sample), rank, float(sum(radius_sums)) / max(len(sample), 1))


def fit_meanshift(points: PointSet, bandwidth: float) -> MeanShiftFit:
    """Run mean shift from every seed, dropping candidates within the bandwidth of a denser mode."""
    bandwidth = bandwidth or 1.0
    candidates = np.empty((0, 1 + len(points.columns)))
    for seeds in _iter_seed_batches(points, bandwidth):
        candidates = np.unique(
            np.vstack([candidates, _shift_to_modes(points, seeds, bandwidth)]), axis=0
        )
        if len(candidates) > MAX_CANDIDATE_MODES:
            raise ValueError(
                f"a bandwidth of {bandwidth:g} is too small to form clusters"
            )

    remaining = candidates[::-1, 1:]
    modes = []
    while len(remaining):
        modes.append(remaining[0])
        remaining = remaining[
            squared_distances(remaining[:1], remaining)[0] > bandwidth**2
        ]
    return MeanShiftFit(np.reshape(modes, (-1, len(points.columns))), bandwidth)


def _iter_seed_batches(points: PointSet, bandwidth: float) -> Iterator[np.ndarray]:
    binned_cols = [
        (F.rint(F.col(name) / bandwidth) * bandwidth).alias(name)
        for name in points.columns
    ]
    for batch in iter_row_batches(
        points.frame.select(*binned_cols).distinct(), STARTS_PER_BATCH
    ):
        yield np.array(sorted(map(tuple, batch)))


def _shift_to_modes(
    points: PointSet, seeds: np.ndarray, bandwidth: float
) -> np.ndarray:
    """Shift seeds to convergence, returning rows of (points within bandwidth, *coordinates)."""
    converged = []
    for _ in range(MAX_ITERATIONS):
        if len(seeds) == 0:
            break
        sums = points.total(partial(_window_sums, seeds, bandwidth))
        has_points = sums[:, 0] > 0
        means = sums[has_points, 1:] / sums[has_points, :1]
        has_converged = (
            np.linalg.norm(means - seeds[has_points], axis=1) <= TOLERANCE * bandwidth
        )
        converged.append(means[has_converged])
        seeds = np.unique(means[~has_converged], axis=0)
    modes = np.unique(np.vstack([*converged, seeds]), axis=0)
    return np.column_stack(
        [points.total(partial(_window_sums, modes, bandwidth))[:, 0], modes]
    )


def _window_sums(
    centres: np.ndarray, bandwidth: float, block: np.ndarray
) -> np.ndarray:
    """Return the count and coordinate sums of the points within the bandwidth of each centre."""
    augmented = np.column_stack([np.ones(len(block)), block])
    sums = np.zeros((len(centres), augmented.shape[1]))
    centre_factors = distance_factors(centres)[0]
    point_factors = distance_factors(block)[1]
    # Blocks are sorted, so each chunk has a narrow bounding box that overlaps few kernel windows.
    for start in range(0, len(block), POINTS_PER_RUN):
        chunk = slice(start, start + POINTS_PER_RUN)
        box_offsets = centres - centres.clip(
            block[chunk].min(axis=0), block[chunk].max(axis=0)
        )
        in_range = (box_offsets**2).sum(axis=1) <= bandwidth**2
        sums[in_range] += (
            centre_factors[in_range] @ point_factors[:, chunk] <= bandwidth**2
        ).astype(float) @ augmented[chunk]
    return sums
