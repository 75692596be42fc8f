"""Executor-side steps of the neighbour search, each run on one batch or one region."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tillsight.operators.neighbours.kdtree import KdTrees

SAMPLES_PER_REGION = 32
LEAF_SIZE = 32
QUERIES_PER_STEP = 1024


def _to_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack([np.asarray(table[name], dtype=float) for name in columns])


def _find_excess_duplicates(points: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of duplicates beyond the first ``count``, which cannot be neighbours."""
    order = np.lexsort(points.T)
    return order[count:][(points[order[count:]] == points[order[:-count]]).all(axis=1)]


def _steps(n_queries: int) -> list[slice]:
    starts = range(0, n_queries, QUERIES_PER_STEP)
    return [slice(start, start + QUERIES_PER_STEP) for start in starts]


@dataclass(frozen=True)
class Regions:
    """Spatial partitions: a tree per group large enough to split, and one leaf for all the rest."""

    groups: np.ndarray
    trees: KdTrees

    @classmethod
    def fit(cls, sample: pa.Table, coordinates: Sequence[str]) -> Self:
        """Fit regions containing at most ``SAMPLES_PER_REGION`` distinct sampled points each."""
        sample = sample.sort_by("_group")
        groups, sizes = np.unique(np.asarray(sample["_group"]), return_counts=True)
        is_large = sizes > SAMPLES_PER_REGION
        points = _to_matrix(sample, coordinates)[np.repeat(is_large, sizes)]
        trees = KdTrees.build(points, [*sizes[is_large], 0], SAMPLES_PER_REGION)
        return cls(groups[is_large], trees.covering())

    def roots(self, groups: np.ndarray) -> np.ndarray:
        """Return the root index of each group's tree."""
        is_split = np.isin(groups, self.groups)
        return np.where(is_split, self.groups.searchsorted(groups), len(self.groups))


@dataclass(frozen=True)
class RegionSearch:
    """Finds the ``_member`` of the ``count`` nearest rows for each query row (``_asks``)."""

    regions: Regions
    coordinates: Sequence[str]
    key: Sequence[str]
    count: int
    decimals: int
    reach: float

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add ``_region``, the ID of the region containing each row."""
        for batch in batches:
            roots = self.regions.roots(np.asarray(batch["_group"]))
            region_ids = self.regions.trees.leaf_of(
                _to_matrix(batch, self.coordinates), roots
            )
            yield batch.append_column("_region", pa.array(region_ids))

    def add_visits(self, local_rows: pa.Table) -> pa.Table:
        """Add each row's search ``_radius`` and replicate query rows to other regions within it."""
        points = _to_matrix(local_rows, self.coordinates)
        index = _NeighbourIndex(points, self.count, self.decimals)
        radius = np.concatenate(
            [index.radius(points[batch]) for batch in _steps(len(points))]
        )
        local_rows = local_rows.append_column("_radius", pa.array(radius))

        root = self.regions.roots(np.asarray(local_rows["_group"][:1]))[0]
        rows, region_ids = self.regions.trees.leaves_within(
            points, radius * self.reach, root
        )
        local_region_id = local_rows["_region"][0].as_py()
        is_remote = (region_ids != local_region_id) & np.asarray(local_rows["_asks"])[
            rows
        ]
        column_idx = local_rows.schema.get_field_index("_region")
        replicas = local_rows.take(rows[is_remote]).set_column(
            column_idx, "_region", [region_ids[is_remote]]
        )
        combined = pa.concat_tables([local_rows, replicas])
        return combined.append_column(
            "_resides", [np.arange(len(combined)) < len(local_rows)]
        )

    def answer(self, table: pa.Table, query_keys: Sequence[str]) -> pa.Table:
        """Return each query's ``query_keys`` and its neighbours in this region as ``_found``."""
        local_rows = table.filter(table["_resides"])
        queries = table.filter(table["_asks"])
        members = local_rows["_member"].combine_chunks()
        points = _to_matrix(local_rows, self.coordinates)
        key_order = np.lexsort(
            [np.asarray(members.field(name)) for name in reversed(self.key)]
        )
        key_order = np.delete(
            key_order, _find_excess_duplicates(points[key_order], self.count)
        )
        query_idx, point_idx, distance = _NeighbourIndex(
            points[key_order], self.count, self.decimals
        ).nearest(_to_matrix(queries, self.coordinates), np.asarray(queries["_radius"]))
        neighbours = pa.StructArray.from_arrays(
            [
                distance.round(self.decimals),
                *members.take(key_order[point_idx]).flatten(),
                distance,
            ],
            ["rounded", *members.type.names, "distance"],
        )
        matched_idx, offsets = np.unique(query_idx, return_index=True)
        neighbour_lists = pa.ListArray.from_arrays(
            np.append(offsets, len(query_idx)), neighbours
        )
        return (
            queries.select(query_keys)
            .take(matched_idx)
            .append_column("_found", neighbour_lists)
        )


class _NeighbourIndex:
    """Finds the ``count`` nearest points in one region, breaking ties by input order."""

    def __init__(self, points: np.ndarray, count: int, decimals: int) -> None:
        self.tree = KdTrees.build(points, [len(points)], LEAF_SIZE)
        self.axes = np.ascontiguousarray(points[self.tree.order].T)
        self.count = count
        self.decimals = decimals

    def radius(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's neighbour distances, from points near its leaf."""
        n_points = len(self.tree.order)
        if n_points < self.count:
            return np.full(len(queries), np.inf)
        window_size = min(n_points, LEAF_SIZE + 3 * self.count)
        leaves = self.tree.leaf_of(queries)
        window_start = (
            self.tree.start[leaves] + self.tree.stop[leaves] - window_size
        ) // 2
        positions = window_start.clip(0, n_points - window_size)[:, None] + np.arange(
            window_size
        )
        distances = self._distances(
            queries, np.arange(len(queries))[:, None], positions
        )
        kth_distance = np.partition(distances, self.count - 1, axis=1)[
            :, self.count - 1
        ]
        # Pad the radius, since slightly more distant points may still tie after rounding.
        return kth_distance * (1 + 1e-12) + 10.0**-self.decimals

    def nearest(self, queries: np.ndarray, radius: np.ndarray) -> list[np.ndarray]:
        """Return query indices, point indices and distances of the nearest points in ``radius``."""
        results = []
        for batch in _steps(len(queries)):
            query_idx, point_idx, distances = self._nearest(
                queries[batch], radius[batch]
            )
            results.append((query_idx + batch.start, point_idx, distances))
        return [np.concatenate(column) for column in zip(*results)]

    def _nearest(self, queries: np.ndarray, radius: np.ndarray) -> list[np.ndarray]:
        radius = np.minimum(radius, self.radius(queries))
        query_idx, leaves = self.tree.leaves_within(queries, radius)
        sizes = self.tree.stop[leaves] - self.tree.start[leaves]
        query_idx = np.repeat(query_idx, sizes)
        positions = np.arange(len(query_idx)) + np.repeat(
            self.tree.stop[leaves] - sizes.cumsum(), sizes
        )

        distances = self._distances(queries, query_idx, positions)
        matches = np.flatnonzero(distances <= radius[query_idx])
        query_idx, point_idx, distances = (
            query_idx[matches],
            self.tree.order[positions[matches]],
            distances[matches],
        )
        order = np.lexsort([point_idx, distances.round(self.decimals), query_idx])
        rank = np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order])
        return [
            column[order[rank < self.count]]
            for column in (query_idx, point_idx, distances)
        ]

    def _distances(
        self, queries: np.ndarray, query_idx: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        deltas = (
            query_axis[query_idx] - point_axis[positions]
            for query_axis, point_axis in zip(queries.T, self.axes)
        )
        return np.sqrt(sum(delta * delta for delta in deltas))
