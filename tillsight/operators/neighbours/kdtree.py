"""Array-backed k-d trees for partitioning space into regions and indexing each region's points."""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

LEAF = -1


class KdTrees(NamedTuple):
    """One or more k-d trees. Node ``i`` is the root of tree ``i``.

    ``order`` holds point indices grouped by leaf; all other arrays have one entry per node. A node
    contains ``order[start:stop]``, within the bounding box from ``low`` to ``high``. Points below
    ``cut`` on ``axis`` belong to the left child, ``child``, and the rest to ``child + 1``.
    """

    order: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, sizes: Sequence[int], leaf_size: int) -> Self:
        """Build one tree per consecutive slice of ``points``, with slice lengths from ``sizes``.

        Nodes split near the median of their widest axis. Duplicate points always share a leaf.
        """
        order = np.arange(len(points))
        spans = [(stop - size, stop) for size, stop in zip(sizes, np.cumsum(sizes))]
        nodes = []
        while len(nodes) < len(spans):
            start, stop = spans[len(nodes)]
            coords = points.T[:, order[start:stop]].copy()
            low = coords.min(axis=1, initial=np.inf)
            high = coords.max(axis=1, initial=-np.inf)
            axis = (high - low).argmax()
            if stop - start <= leaf_size or low[axis] == high[axis]:
                nodes.append((low, high, axis, 0.0, LEAF))
                continue
            axis_order = coords[axis].argsort()
            order[start:stop] = order[start:stop][axis_order]
            values = coords[axis, axis_order]
            split_candidates = np.flatnonzero(values[:-1] < values[1:]) + 1
            split = split_candidates[
                np.abs(2 * split_candidates - len(values)).argmin()
            ]
            nodes.append(
                (low, high, axis, values[split - 1] / 2 + values[split] / 2, len(spans))
            )
            spans += [(start, start + split), (start + split, stop)]
        return cls(order, *map(np.array, zip(*spans)), *map(np.array, zip(*nodes)))

    def covering(self) -> Self:
        """Return the trees without points, expanding bounding boxes so leaves cover all space."""
        low = np.full_like(self.low, -np.inf)
        high = np.full_like(self.high, np.inf)
        for node in np.flatnonzero(self.child != LEAF):
            left, axis = self.child[node], self.axis[node]
            low[left : left + 2], high[left : left + 2] = low[node], high[node]
            high[left, axis] = low[left + 1, axis] = self.cut[node]
        return self._replace(order=np.empty(0, int), low=low, high=high)

    def leaf_of(self, points: np.ndarray, roots: np.ndarray | int = 0) -> np.ndarray:
        """Return the leaf index for each point."""
        nodes = np.full(len(points), roots)
        while len(rows := np.flatnonzero(self.child[nodes] != LEAF)):
            parents = nodes[rows]
            nodes[rows] = self.child[parents] + (
                points[rows, self.axis[parents]] >= self.cut[parents]
            )
        return nodes

    def leaves_within(
        self, points: np.ndarray, radius: np.ndarray, root: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point and leaf indices for leaf bounding boxes within a point's radius."""
        rows = np.arange(len(points))
        nodes = np.full(len(points), root)
        matched_rows = [rows[:0]]
        matched_leaves = [nodes[:0]]
        while len(rows):
            is_leaf = self.child[nodes] == LEAF
            matched_rows.append(rows[is_leaf])
            matched_leaves.append(nodes[is_leaf])
            left = self.child[nodes[~is_leaf]]
            rows = np.tile(rows[~is_leaf], 2)
            nodes = np.concatenate([left, left + 1])
            coords = points.take(rows, axis=0)
            deltas = coords - coords.clip(
                self.low.take(nodes, axis=0), self.high.take(nodes, axis=0)
            )
            in_radius = np.sqrt(np.einsum("ij,ij->i", deltas, deltas)) <= radius[rows]
            rows, nodes = rows[in_radius], nodes[in_radius]
        return np.concatenate(matched_rows), np.concatenate(matched_leaves)
