"""A fitted decision tree."""

from typing import NamedTuple

import numpy as np

LEAF = -1


class Tree(NamedTuple):
    """A decision tree stored as arrays of nodes in breadth-first order.

    Each node has a split ``feature`` and a ``value``, which is its threshold or leaf value. A row
    goes to the right child if its feature value is above the threshold.
    """

    feature: np.ndarray
    value: np.ndarray

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample in ``values``, of shape (n_features, n_samples)."""
        n_rows = values.shape[1]
        flat_values = values.ravel()
        is_leaf = self.feature == LEAF
        left_child = 2 * np.cumsum(~is_leaf) - 1
        offsets = self.feature.astype(int) * n_rows
        nodes = np.zeros(n_rows, int)
        rows = np.arange(n_rows)
        predictions = np.empty(n_rows)
        while len(rows):
            if (at_leaf := is_leaf.take(nodes)).any():
                predictions[rows[at_leaf]] = self.value[nodes[at_leaf]]
                rows, nodes = rows[~at_leaf], nodes[~at_leaf]
            goes_right = flat_values.take(offsets.take(nodes) + rows) > self.value.take(
                nodes
            )
            nodes = left_child.take(nodes) + goes_right
        return predictions


def threshold_between(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the midpoint, or ``low`` where no representable float lies between the two."""
    midpoint = low / 2 + high / 2
    return np.where((low <= midpoint) & (midpoint < high), midpoint, low)
