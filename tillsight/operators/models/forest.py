"""Random forest training. Trees are independent, so they can be grown in any number of tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from tillsight.operators.models.tree import LEAF, Tree, threshold_between


@dataclass(frozen=True)
class Forest:
    """A forest of unpruned trees, fitted on bootstrap samples with one random feature per split."""

    n_trees: int = 100

    def grow(
        self, values: np.ndarray, labels: np.ndarray, seed: int, tree_ids: Iterable[int]
    ) -> Iterator[Tree]:
        """Yield a tree per ID, with leaves scaled so that summing all trees gives their mean."""
        ranks = np.array(
            [np.unique(feature, return_inverse=True)[1] for feature in values]
        )
        n_rows = len(labels)
        for tree_id in tree_ids:
            rng = np.random.default_rng([seed % 2**64, tree_id])
            weights = np.bincount(rng.integers(n_rows, size=n_rows), minlength=n_rows)
            feature, value = _grow_unpruned(
                values, ranks, weights, weights * labels, rng
            )
            yield Tree(feature, np.where(feature == LEAF, value / self.n_trees, value))


def _grow_unpruned(
    values: np.ndarray,
    ranks: np.ndarray,
    weights: np.ndarray,
    positive_weights: np.ndarray,
    rng: np.random.Generator,
) -> Tree:
    """Grow a tree level-wise by Gini impurity until each node is pure or has constant features."""
    rows = np.flatnonzero(weights)
    sizes, levels = np.array([len(rows)]), []
    while True:
        starts = sizes.cumsum() - sizes
        total, positive = (
            np.add.reduceat(w[rows], starts) for w in (weights, positive_weights)
        )
        min_rank, max_rank = (
            f.reduceat(ranks[:, rows], starts, axis=1) for f in (np.minimum, np.maximum)
        )
        can_split = (
            (min_rank < max_rank).any(axis=0) & (0 < positive) & (positive < total)
        )
        feature = (rng.random(min_rank.shape) + (min_rank < max_rank)).argmax(axis=0)
        levels.append(Tree(np.where(can_split, feature, LEAF), positive / total))
        if not can_split.any():
            return Tree(*map(np.concatenate, zip(*levels)))

        rows = rows[can_split.repeat(sizes)]
        sizes, total, positive, feature = (
            x[can_split] for x in (sizes, total, positive, feature)
        )
        node, starts = np.arange(len(sizes)).repeat(sizes), sizes.cumsum() - sizes
        sort_keys = node * len(weights) + ranks[feature[node], rows]
        rows, sort_keys = rows[sort_keys.argsort()], np.sort(sort_keys)
        left = weights[rows].cumsum() - (total.cumsum() - total)[node]
        left_positive = (
            positive_weights[rows].cumsum() - (positive.cumsum() - positive)[node]
        )
        right = total[node] - left
        right_positive = positive[node] - left_positive
        purity = left_positive**2 / left + right_positive**2 / np.maximum(right, 1)
        purity[(right == 0) | (sort_keys == np.roll(sort_keys, -1))] = -1
        best = np.flatnonzero(purity == np.maximum.reduceat(purity, starts)[node])
        best = best[best.searchsorted(starts)]
        low = values[feature, rows[best]]
        high = values[feature, rows[best + 1]]
        levels[-1].value[can_split] = threshold_between(low, high)
        sizes = np.column_stack([best + 1 - starts, starts + sizes - best - 1]).ravel()
