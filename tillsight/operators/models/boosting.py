"""Gradient-boosted trees trained from split statistics summed across partitions.

Growing one level of one tree per pass would take hundreds of passes. Instead, training is
pipelined: each pass adds a level to several trees, each one level behind the previous tree, and so
completes one tree. That tree's leaf values and final splits use the exact residuals of all earlier
trees; its upper splits use slightly stale residuals.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tillsight.operators.models.tree import LEAF, Tree, threshold_between

# Statistics are rounded to multiples of this, so that their sums do not depend on row order.
QUANTISATION_STEP = 2.0**-24


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees with log loss and Newton-step leaf values.

    Without an L2 penalty, splits are chosen by least squares (Friedman, 2001). With one, they also
    use the Hessian, and the penalty shrinks the leaf values (Chen and Guestrin, 2016). Each feature
    has up to ``n_thresholds`` quantiles as candidate thresholds.
    """

    depth: int
    penalty: float = 0.0
    n_trees: int = 100
    learning_rate: float = 0.1
    n_thresholds: int = 255

    @property
    def n_passes(self) -> int:
        return self.n_trees + self.depth - 1

    def thresholds(self, sample: np.ndarray) -> np.ndarray:
        """Return one row of candidate thresholds for each feature in the sample."""
        return np.array([_thresholds(values, self.n_thresholds) for values in sample])


class BoostingTrainer:
    """Training state of one gradient-boosted model.

    In each pass, ``statistics`` builds histograms from the rows, ``best_splits`` selects splits
    from the summed histograms, and ``advance`` applies them.
    """

    def __init__(self, model: Boosting, sample: np.ndarray, return_rate: float) -> None:
        self.model, self.passes = model, 0
        self._thresholds = model.thresholds(sample)
        rate = np.clip(return_rate, 1e-12, 1 - 1e-12)
        self._start = np.log(rate / (1 - rate))
        self._features = np.zeros((model.n_trees, 2**model.depth - 1), np.int16)
        self._cuts = np.full(self._features.shape, model.n_thresholds, np.int32)
        self._leaves = np.zeros((model.n_trees, 2**model.depth))
        self.shape = (
            2 if model.penalty else 3,
            2**model.depth - 1,
            *self._thresholds.shape,
        )

    @classmethod
    def at_thresholds(
        cls, model: Boosting, thresholds: np.ndarray, return_rate: float
    ) -> Self:
        """Create a trainer from precomputed thresholds, without needing the sample."""
        trainer = cls(model, np.empty((len(thresholds), 0)), return_rate)
        trainer._thresholds = thresholds
        return trainer

    def binned(self, values: np.ndarray) -> np.ndarray:
        """Return each value's bin index: the number of its feature's thresholds below it."""
        return np.array(
            [edges.searchsorted(x) for edges, x in zip(self._thresholds, values)]
        )

    def margins(self, bins: np.ndarray, since_pass: int) -> np.ndarray:
        """Return the log-odds contribution of the trees completed in or after ``since_pass``."""
        depth = self.model.depth
        delta = np.zeros(bins.shape[1])
        for tree in range(max(since_pass - depth + 1, 0), self.passes - depth + 1):
            delta += self._leaves[tree, self._nodes(tree, depth, bins)]
        return delta

    def statistics(
        self,
        bins: np.ndarray,
        labels: np.ndarray,
        margins: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Sum residuals, Hessians and, without a penalty, counts by active node, feature and bin.

        The last statistic serves as the child weight when evaluating a split.
        """
        probability = 0.5 + 0.5 * np.tanh((self._start + margins) / 2)
        residual = labels - probability
        hessian = probability * (1 - probability)
        terms = [counts * _quantise(residual), counts * _quantise(hessian), counts]
        sums = np.zeros(self.shape)
        n_bins = self.shape[-1]
        for tree, level, nodes in self._growing():
            hist_indices = self._nodes(tree, level, bins) * n_bins + bins
            for stat_idx, term in enumerate(terms[: len(sums)]):
                by_feature = [
                    np.bincount(idx, term, 2**level * n_bins) for idx in hist_indices
                ]
                sums[stat_idx, nodes] = np.reshape(
                    by_feature, (len(bins), -1, n_bins)
                ).swapaxes(0, 1)
        return sums

    def best_splits(self, statistics: np.ndarray) -> np.ndarray:
        """Return each node's highest-gain feature and split bin, and its children's leaf values."""
        model = self.model
        left = statistics.cumsum(axis=3)
        parent = left[..., -1:]
        children = np.stack([left, parent - left], axis=1)

        def score_node(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (np.maximum(sums[-1], 1) + model.penalty)

        gains = np.where(
            children[-1].min(axis=0) >= 1,
            score_node(children).sum(axis=0) - score_node(parent),
            0,
        )
        # The last threshold is infinite, so choosing it leaves the node unsplit.
        gains[..., -1] = 1e-9
        features, split_bins = np.divmod(
            gains.reshape(len(gains), -1).argmax(axis=1), gains.shape[2]
        )
        residual, hessian = children[:2, :, np.arange(len(gains)), features, split_bins]
        steps = residual / np.maximum(hessian + model.penalty, QUANTISATION_STEP)
        return np.column_stack(
            [features, split_bins, *_quantise(model.learning_rate * steps)]
        )

    def advance(self, splits: np.ndarray) -> None:
        """Split the active nodes and set the leaf values of the tree that reaches full depth."""
        for tree, level, nodes in self._growing():
            self._features[tree, nodes], self._cuts[tree, nodes] = splits[nodes, :2].T
            if level == self.model.depth - 1:
                self._leaves[tree] = splits[nodes, 2:].ravel()
        self.passes = min(self.passes + 1, self.model.n_passes)

    def trees(self) -> list[Tree]:
        """Return the fitted trees for unbinned features. Their predictions sum to the log odds."""
        leaves = (
            self._leaves + self._start * (np.arange(len(self._leaves)) == 0)[:, None]
        )
        features = np.hstack([self._features, np.full(leaves.shape, LEAF)])
        values = np.hstack([self._thresholds[self._features, self._cuts], leaves])
        return list(map(Tree, features, values))

    def _growing(self) -> list[tuple[int, int, np.ndarray]]:
        """Return the index, current level and active nodes of each tree grown in this pass."""
        levels = (
            n
            for n in range(self.model.depth)
            if 0 <= self.passes - n < self.model.n_trees
        )
        return [
            (self.passes - n, n, np.arange(2**n - 1, 2 ** (n + 1) - 1)) for n in levels
        ]

    def _nodes(self, tree: int, level: int, bins: np.ndarray) -> np.ndarray:
        """Return each row's node index within the given tree level."""
        nodes = np.zeros(bins.shape[1], int)
        rows = np.arange(bins.shape[1])
        offsets = self._features[tree].astype(int) * len(rows)
        split_bins = self._cuts[tree]
        for _ in range(level):
            nodes = (
                2 * nodes
                + 1
                + (bins.take(offsets.take(nodes) + rows) > split_bins.take(nodes))
            )
        return nodes - (2**level - 1)


def train_in_memory(
    trainer: BoostingTrainer, values: np.ndarray, labels: np.ndarray
) -> None:
    """Run all training passes on data held in a single task's memory."""
    bins = trainer.binned(values)
    margins = np.zeros(len(labels))
    counts = np.ones(len(labels))
    for pass_idx in range(trainer.model.n_passes):
        trainer.advance(
            trainer.best_splits(trainer.statistics(bins, labels, margins, counts))
        )
        margins += trainer.margins(bins, pass_idx)


def _thresholds(values: np.ndarray, count: int) -> np.ndarray:
    """Return thresholds between distinct values or at ``count`` quantiles, padded with infinity."""
    distinct, frequencies = np.unique(values, return_counts=True)
    lower_idx = np.arange(len(distinct) - 1)
    if len(lower_idx) > count:
        quantile_ranks = np.arange(1, count + 1) * len(values) / (count + 1)
        lower_idx = np.unique(frequencies.cumsum()[:-2].searchsorted(quantile_ranks))
    thresholds = threshold_between(distinct[lower_idx], distinct[lower_idx + 1])
    return np.pad(thresholds, (0, count + 1 - len(thresholds)), constant_values=np.inf)


def _quantise(values: np.ndarray) -> np.ndarray:
    return np.rint(values / QUANTISATION_STEP) * QUANTISATION_STEP
