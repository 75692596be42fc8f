"""Cumulative-link ordinal regression on a sparse matrix.

``P(grade > k) = sigmoid(weights . x - thresholds[k])``: all grades share the weights, and differ
only in their ascending thresholds.
"""

from dataclasses import dataclass

import numpy as np

STEPS = 500
MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix of the given ``shape`` in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > k)`` for each score and each k. Each row sums to the expected grade."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: SparseMatrix, grades: np.ndarray, l1: float, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with an elastic-net penalty.

    Weights are constrained to be non-negative, so other text can never cancel out a feature. Uses
    Adam with a decaying learning rate, projecting onto the constraints after each step.
    """
    n_weights = features.shape[1]
    n_grades = int(grades.max(initial=0)) + 1
    grade_cdf = (np.cumsum(np.bincount(grades, minlength=n_grades) + 0.5)) / (
        len(grades) + n_grades
    )
    parameters = np.concatenate(
        [np.zeros(n_weights), np.log(grade_cdf / (1 - grade_cdf))[:-1]]
    )
    weights = parameters[:n_weights]
    thresholds = parameters[n_weights:]
    gaps = MIN_THRESHOLD_GAP * np.arange(n_grades - 1)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(STEPS):
        grad_weights, grad_thresholds = loss_gradients(
            features, grades, weights, thresholds
        )
        gradient = np.concatenate([grad_weights + l1 + l2 * weights, grad_thresholds])
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        parameters -= (
            0.3
            * (1 - step / STEPS) ** 2
            * first_moment
            / (np.sqrt(second_moment) + 1e-3)
        )
        weights[:] = np.maximum(weights, 0)
        thresholds[:] = np.maximum.accumulate(thresholds - gaps) + gaps
    return weights, thresholds


def loss_gradients(
    features: SparseMatrix,
    grades: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the weights and thresholds."""
    scores = features.times(weights)
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    prob_below = _sigmoid(bounds[grades] - scores)
    prob_above = _sigmoid(scores - bounds[grades + 1])
    gap_term = (1 / np.expm1(np.diff(bounds)))[grades]
    grad_bounds = np.bincount(grades, prob_below + gap_term, len(bounds))
    grad_bounds = grad_bounds - np.bincount(
        grades + 1, prob_above + gap_term, len(bounds)
    )
    return features.transposed_times(prob_above - prob_below), grad_bounds[1:-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
