"""Textbook versions of the algorithms on one machine, which the jobs are compared with."""

import numpy as np
import pandas as pd

from tests.support import run_sql
from tillsight.plans import inputs_sql


def query_sorted_by_customer(statement: str, data_dir: str) -> pd.DataFrame:
    """The result of a statement, in the order of the customers."""
    return run_sql(statement, data_dir).sort_by("customer_id").to_pandas()


def load_scaled_points(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids and z-scores of the customers."""
    points = query_sorted_by_customer(inputs_sql.SCALED_CUSTOMERS, data_dir)
    return points.pop("customer_id").to_numpy(), points.to_numpy()


def capped(values: np.ndarray) -> np.ndarray:
    low, high = np.percentile(values, [1, 99], axis=0)
    return values.clip(low - 1.5 * (high - low), high + 1.5 * (high - low))


def z_scores(values: np.ndarray) -> np.ndarray:
    return (values - values.mean(axis=0)) / values.std(axis=0)


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((a[:, None] - b) ** 2 for a, b in zip(left.T, right.T)))


def find_nearest_neighbours(points: np.ndarray, count: int, decimals: int = 9):
    """The positions of each point's nearest others, earlier ones first, and the distances."""
    apart = pairwise_distances(points, points)
    np.fill_diagonal(apart, np.inf)
    order = apart.round(decimals).argsort(axis=1, kind="stable")[
        :, : min(count, len(points) - 1)
    ]
    return order, np.take_along_axis(apart, order, axis=1)


def run_lloyd(points: np.ndarray, centres: np.ndarray, tolerance: float) -> np.ndarray:
    for _ in range(300):
        labels = pairwise_distances(points, centres).argmin(axis=1)
        before, centres = centres, centres.copy()
        for label in np.unique(labels):
            centres[label] = points[labels == label].mean(axis=0)
        if ((centres - before) ** 2).sum() <= tolerance:
            break
    return centres


def fit_best_kmeans(points: np.ndarray, k: int) -> tuple[float, np.ndarray]:
    """The cost and the labels of the best of ten converged k-means++ starts."""
    random, runs = np.random.default_rng(0), []
    for _ in range(10):
        centres = random.choice(points, 1)
        while len(centres) < k:
            costs = pairwise_distances(points, centres).min(axis=1) ** 2
            centres = np.vstack([centres, random.choice(points, p=costs / costs.sum())])
        apart = pairwise_distances(points, run_lloyd(points, centres, 0))
        runs.append(((apart.min(axis=1) ** 2).sum(), apart.argmin(axis=1)))
    return min(runs, key=lambda run: run[0])


def assert_good_kmeans(
    points: np.ndarray, labels: np.ndarray, k: int = 4
) -> np.ndarray:
    """The labels are a settled and cheap k-means fit. Returns the distances to the own means."""
    assert set(labels) == set(range(k))
    apart = pairwise_distances(
        points, np.array([points[labels == c].mean(axis=0) for c in range(k)])
    )
    own = apart[np.arange(len(points)), labels]
    assert (own <= apart.min(axis=1) + 1e-9).mean() >= 0.99
    assert (own**2).sum() <= 1.05 * fit_best_kmeans(points, k)[0]
    return own


def memberships(points: np.ndarray, centres: np.ndarray, m: float = 2) -> np.ndarray:
    pull = np.maximum(pairwise_distances(points, centres), 1e-50) ** (-2 / (m - 1))
    return pull / pull.sum(axis=1, keepdims=True)


def fuzzy_centres(points: np.ndarray, shares: np.ndarray, m: float = 2) -> np.ndarray:
    return np.array(
        [np.average(points, axis=0, weights=share**m) for share in shares.T]
    )


def fuzzy_cost(points: np.ndarray, shares: np.ndarray, m: float = 2) -> float:
    return (
        shares**m * pairwise_distances(points, fuzzy_centres(points, shares, m)) ** 2
    ).sum()


def fuzzy_c_means(
    points: np.ndarray, shares: np.ndarray, m: float = 2
) -> tuple[np.ndarray, np.ndarray]:
    """The final centres and memberships, from starting memberships."""
    for _ in range(1000):
        centres = fuzzy_centres(points, shares, m)
        before = shares
        shares = memberships(points, centres, m)
        if np.linalg.norm(shares - before) < 0.005:
            break
    return centres, shares


def build_affinity_matrix(points: np.ndarray, count: int = 9) -> np.ndarray:
    chosen = np.zeros((len(points), len(points)))
    np.put_along_axis(chosen, find_nearest_neighbours(points, count)[0], 0.5, axis=1)
    return chosen + chosen.T


def normalised_cut(weights: np.ndarray, labels: np.ndarray) -> float:
    inside = (labels == label for label in np.unique(labels))
    return sum(
        weights[members][:, ~members].sum() / weights[members].sum()
        for members in inside
    )


def assert_good_spectral(points: np.ndarray, labels: np.ndarray, k: int = 4) -> None:
    """The labels cut the neighbour graph about as cheaply as its exact eigenvectors do."""
    weights = build_affinity_matrix(points)
    roots = np.sqrt(weights.sum(axis=1))
    vectors = np.linalg.eigh(
        np.eye(len(points)) - weights / np.outer(roots, roots)
    ).eigenvectors
    exact = fit_best_kmeans(vectors[:, :k] / roots[:, None], k)[1]
    assert set(labels) == set(range(k))
    assert (
        normalised_cut(weights, labels) <= 1.5 * normalised_cut(weights, exact) + 0.05
    )


def bandwidth(points: np.ndarray) -> float:
    return np.sort(pairwise_distances(points, points))[
        :, max(1, len(points) // 5) - 1
    ].mean()


def find_mean_shift_modes(points: np.ndarray, width: float) -> np.ndarray:
    """Where each start of mean shift ends."""
    summits = []
    for place in np.unique(np.rint(points / width), axis=0) * width:
        for _ in range(300):
            before = place
            place = points[np.linalg.norm(points - place, axis=1) <= width].mean(0)
            if np.linalg.norm(place - before) <= width / 1000:
                break
        summits.append(place)
    return np.array(summits)


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    member = labels[:, None] == np.unique(labels)
    sums = pairwise_distances(points, points) @ member
    sizes = member.sum(axis=0)
    others = member @ sizes - 1
    a = sums[member] / np.maximum(others, 1)
    b = np.where(member, np.inf, sums / sizes).min(axis=1)
    return np.where(others > 0, (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0)


def roc_auc(actual: pd.Series, score: pd.Series) -> float:
    positive, negative = (score[actual == label].to_numpy(float) for label in (1, 0))
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def assert_good_scores(scores: pd.DataFrame, segment: list[str]) -> int:
    """Models fit their training rows, and rank held-out ones nearly as well as recency does.

    Returns how many segments have the 100 held-out rows per class that it takes to tell.
    """
    checked = []
    for (*_, is_test), rows in scores.dropna().groupby([*segment, "is_test"]):
        if np.bincount(rows.will_return, minlength=2).min() >= (100 if is_test else 20):
            by_recency = roc_auc(rows.will_return, -rows.recency)
            assert roc_auc(rows.will_return, rows.score) >= (
                by_recency - 0.15 if is_test else 0.8
            )
            checked.append(is_test)
    assert checked
    return sum(checked)


def logistic_scores(
    training: np.ndarray, labels: np.ndarray, scored: np.ndarray
) -> np.ndarray:
    """The probabilities under the model with the least log loss plus half its squared weights."""
    inputs, scored = (
        np.column_stack([np.ones(len(rows)), rows]) for rows in (training, scored)
    )

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (inputs @ weights)).sum()
            + weights @ weights / 2
        )

    weights = np.zeros(inputs.shape[1])
    for _ in range(100):
        p = (1 + np.tanh(inputs @ weights / 2)) / 2
        curvature = inputs.T * (p * (1 - p)) @ inputs + np.eye(len(weights))
        step = np.linalg.solve(curvature, inputs.T @ (p - labels) + weights)
        weights = min(
            (weights - step / 2**halvings for halvings in range(30)), key=loss
        )
    return (1 + np.tanh(scored @ weights / 2)) / 2
