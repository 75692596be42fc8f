"""Test each fit in the fuzzy c-means parameter sweep against the reference implementation."""

from itertools import product

import numpy as np
import pytest

from tests import brute_force
from tests.support import write_tables
from tillsight.operators.clustering.fuzzy import FuzzyCMeans, fit_multiple
from tillsight.operators.points import PointSet
from tillsight.plans.clusters import fuzzy_settings_sweep
from tillsight.plans.inputs import Z_SCORE_COLUMNS, read_scaled_customers
from tillsight.settings import Settings


def test_every_fit_converges_with_cost_comparable_to_random_restarts(spark, odd_dir):
    _, points = brute_force.load_scaled_points(odd_dir)
    sweep = fuzzy_settings_sweep(spark, odd_dir).toPandas().sort_values("cluster")
    fits = dict(iter(sweep.groupby(["fuzzifier", "k"])))
    rng = np.random.default_rng(0)
    assert set(fits) == set(product([1.5, 2, 3], range(2, 11)))
    for (m, k), rows in fits.items():
        assert rows.cluster.tolist() == list(range(k))
        centres = np.stack(rows.centre_z)
        memberships = brute_force.memberships(points, centres, m)
        centre_shift = centres - brute_force.fuzzy_centres(points, memberships, m)
        assert np.linalg.norm(centre_shift, axis=1).max() < 0.02
        assert (
            rows.n_customers.tolist()
            == np.bincount(memberships.argmax(axis=1), minlength=k).tolist()
        )
        assert np.allclose(rows.fpc, (memberships**2).sum(axis=1).mean())
        objective = (
            memberships**m * brute_force.pairwise_distances(points, centres) ** 2
        ).sum()
        assert np.allclose(rows.objective, objective)
        initial_memberships = rng.dirichlet(np.ones(k), (5, len(points)))
        solutions = (
            brute_force.fuzzy_c_means(points, init, m)[1]
            for init in initial_memberships
        )
        assert objective <= 1.05 * np.median(
            [brute_force.fuzzy_cost(points, solution, m) for solution in solutions]
        )


def test_fit_multiple_shares_data_passes_and_matches_individual_fits(
    spark, odd_dir, monkeypatch
):
    configs = [
        (FuzzyCMeans(m, 1e-12, max_iterations=3), k)
        for m, k in [(1.5, 2), (3, 5), (2, 3)]
    ]
    with PointSet(read_scaled_customers(spark, odd_dir), Z_SCORE_COLUMNS) as points:
        individual_fits = [estimator.fit(points, k) for estimator, k in configs]
        calls, original_total = [], points.total
        monkeypatch.setattr(
            points,
            "total",
            lambda agg_fn: calls.append(agg_fn) or original_total(agg_fn),
        )
        batched_fits = fit_multiple(points, configs)
    assert len(calls) == 1 + 3
    assert all(
        np.array_equal(a.centres, b.centres)
        for a, b in zip(individual_fits, batched_fits)
    )


def test_k_is_capped_at_number_of_distinct_points(spark, tmp_path):
    rows = [(n, 10 * (n % 3), 1, 5.0, 2.0, 0) for n in range(12)]
    data_dir = write_tables(tmp_path, customer_features=rows)
    sweep = fuzzy_settings_sweep(
        spark, data_dir, Settings(min_k=3), fuzzifiers=[2.5]
    ).toPandas()
    assert list(zip(sweep.fuzzifier, sweep.k, sweep.n_customers)) == [(2.5, 3, 4)] * 3


def test_empty_input_returns_no_fits(spark, empty_dir):
    assert fuzzy_settings_sweep(spark, empty_dir).isEmpty()
