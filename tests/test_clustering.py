"""Test the four clustering methods against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import JobResults, run_sql, write_tables
from tillsight.operators import points as point_sets
from tillsight.operators.clustering import coarsening, meanshift, spectral
from tillsight.operators.clustering.fuzzy import FuzzyCMeans, with_memberships
from tillsight.operators.clustering.kmeans import Elbow, fit_restarts, fit_kmeans
from tillsight.operators.clustering.segmentation import METHOD_NAMES, Segmentation
from tillsight.operators.clustering.silhouette import estimated_silhouettes
from tillsight.operators.points import PointSet
from tillsight.plans import clusters, clusters_sql, exploration, inputs_sql
from tillsight.settings import Settings

JOBS = (
    clusters.kmeans_segments,
    clusters.elbow_select_k,
    clusters.elbow_silhouettes,
    clusters.fuzzy_segments,
    clusters.spectral_segments,
    clusters.meanshift_bandwidth,
    clusters.meanshift_segments,
    clusters.kmeans_refit_centres,
    clusters.fuzzy_refit_centres,
    clusters.approx_neighbours,
    clusters.approx_silhouette,
    exploration.rfmt_pca,
)
FEATURES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return JobResults(spark, data_dir, JOBS)


@pytest.fixture(scope="module")
def points(data_dir):
    return brute_force.load_scaled_points(data_dir)[1]


@pytest.fixture(scope="module")
def stored_centres(data_dir):
    return (
        run_sql(inputs_sql.CENTRES, data_dir)
        .to_pandas()
        .set_index("centre_id")
        .sort_index()
    )


def create_points_df(spark, points):
    points_pdf = pd.DataFrame(points, columns=FEATURES).reset_index(names="customer_id")
    return spark.createDataFrame(points_pdf)


def test_kmeans_converges_and_matches_best_inertia_of_ten_restarts(results, points):
    actual = results[clusters.kmeans_segments]
    expected_distances = brute_force.assert_good_kmeans(
        points, actual.cluster.to_numpy()
    )
    assert actual.distance.to_numpy() == pytest.approx(expected_distances, abs=1e-9)


def test_kmeans_finds_small_outlier_cluster_in_large_dataset(spark):
    data = np.random.default_rng(0).normal(size=(30_000, 4))
    data[:3] += 300
    with PointSet(create_points_df(spark, data), FEATURES) as points:
        assert sorted(fit_kmeans(points, k=2).sizes) == [3, 29_997]
        sample, weights = points.weighted_sample(500, seed=1, purpose="test")
    assert weights[sample[:, 0] > 100].tolist() == [1, 1, 1]
    assert len(sample) < 500 and weights.sum() == pytest.approx(30_000, rel=0.2)


def test_ten_restarts_per_k_converge_on_full_dataset(spark):
    data = np.random.default_rng(0).exponential(size=(5000, 4))
    with PointSet(create_points_df(spark, data), FEATURES) as points:
        runs = fit_restarts(points, [2, 3, 7])
    assert [[len(run.centres) for run in k_runs] for k_runs in runs] == [
        [2] * 10,
        [3] * 10,
        [7] * 10,
    ]
    for run in sum(runs, ()):
        assert run.sizes.sum() == len(data)
        assert (
            (brute_force.run_lloyd(data, run.centres, np.inf) - run.centres) ** 2
        ).sum() <= 1e-4


def test_segment_jobs_use_elbow_k_when_choose_k_is_enabled(spark, tmp_path):
    blobs = 1000 * np.eye(4)[np.arange(90) % 3]
    blobs += np.random.default_rng(0).integers(9, size=(90, 4))
    rows = [(n, int(r), int(f), m, t, 0) for n, (r, f, m, t) in enumerate(blobs)]
    data_dir = write_tables(tmp_path, customer_features=rows)
    settings = Settings(n_clusters=7, choose_k=True, max_k=6)
    for job in (
        clusters.kmeans_segments,
        clusters.fuzzy_segments,
        clusters.spectral_segments,
    ):
        assert job(spark, data_dir, settings).toPandas().cluster.nunique() == 3


@pytest.mark.parametrize("data_dir", ["odd"], indirect=True)
def test_lower_fuzzifier_increases_partition_coefficient(spark, data_dir, results):
    fpc = clusters.fuzzy_segments(spark, data_dir, Settings(fuzzifier=1.3)).first().fpc
    assert fpc > results[clusters.fuzzy_segments].fpc[0] + 0.1


def test_elbow_curve_approximates_best_inertias(results, points):
    curve = results[clusters.elbow_select_k]
    assert curve.k.tolist() == list(range(2, 11))
    for k, inertia in zip(curve.k, curve.inertia):
        assert inertia == pytest.approx(
            brute_force.fit_best_kmeans(points, k)[0], rel=0.1
        )
    assert curve.k[curve.is_chosen].tolist() == [curve.k[curve.gap.idxmax()]]


@pytest.mark.parametrize(
    "inertias, chosen",
    [
        ([100, 20, 18, 16, 14, 12, 10, 8, 6], 3),
        ([100, 80, 60, 40, 20, 18, 16, 14, 12], 6),
        ([90, 80, 70, 60, 50, 40, 30, 20, 10], 7),
        ([8, 6, 5, 4, 3, 2, 1, 0.5, 0], 7),
        ([0] * 9, 7),
    ],
)
def test_selects_clear_elbow_or_fallback_k(inertias, chosen):
    assert Elbow.of(range(2, 11), inertias, fallback=7).chosen == chosen


def test_elbow_silhouettes_match_reference_for_chosen_k(
    spark, data_dir, results, points
):
    k = results[clusters.elbow_select_k].query("is_chosen").k.item()
    segments = clusters.kmeans_segments(
        spark, data_dir, Settings(n_clusters=k)
    ).toPandas()
    labels = segments.sort_values("customer_id").cluster.to_numpy()
    brute_force.assert_good_kmeans(points, labels, k)

    actual = results[clusters.elbow_silhouettes].sort_values("cluster")
    exact = pd.Series(brute_force.silhouettes(points, labels))
    assert (actual.k == k).all() and actual.n_customers.tolist() == np.bincount(
        labels
    ).tolist()
    assert np.allclose(
        actual.cluster_silhouette, exact.groupby(labels).mean(), rtol=0, atol=0.01
    )
    assert np.allclose(actual.mean_silhouette, exact.mean(), rtol=0, atol=0.005)


def test_fuzzy_memberships_converge_to_low_cost_fixed_point(results, points):
    actual = results[clusters.fuzzy_segments]
    memberships = np.stack(actual.membership)
    recomputed = brute_force.memberships(
        points, brute_force.fuzzy_centres(points, memberships)
    )
    assert np.abs(memberships - recomputed).max() < 0.005
    assert (actual.cluster == memberships.argmax(axis=1)).all()
    assert actual.fpc.to_numpy() == pytest.approx((memberships**2).sum(axis=1).mean())

    initial_memberships = np.random.default_rng(0).dirichlet(
        np.ones(4), (5, len(points))
    )
    solutions = [
        brute_force.fuzzy_c_means(points, init)[1] for init in initial_memberships
    ]
    costs = [brute_force.fuzzy_cost(points, solution) for solution in solutions]
    assert brute_force.fuzzy_cost(points, memberships) <= 1.01 * np.median(costs)


def test_point_on_coincident_centres_has_equal_memberships(spark):
    centres = np.array([[1.0, 0, 0, 0], [5, 0, 0, 0], [1, 0, 0, 0]])
    row = with_memberships(
        create_points_df(spark, centres[:1]), centres, FEATURES
    ).first()
    assert row.membership == [0.5, 0, 0.5]


def test_fuzzifier_must_be_above_one():
    with pytest.raises(ValueError, match="fuzzifier"):
        FuzzyCMeans(fuzzifier=1)


def test_spectral_normalised_cut_is_close_to_reference(results, points):
    brute_force.assert_good_spectral(
        points, results[clusters.spectral_segments].cluster.to_numpy()
    )


def test_spectral_embeds_each_point_of_a_large_connected_graph(spark):
    data = np.random.default_rng(0).uniform(size=(4000, 4)) * [9, 4, 1, 1]
    affinity = brute_force.build_affinity_matrix(data)
    points = PointSet(create_points_df(spark, data), FEATURES)
    sqrt_degrees = np.sqrt(affinity.sum(axis=1))[:, None]
    eigenvalues, eigenvectors = np.linalg.eigh(affinity / sqrt_degrees / sqrt_degrees.T)
    assert eigenvalues[-2] < 1 - 1e-6

    embedding = (
        spectral.spectral_embedding(points)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    assert len(embedding.drop_duplicates()) > 3990
    cosines = np.linalg.svdvals(
        np.linalg.qr(embedding.to_numpy() * sqrt_degrees).Q.T @ eigenvectors[:, -4:]
    )
    assert cosines.min() > 0.98

    labels = (
        spectral.spectral_labels(points)
        .orderBy("customer_id")
        .toPandas()
        .cluster.to_numpy()
    )
    reference_labels = brute_force.fit_best_kmeans(
        eigenvectors[:, -4:] / sqrt_degrees, 4
    )[1]
    cuts = [
        brute_force.normalised_cut(affinity, labelling)
        for labelling in (labels, reference_labels)
    ]
    assert cuts[0] <= 1.1 * cuts[1]


def test_spectral_converges_to_exact_eigenvectors_after_aggressive_coarsening(
    spark, monkeypatch
):
    monkeypatch.setattr(coarsening, "COARSEST_NODES", 40)
    data = np.random.default_rng(0).uniform(size=(1500, 4)) * [30, 1, 1, 1]
    affinity = brute_force.build_affinity_matrix(data)
    points = PointSet(create_points_df(spark, data), FEATURES)
    sqrt_degrees = np.sqrt(affinity.sum(axis=1))[:, None]
    eigenvectors = np.linalg.eigh(
        affinity / sqrt_degrees / sqrt_degrees.T
    ).eigenvectors[:, -4:]

    embedding = (
        spectral.spectral_embedding(points)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    cosines = np.linalg.svdvals(
        np.linalg.qr(embedding.to_numpy() * sqrt_degrees).Q.T @ eigenvectors
    )
    assert cosines.min() > 0.999


def test_spectral_separates_rings_with_multilevel_coarsening(spark, monkeypatch):
    monkeypatch.setattr(coarsening, "COARSEST_NODES", 200)
    angles = np.linspace(0, 2 * np.pi, 1200)
    ring_ids = np.arange(1200) % 2
    circle = np.column_stack([np.cos(angles), np.sin(angles), 0 * angles, 0 * angles])
    rings = circle * (1 + ring_ids[:, None])
    labels = spectral.spectral_labels(
        PointSet(create_points_df(spark, rings), FEATURES), k=2
    ).collect()
    assert len(labels) == 1200 and {row.cluster for row in labels} == {0, 1}
    assert len({(row.customer_id % 2, row.cluster) for row in labels}) == 2


def test_spectral_does_not_split_small_connected_components(spark, monkeypatch):
    monkeypatch.setattr(coarsening, "COARSEST_NODES", 200)
    rng = np.random.default_rng(0)
    data = rng.uniform(0, 100, (400, 4)).repeat(3, axis=0) + rng.normal(
        0, 0.01, (1200, 4)
    )
    points = PointSet(create_points_df(spark, data), FEATURES)
    labels = spectral.spectral_labels(points, n_neighbours=3).collect()
    assert len(labels) == 1200 and {row.cluster for row in labels} == {0, 1, 2, 3}
    assert len({(row.customer_id // 3, row.cluster) for row in labels}) == 400


def test_spectral_uses_every_cluster_for_identical_points(spark):
    points = PointSet(
        create_points_df(spark, np.ones((coarsening.COARSEST_NODES + 1, 4))), FEATURES
    )
    labels = spectral.spectral_labels(points).toPandas().cluster
    assert len(labels) == points.count and set(labels) == {0, 1, 2, 3}


def test_bandwidth_is_exact_for_small_inputs_and_approximate_when_sampled(
    results, points
):
    actual = results[clusters.meanshift_bandwidth].iloc[0]
    n_sample = min(500, len(points))
    assert actual.tolist()[:3] == [len(points), n_sample, n_sample // 5]
    tolerance = 1e-9 if n_sample == len(points) else 0.15
    assert actual.bandwidth == pytest.approx(
        brute_force.bandwidth(points), rel=tolerance
    )


def test_mean_shift_keeps_highest_density_modes(results, points):
    actual = results[clusters.meanshift_segments]
    bandwidth = results[clusters.meanshift_bandwidth].bandwidth.item()
    assert (actual.bandwidth == bandwidth).all()
    modes = np.stack(actual.groupby("cluster").mode_z.first())
    candidate_modes = brute_force.find_mean_shift_modes(points, bandwidth)
    assert (
        brute_force.pairwise_distances(modes, candidate_modes).min(axis=1).max() < 1e-9
    )
    assert (
        np.sort(brute_force.pairwise_distances(modes, modes))[:, 1] > bandwidth
    ).all()

    mode_densities, candidate_densities = (
        (brute_force.pairwise_distances(centres, points) <= bandwidth).sum(axis=1)
        for centres in (modes, candidate_modes)
    )
    assert (np.diff(mode_densities) <= 0).all()
    within_bandwidth = (
        brute_force.pairwise_distances(candidate_modes, modes) <= bandwidth
    )
    assert (
        (within_bandwidth & (mode_densities >= candidate_densities[:, None]))
        .any(axis=1)
        .all()
    )
    assert (
        actual.cluster == brute_force.pairwise_distances(points, modes).argmin(axis=1)
    ).all()


def test_mean_shift_finds_the_same_modes_in_batches(spark, monkeypatch):
    data = (
        np.random.default_rng(0).normal(0, 0.5, (60, 4))
        + 9 * (np.arange(60) % 3 == 0)[:, None]
    )
    with PointSet(create_points_df(spark, data), FEATURES) as points:
        expected_modes = meanshift.fit_meanshift(points, 2.0).modes
        monkeypatch.setattr(meanshift, "STARTS_PER_BATCH", 6)
        assert meanshift.fit_meanshift(points, 2.0).modes == pytest.approx(
            expected_modes
        )


def test_kmeans_refit_matches_reference(results, points, stored_centres):
    actual = results[clusters.kmeans_refit_centres]
    centres = brute_force.run_lloyd(points, stored_centres.to_numpy(), 1e-4)
    distances = brute_force.pairwise_distances(points, centres)
    labels = distances.argmin(axis=1)
    costs = distances.min(axis=1) ** 2
    assert actual.centre_id.tolist() == stored_centres.index.tolist()
    assert actual[stored_centres.columns].to_numpy() == pytest.approx(centres)
    assert (
        actual.n_customers.tolist()
        == np.bincount(labels, minlength=len(centres)).tolist()
    )
    assert actual.inertia.to_numpy() == pytest.approx(
        np.bincount(labels, costs, len(centres))
    )


def test_fuzzy_c_means_refit_matches_reference(results, points, stored_centres):
    actual = results[clusters.fuzzy_refit_centres]
    initial_memberships = brute_force.memberships(points, stored_centres.to_numpy())
    centres, memberships = brute_force.fuzzy_c_means(points, initial_memberships)
    sizes = np.bincount(memberships.argmax(axis=1), minlength=len(centres))
    assert actual[stored_centres.columns].to_numpy() == pytest.approx(centres)
    assert actual.n_customers.tolist() == sizes.tolist()
    assert actual.fpc.to_numpy() == pytest.approx((memberships**2).sum(axis=1).mean())


def test_approximate_neighbours_have_high_recall(results, data_dir):
    ids, points = brute_force.load_scaled_points(data_dir)
    actual = results[clusters.approx_neighbours].sort_values(
        ["customer_id", "neighbour_no"]
    )
    assert actual.neighbour_no.tolist() == list(range(1, 10)) * len(ids)
    assert not actual.duplicated(["customer_id", "neighbour_id"]).any()
    assert (actual.customer_id != actual.neighbour_id).all()
    customer_idx = ids.searchsorted(actual.customer_id)
    neighbour_idx = ids.searchsorted(actual.neighbour_id)
    assert np.allclose(
        actual.distance,
        np.linalg.norm(points[customer_idx] - points[neighbour_idx], axis=1),
    )
    distances = actual.distance.to_numpy().reshape(-1, 9)
    assert (np.diff(distances) > -1e-9).all()
    assert (
        distances <= brute_force.find_nearest_neighbours(points, 9)[1][:, -1:] + 1e-9
    ).mean() >= 0.97


def test_estimated_silhouettes_are_close_to_exact_values(results, data_dir):
    exact = run_sql(clusters_sql.SILHOUETTES, data_dir).to_pandas()
    actual = (
        results[clusters.approx_silhouette]
        .set_index(["scheme", "segment_id"])
        .sort_index()
    )
    segments = exact.groupby(["scheme", "segment_id"]).silhouette
    assert actual.n_customers.to_dict() == segments.size().to_dict()
    assert (actual.segment_silhouette - segments.mean()).abs().max() < 0.01
    assert (
        actual.scheme_silhouette - exact.groupby("scheme").silhouette.mean()
    ).abs().max() < 0.005


def test_estimated_silhouette_error_bounds_hold_with_outliers(spark):
    rng = np.random.default_rng(0)
    spend = np.repeat([10, 110, 5000, 210, 260, 5000], [900, 60, 40] * 2)
    binary_labels = np.arange(2000) // 1000
    offsets = np.where(spend > 999, 1e5, binary_labels)[:, None]
    schemes = {
        "remote": (np.outer(spend / 1000, [0, 0, 1, 0]), binary_labels),
        "far": (rng.normal(size=(2000, 4)) + offsets, binary_labels),
        "mixed": (rng.normal(size=(2000, 4)) * [1, 0.3, 0, 0], np.arange(2000) % 5),
        "lone": (
            rng.normal(size=(2000, 4)) * [1, 0, 0, 0],
            np.arange(2000).clip(max=2),
        ),
    }
    members_pdf = pd.concat(
        pd.DataFrame(data, columns=FEATURES).assign(scheme=name, segment_id=labels)
        for name, (data, labels) in schemes.items()
    ).reset_index(names="customer_id")
    estimates = estimated_silhouettes(
        spark.createDataFrame(members_pdf), FEATURES
    ).collect()
    assert len(estimates) == 2 + 2 + 5 + 3
    for row in estimates:
        data, labels = schemes[row.scheme]
        exact = brute_force.silhouettes(data, labels)
        abs_error = abs(row.segment_silhouette - exact[labels == row.segment_id].mean())
        assert abs_error - 1e-6 <= row.segment_error <= 0.03
        assert (
            abs(row.scheme_silhouette - exact.mean()) - 1e-6
            <= row.scheme_error
            <= 0.009
        )


def test_principal_components_match_the_singular_vectors(results, points):
    actual = results[exploration.rfmt_pca]
    _, singular_values, axes = np.linalg.svd(points, full_matrices=False)
    for number, axis in enumerate(axes[:2], start=1):
        axis = axis * np.sign(axis[np.abs(axis).argmax()])
        assert np.allclose(actual[f"pc{number}"], points @ axis)
        variance_ratio = singular_values[number - 1] ** 2 / (
            singular_values @ singular_values
        )
        assert np.allclose(actual[f"explained_{number}"], variance_ratio)


def test_empty_input_returns_no_rows(spark, empty_dir):
    results = JobResults(spark, empty_dir, JOBS)
    assert [len(results[job]) for job in JOBS] == [0] * len(JOBS)


@pytest.mark.parametrize(
    "spend", [[5.0], [5.0] * 6, [5.0, 9.0] * 6, [0.1, 0.1, 0.7] * 800]
)
def test_fewer_distinct_customers_than_clusters(spark, tmp_path, spend):
    data_dir = write_tables(
        tmp_path,
        customer_features=[(i, 3, 1, amount, 3.0, 0) for i, amount in enumerate(spend)],
        customer_segments=[(i, "tier", i % 2) for i in range(len(spend))],
        profile_centres=[(1, 0.0, 0.0, 0.0, 0.0), (2, 0.0, 0.0, 3.0, 0.0)],
    )
    results = JobResults(spark, data_dir, JOBS)
    n_distinct = len(set(spend))
    assert results[clusters.kmeans_segments].cluster.nunique() == n_distinct
    assert (results[clusters.kmeans_segments].distance == 0).all()
    assert results[clusters.elbow_select_k].query("is_chosen").k.tolist() == [4]
    assert (results[clusters.elbow_select_k].inertia == 0).all()
    assert np.allclose(
        np.stack(results[clusters.fuzzy_segments].membership).sum(axis=1), 1
    )
    assert results[clusters.spectral_segments].cluster.nunique() == min(4, len(spend))
    assert results[clusters.meanshift_segments].cluster.nunique() == n_distinct
    assert (results[clusters.meanshift_segments].bandwidth == 1).all()
    assert results[clusters.kmeans_refit_centres].n_customers.sum() == len(spend)
    assert results[clusters.fuzzy_refit_centres].notna().all(axis=None)
    assert len(results[clusters.approx_neighbours]) == len(spend) * min(
        9, len(spend) - 1
    )
    assert results[exploration.rfmt_pca].explained_1.isna().all() == (n_distinct == 1)


def test_all_methods_recover_true_clusters_regardless_of_partitioning(spark):
    true_labels = np.arange(400) % 4
    blobs_df = create_points_df(
        spark,
        20 * np.eye(4)[true_labels] + np.random.default_rng(0).uniform(size=(400, 4)),
    )
    baseline, repartitioned = (
        Segmentation.fit(df, FEATURES).table().orderBy("customer_id").toPandas()
        for df in (blobs_df, blobs_df.repartition(5, "a"))
    )
    pd.testing.assert_frame_equal(baseline, repartitioned, check_exact=True)
    for method in METHOD_NAMES:
        labels = baseline[f"{method}_cluster"]
        assert labels.nunique() == len(set(zip(true_labels, labels))) == 4


def test_totals_are_correct_across_many_tasks_and_after_cache_eviction(
    spark, monkeypatch
):
    monkeypatch.setattr(point_sets, "task_count", lambda spark, rows: 9)
    monkeypatch.setattr(point_sets, "MAX_COLLECTED_BYTES", 64)
    values = np.arange(400.0).reshape(100, 4)
    with PointSet(create_points_df(spark, values), FEATURES) as points:
        assert (
            points.total(lambda block: block.sum(axis=0)) == values.sum(axis=0)
        ).all()
        spark.catalog.clearCache()
        assert (
            points.total(lambda block: block.sum(axis=0)) == values.sum(axis=0)
        ).all()
