"""Test the end-to-end clustering and modelling jobs against brute force and each other."""

import math
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import JobResults, as_arrow, assert_same_rows, run_sql
from tillsight.operators.clustering.segmentation import METHOD_NAMES
from tillsight.operators.models.experiments import MODEL_TYPES
from tillsight.plans import customers_sql, lines_sql, study_clusters, study_models
from tillsight.plans.full_run import full_study_run
from tillsight.plans.resumable import resume_study, run_stages
from tillsight.plans.study import MODELLED_METHODS, Study
from tillsight.settings import Settings
from tillsight.sources.outputs import Outputs
from tillsight.streaming.jobs_sql import REPURCHASE_LABELS

FEATURES = ["recency", "frequency", "monetary", "t"]
PAST_FEATURES = ["recency", "frequency", "monetary_past", "t"]
CONFUSION_COLUMNS = ["tn", "fp", "fn", "tp"]
JOBS = (
    study_models.cluster_based_models_balanced,
    study_models.cluster_based_models,
    study_models.study_score_log,
    study_models.cluster_model_forward_test,
    study_clusters.named_cluster_profiles,
    study_models.best_model_confusion,
    study_models.leak_free_cluster_scores,
    study_models.global_baseline_balanced,
    study_models.global_baseline,
    study_models.score_next_window,
    study_clusters.clustered_customers,
    study_clusters.cluster_metrics,
    study_clusters.cluster_sizes,
    study_clusters.cluster_scatter,
    study_clusters.train_data_export,
    study_clusters.cluster_profile_report,
)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return JobResults(spark, data_dir, JOBS)


@pytest.fixture(scope="module")
def features(data_dir):
    return brute_force.query_sorted_by_customer(
        customers_sql.CUSTOMER_FEATURES, data_dir
    )


@pytest.fixture(scope="module")
def targets(data_dir):
    return brute_force.query_sorted_by_customer(
        customers_sql.REPURCHASE_TARGETS, data_dir
    )


@pytest.fixture(scope="module")
def points(features):
    return brute_force.z_scores(brute_force.capped(features[FEATURES].to_numpy(float)))


@pytest.fixture(scope="module")
def clustered(results):
    return results[study_clusters.clustered_customers]


def assert_metrics_match_counts(metrics: pd.DataFrame, n_examples: int) -> None:
    assert sorted(metrics.model_type) == sorted(MODEL_TYPES)
    assert (metrics.n_test == math.ceil(n_examples / 5)).all()
    assert (metrics[CONFUSION_COLUMNS].sum(axis=1) == metrics.n_test).all()
    assert np.allclose(metrics.accuracy, (metrics.tp + metrics.tn) / metrics.n_test)
    assert np.allclose(
        metrics.f1_score,
        (2 * metrics.tp / (2 * metrics.tp + metrics.fp + metrics.fn)).fillna(0),
    )
    assert (
        metrics.roc_auc.notna()
        == ((metrics.tp + metrics.fn > 0) & (metrics.tn + metrics.fp > 0))
    ).all()


def test_clustered_customers_have_capped_features_and_valid_labels(
    clustered, features, points
):
    assert clustered.customer_id.equals(features.customer_id)
    assert np.allclose(
        clustered[FEATURES], brute_force.capped(features[FEATURES].to_numpy(float))
    )
    brute_force.assert_good_kmeans(points, clustered.kmeans_cluster.to_numpy())
    brute_force.assert_good_spectral(points, clustered.spectral_cluster.to_numpy())
    assert (
        set(clustered.fuzzy_cluster) == {0, 1, 2, 3}
        and clustered.meanshift_cluster.min() == 0
    )


def test_fuzzy_and_mean_shift_labels_match_converged_fits(clustered, points):
    memberships = brute_force.fuzzy_c_means(points, np.eye(4)[clustered.fuzzy_cluster])[
        1
    ]
    assert (memberships.argmax(axis=1) == clustered.fuzzy_cluster).mean() >= 0.99

    bandwidth = brute_force.bandwidth(points)
    candidates = brute_force.find_mean_shift_modes(points, bandwidth)
    modes = []
    for candidate in candidates[
        np.argsort(
            -(brute_force.pairwise_distances(candidates, points) <= bandwidth).sum(1)
        )
    ]:
        if all(np.linalg.norm(candidate - mode) > bandwidth for mode in modes):
            modes.append(candidate)
    nearest_mode = brute_force.pairwise_distances(points, np.array(modes)).argmin(
        axis=1
    )
    overlap = pd.crosstab(nearest_mode, clustered.meanshift_cluster).to_numpy()
    assert min(overlap.max(axis=0).sum(), overlap.max(axis=1).sum()) >= 0.85 * len(
        points
    )


def test_methods_are_ranked_by_approximate_silhouette(results, clustered, points):
    metrics = results[study_clusters.cluster_metrics].set_index("algorithm")
    assert metrics.sort_values("silhouette_rank").silhouette.is_monotonic_decreasing
    for method, name in METHOD_NAMES.items():
        labels = clustered[f"{method}_cluster"]
        assert metrics.n_customers[name] == len(points)
        assert metrics.n_clusters[name] == labels.nunique()
        expected = brute_force.silhouettes(points, labels.to_numpy()).mean()
        assert metrics.silhouette[name] == pytest.approx(expected, abs=0.005)


def test_sizes_and_scatter_match_cluster_labels(results, clustered, points):
    sizes = results[study_clusters.cluster_sizes]
    scatter = results[study_clusters.cluster_scatter]
    for method, name in METHOD_NAMES.items():
        labels = clustered[f"{method}_cluster"]
        rows = sizes[sizes.algorithm == name]
        assert (
            dict(zip(rows.cluster, rows.n_customers)) == labels.value_counts().to_dict()
        )
        assert np.allclose(rows.pct, 100 * rows.n_customers / len(labels))
        assert scatter[labels.name].equals(labels)
    components = np.linalg.svd(points, full_matrices=False).Vh[:2]
    assert np.allclose(scatter[["pc1", "pc2"]].abs(), np.abs(points @ components.T))


def test_training_table_joins_targets_and_labels(results, clustered, targets):
    labels = clustered[
        ["customer_id", *(f"{method}_cluster" for method in MODELLED_METHODS)]
    ]
    pd.testing.assert_frame_equal(
        results[study_clusters.train_data_export], targets.merge(labels)
    )


def test_profile_report_aggregates_kmeans_clusters(
    results, clustered, features, targets
):
    report = results[study_clusters.cluster_profile_report]
    members = clustered.assign(revenue=features.monetary)
    members = members.merge(targets[["customer_id", "will_return"]], how="left")
    groups = members.groupby("kmeans_cluster")
    assert np.allclose(report[FEATURES], groups[FEATURES].mean())
    assert report.n.tolist() == groups.size().tolist()
    assert report.n_observed.tolist() == groups.will_return.count().tolist()
    assert np.allclose(
        report.return_rate, 100 * groups.will_return.mean(), equal_nan=True
    )
    revenue_pct = (100 * groups.revenue.sum() / features.monetary.sum()).round(1)
    assert np.allclose(report.revenue_pct, revenue_pct)
    assert np.allclose(report.cumulative_pct, revenue_pct.cumsum())


def test_all_clusters_are_named_by_return_rate(results, clustered, features, targets):
    members = clustered.assign(revenue=features.monetary)
    members = members.merge(targets[["customer_id", "will_return"]], how="left")
    report = results[study_clusters.named_cluster_profiles].sort_values("order_no")
    for method, name in METHOD_NAMES.items():
        rows = report[report.algorithm == name]
        groups = members.groupby(f"{method}_cluster")
        rates = (100 * groups.will_return.mean()).sort_values(
            ascending=False, kind="stable"
        )
        order = rates.index.tolist()
        assert list(zip(rows.order_no, rows.cluster)) == list(enumerate(order, start=1))
        segment_names = [
            "VIPs",
            "Potential Loyalists",
            "Occasional Buyers",
            "At-Risk",
            "Churned",
        ]
        assert rows.segment_name.tolist() == [
            *segment_names[: len(order)],
            *map(str, order[5:]),
        ]
        assert np.allclose(rows.return_rate, rates, equal_nan=True)
        assert np.allclose(rows[FEATURES], groups[FEATURES].mean().loc[order])
        assert rows.n.tolist() == groups.size()[order].tolist()
        assert rows.n_observed.sum() == len(targets)
        assert np.allclose(rows.revenue, groups.revenue.sum()[order])
        assert np.allclose(rows.cumulative_pct, rows.revenue_pct.cumsum())


def test_score_log_reproduces_metrics_for_all_four_approaches(results, targets):
    table = results.table(study_models.study_score_log)
    expected_schema = as_arrow("score_log", []).schema
    assert (table.schema.names, table.schema.types) == (
        expected_schema.names,
        expected_schema.types,
    )
    score_log = results[study_models.study_score_log].merge(targets, how="left")
    assert (
        score_log.notna().all(axis=None)
        and (score_log.actual == score_log.will_return).all()
    )
    assert (score_log.groupby(["scheme", "customer_id"]).size() == 8).all()

    global_segment = {"clustering": "global", "segment_id": 0}
    approaches = [
        results[study_models.global_baseline].assign(balanced=False, **global_segment),
        results[study_models.global_baseline_balanced].assign(
            balanced=True, **global_segment
        ),
        results[study_models.cluster_based_models].assign(balanced=False),
        results[study_models.cluster_based_models_balanced].assign(balanced=True),
    ]
    scores_by_model = dict(
        iter(score_log.groupby(["scheme", "segment_id", "balanced", "model_type"]))
    )
    for model in pd.concat(approaches).dropna(subset="n_test").itertuples():
        rows = scores_by_model.pop(
            (model.clustering, model.segment_id, model.balanced, model.model_type)
        )
        confusion_counts = np.bincount(
            2 * rows.actual + (rows.score > 0.5), minlength=4
        )
        assert confusion_counts.tolist() == [model.tn, model.fp, model.fn, model.tp]
        if rows.actual.nunique() == 2:
            assert brute_force.roc_auc(rows.actual, rows.score) == pytest.approx(
                model.roc_auc
            )
    assert not scores_by_model


def test_forward_test_assigns_all_customers_to_past_clusters(
    results, data_dir, features, targets
):
    scores = results[study_models.cluster_model_forward_test]
    assert scores.customer_id.equals(features.customer_id)
    assert scores.actual.equals(
        brute_force.query_sorted_by_customer(REPURCHASE_LABELS, data_dir).will_return
    )

    raw_past = targets[PAST_FEATURES].to_numpy(float)
    past, (p01, p99) = brute_force.capped(raw_past), np.percentile(
        raw_past, [1, 99], axis=0
    )
    current = (
        features[FEATURES]
        .to_numpy(float)
        .clip(2.5 * p01 - 1.5 * p99, 2.5 * p99 - 1.5 * p01)
    )
    labels = results[study_models.leak_free_cluster_scores].cluster
    centroids = (
        pd.DataFrame(brute_force.z_scores(past)).groupby(labels).mean().to_numpy()
    )
    distances = brute_force.pairwise_distances(
        (current - past.mean(axis=0)) / past.std(axis=0), centroids
    )
    assert scores.cluster.tolist() == distances.argmin(axis=1).tolist()

    recency_auc = brute_force.roc_auc(scores.actual, -features.recency)
    for column, margin in {"global_score": 0.1, "cluster_score": 0.15}.items():
        assert scores[column].between(0, 1).all()
        if np.bincount(scores.actual).min() >= 100:
            assert (
                brute_force.roc_auc(scores.actual, scores[column])
                >= recency_auc - margin
            )


def test_global_models_share_split_and_meet_minimum_auc(results, targets):
    unbalanced = results[study_models.global_baseline]
    balanced = results[study_models.global_baseline_balanced]
    positive_counts = set(unbalanced.tp + unbalanced.fn) | set(
        balanced.tp + balanced.fn
    )
    assert len(positive_counts) == 1
    for metrics in (unbalanced, balanced):
        assert_metrics_match_counts(metrics, len(targets))
        assert (metrics.n_train + metrics.n_test == len(targets)).all()
        assert metrics.sort_values("f1_rank").f1_score.is_monotonic_decreasing
        if min(positive_counts) >= 30:
            min_auc = brute_force.roc_auc(targets.will_return, -targets.recency) - 0.15
            assert (metrics.roc_auc >= min_auc).all()
    assert (balanced.n_fit % 2 == 0).all() and (
        balanced.n_fit < 2 * balanced.n_train
    ).all()


@pytest.mark.parametrize("job", JOBS[:2])
def test_every_cluster_has_models_or_skip_reason(results, job):
    customers = results[study_clusters.train_data_export]
    metrics_by_cluster = dict(iter(results[job].groupby(["clustering", "segment_id"])))
    for method, name in MODELLED_METHODS.items():
        for segment, labels in customers.groupby(f"{method}_cluster").will_return:
            metrics = metrics_by_cluster.pop((name, segment))
            n_minority = min(labels.sum(), (1 - labels).sum())
            assert set(zip(metrics.n, metrics.n_returned)) == {
                (len(labels), labels.sum())
            }
            if n_minority >= 2:
                assert_metrics_match_counts(metrics, len(labels))
            else:
                assert (
                    metrics.model_type.item()
                    == ["N/A (Single Class)", "N/A (Too Few)"][n_minority]
                )
                assert (
                    metrics[["n_test", *CONFUSION_COLUMNS, "f1_score", "roc_auc"]]
                    .isna()
                    .all(axis=None)
                )
    assert not metrics_by_cluster


def test_rebalanced_classes_are_equal_and_capped_at_majority_size(results):
    metrics = results[study_models.cluster_based_models_balanced].dropna(subset="n_fit")
    n_train = metrics.n - metrics.n_test
    n_positive = metrics.n_returned - metrics.tp - metrics.fn
    n_minority = np.minimum(n_positive, n_train - n_positive)
    assert (metrics.n_fit == n_train)[n_minority < 2].all()
    assert ((metrics.n_fit % 2 == 0) & (metrics.n_fit <= 2 * (n_train - n_minority)))[
        n_minority >= 2
    ].all()
    assert metrics.n_fit.sum() > (n_train - n_minority).sum()


@pytest.mark.parametrize("data_dir", ["sample"], indirect=True)
def test_best_model_is_predictive_with_and_without_leakage(results, targets):
    confusion = results[study_models.best_model_confusion]
    assert confusion.query("actual == predicted").share_of_actual.sum() > 1.1
    scores = results[study_models.leak_free_cluster_scores].assign(
        recency=targets.recency
    )
    brute_force.assert_good_scores(scores, ["cluster"])
    held_out = scores.query("is_test")
    recency_auc = brute_force.roc_auc(held_out.will_return, -held_out.recency)
    assert (
        brute_force.roc_auc(held_out.will_return, held_out.score) >= recency_auc - 0.15
    )


@pytest.mark.parametrize("data_dir", ["odd"], indirect=True)
@pytest.mark.parametrize("method", ["fuzzy", "spectral"])
def test_any_clustering_can_be_profiled_and_named(spark, data_dir, clustered, method):
    study = Study.read(spark, data_dir, [method], Settings())
    names_df = spark.createDataFrame(
        [(2, "Loyal", 1)], ["cluster", "name", "display_order"]
    )
    report = study.profiles(method, names_df).orderBy("order_no").toPandas()
    sizes = clustered[f"{method}_cluster"].value_counts()
    assert report.n.tolist() == sizes[[2, 0, 1, 3]].tolist()
    assert report.name.tolist() == ["Loyal", None, None, None]
    assert np.allclose(report.cumulative_pct, report.revenue_pct.cumsum())


def test_pooled_confusion_matrix_sums_over_kmeans_clusters(results):
    confusion = results[study_models.best_model_confusion].sort_values(
        ["actual", "predicted"]
    )
    models = results[study_models.cluster_based_models_balanced]
    best_models = models.query(
        "clustering == 'K-Means' and model_type == 'deep_boosting'"
    )
    assert confusion.n.tolist() == best_models[CONFUSION_COLUMNS].sum().tolist()
    assert np.allclose(confusion.groupby("actual").share_of_actual.sum(), 1)


def test_leak_free_clusters_are_fitted_on_observation_period(results, targets):
    scores = results[study_models.leak_free_cluster_scores]
    assert scores[["customer_id", "will_return"]].equals(
        targets[["customer_id", "will_return"]]
    )
    past_points = brute_force.z_scores(
        brute_force.capped(targets[PAST_FEATURES].to_numpy(float))
    )
    brute_force.assert_good_kmeans(past_points, scores.cluster.to_numpy())
    for _, rows in scores.groupby("cluster"):
        can_split = np.bincount(rows.will_return, minlength=2).min() >= 2
        assert rows.is_test.sum() == can_split * math.ceil(len(rows) / 5)


def test_next_window_is_scored_with_previous_window_model(results, features, targets):
    scores = results[study_models.score_next_window]
    training = targets[PAST_FEATURES[:3]]
    current = features[FEATURES[:3]]
    expected = brute_force.logistic_scores(
        training, targets.will_return.to_numpy(), current
    )
    assert scores.customer_id.equals(features.customer_id)
    assert np.abs(scores.score - expected).max() < 1e-4


def test_resumed_run_reuses_only_completed_stages(spark, data_dir, results, tmp_path):
    output_dir = str(tmp_path)
    *_, second_stage = islice(run_stages(spark, data_dir, output_dir), 2)
    second_stage.table.write.parquet(
        f"{output_dir}/clustered_customers/saved=000000000-crashed"
    )

    with pytest.raises(ValueError, match="started with Settings"):
        resume_study(spark, data_dir, output_dir, Settings(n_clusters=3))
    summary = (
        resume_study(spark, "no such folder", output_dir).orderBy("stage_no").collect()
    )
    assert [stage.reused for stage in summary] == [True, True, False, False]
    expected = [
        run_sql(lines_sql.CAPPED_LINES, data_dir),
        run_sql(customers_sql.CUSTOMER_FEATURES, data_dir),
        results.table(study_clusters.clustered_customers),
        results.table(study_clusters.train_data_export),
    ]
    for stage, table in zip(summary, expected):
        assert_same_rows(Outputs(spark, output_dir).read(stage.stage), table)
        assert (stage.n_rows, stage.n_customers) == (
            len(table),
            len(table["customer_id"].unique()),
        )


@pytest.mark.parametrize("data_dir", ["odd"], indirect=True)
def test_resumable_run_supports_leak_free_clustering(spark, data_dir, results):
    *_, clustering_stage = islice(
        run_stages(spark, data_dir, settings=Settings(leak_free=True)), 3
    )
    labels = clustering_stage.table.orderBy("customer_id").toPandas().kmeans_cluster
    assert (
        labels.tolist()
        == results[study_models.leak_free_cluster_scores].cluster.tolist()
    )


def test_jobs_handle_empty_input(spark, empty_dir):
    jobs = (full_study_run, resume_study, *JOBS)
    results = JobResults(spark, empty_dir, jobs)
    fixed_row_counts = {
        full_study_run: 20,
        resume_study: 4,
        study_models.best_model_confusion: 4,
    }
    assert {job: len(results[job]) for job in jobs} == {
        job: fixed_row_counts.get(job, 0) for job in jobs
    }
    assert results[full_study_run].f1_score.isna().all()
    assert (results[study_models.best_model_confusion].n == 0).all()
