"""Test percentiles, sums, scaling and ROC AUC on numerical edge cases."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, run_sql
from tillsight.functions.numeric import stable_sum
from tillsight.operators.clustering import silhouette
from tillsight.operators.metrics import binary_metrics
from tillsight.operators.outliers import Limits, cap_columns
from tillsight.operators.quantiles import order_statistics
from tillsight.operators.scaling import Scaler
from tillsight.plans import exploration, inputs_sql, lines
from tillsight.plans.inputs import read_complete_customers
from tillsight.sources.outputs import Outputs


def test_percentiles_are_exact_for_any_distribution(spark):
    rng, n = np.random.default_rng(0), 20_001
    columns = {
        "wide": rng.choice([-1, 1], n) * 10 ** rng.uniform(-300, 300, n),
        "narrow": 1e9 + rng.random(n),
        "neighbouring": 1 + rng.integers(0, 50, n) * np.finfo(float).eps,
        "nested": 1 + 10 ** rng.uniform(-15, -2, n),
        "mostly_zero": np.where(rng.random(n) < 0.6, -0.0, rng.normal(size=n)),
        "whole": rng.integers(-5, 5, n),
    }
    probabilities = [0, 0.01, 0.25, 1 / 3, 0.5, 0.99, 1]
    df = spark.createDataFrame(pd.DataFrame(columns))
    for name, stats in order_statistics(df, list(columns), probabilities).items():
        expected = pytest.approx(
            np.quantile(columns[name], probabilities), rel=1e-15, abs=0
        )
        assert [stats.percentile(p) for p in probabilities] == expected, name
        assert all(
            value == np.sort(columns[name])[rank]
            for rank, value in stats.values.items()
        )


def test_percentiles_skip_non_finite_values_and_capping_preserves_missing_values(spark):
    df = spark.createDataFrame(
        [(v,) for v in (None, math.nan, math.inf, 1.0, 3.0)], "x double"
    )
    stats = order_statistics(df, ["x"], [0.5])["x"]
    assert (stats.n, stats.percentile(0.5)) == (2, 2.0)
    capped_df = cap_columns(df, {"x": Limits(0.0, 1.0)})
    assert [row.x for row in capped_df.collect()] == [None, None, 2.5, 1.0, 2.5]


def test_approx_outlier_thresholds_are_within_rank_error(spark, data_dir):
    clean_lines = run_sql(inputs_sql.CLEAN_LINES, data_dir)
    rows = lines.approx_outlier_thresholds(spark, data_dir).collect()
    assert [(row.column_name, row.n_lines) for row in rows] == [
        ("quantity", len(clean_lines)),
        ("price", len(clean_lines)),
    ]
    for row in rows:
        for p, estimate in ((0.01, row.p01), (0.99, row.p99)):
            assert estimate >= np.quantile(
                clean_lines[row.column_name], p - 0.0005, method="lower"
            )
            assert estimate <= np.quantile(
                clean_lines[row.column_name], p + 0.0005, method="higher"
            )
        assert row.up_limit == pytest.approx(row.p99 + 1.5 * (row.p99 - row.p01))


def test_stable_sum_is_independent_of_partitioning(spark):
    amounts = np.random.default_rng(0).lognormal(3, 2, 5000).round(2)
    df = spark.createDataFrame(pd.DataFrame({"x": amounts}))
    sums = {df.repartition(n).agg(stable_sum(F.col("x"))).first()[0] for n in (1, 3, 8)}
    assert sums == {math.fsum(amounts)}


def test_reloaded_scaler_matches_fitted_scaler(spark, odd_dir, tmp_path):
    expected_df = exploration.rfmt_scaled(spark, odd_dir, str(tmp_path))
    scaler = Scaler.from_frame(Outputs(spark, str(tmp_path)).read("scaler"))
    actual_df = scaler.transform(read_complete_customers(spark, odd_dir))
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_roc_auc_is_exact_for_scores_of_any_spacing(spark):
    rng, n = np.random.default_rng(0), 2000
    scores = {
        "spread": rng.random(n),
        "tied": rng.integers(0, 3, n) / 2,
        "neighbouring": 0.5 + rng.integers(-40, 40, n) * np.finfo(float).eps,
        "tiny": 10 ** rng.uniform(-330, -250, n),
    }
    pdf = pd.DataFrame({"actual": rng.integers(0, 2, n), **scores})
    predictions_df = spark.createDataFrame(
        pdf.melt("actual", var_name="model", value_name="score")
    )
    for row in binary_metrics(predictions_df, ["model"]).collect():
        expected = brute_force.roc_auc(pdf.actual, pdf[row.model])
        assert row.roc_auc == pytest.approx(expected, rel=1e-12)
        assert row.n_scores == pdf[row.model].nunique()


def test_silhouettes_are_independent_of_block_size(spark, monkeypatch):
    monkeypatch.setattr(silhouette, "MAX_BLOCK_ROWS", 40)
    monkeypatch.setattr(silhouette, "MAX_TASKS", 5)
    rng = np.random.default_rng(0)
    points = 100 + rng.integers(0, 5, (300, 2)) / 3
    labels = rng.integers(0, 3, 300)
    labels[0] = 9
    members = pd.DataFrame(points, columns=["x", "y"]).assign(
        scheme="s", segment_id=labels
    )
    df = spark.createDataFrame(members.reset_index(names="customer_id"))
    actual = (
        silhouette.exact_silhouettes(df, ["x", "y"])
        .toPandas()
        .sort_values("customer_id")
    )
    assert np.allclose(
        actual.silhouette, brute_force.silhouettes(points, labels), 0, 1e-9
    )
