"""Test splitting, resampling and the four models against brute-force results and holdout data."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from tests import brute_force
from tests.support import assert_same_rows, run_sql
from tillsight.operators import balancing, lookups
from tillsight.operators.models import logistic
from tillsight.operators.models.experiments import MODEL_TYPES, Experiment
from tillsight.operators.models.logistic import fit_logistic, score_logistic
from tillsight.operators.splitting import split_examples
from tillsight.plans import inputs_sql, training_sql
from tillsight.plans.inputs import read_labelled_customers
from tillsight.settings import Settings

FEATURES = ["recency", "frequency", "monetary"]


@pytest.fixture(scope="module")
def examples(data_dir):
    return brute_force.query_sorted_by_customer(inputs_sql.LABELLED_CUSTOMERS, data_dir)


@pytest.fixture(scope="module")
def segments(data_dir):
    """Map each segment key to its split status and examples."""
    query = inputs_sql.in_every_scheme(inputs_sql.LABELLED_CUSTOMERS)
    grouped = brute_force.query_sorted_by_customer(query, data_dir).groupby(
        ["scheme", "segment_id"]
    )
    plan = (
        run_sql(training_sql.SPLIT_PLAN, data_dir).to_pandas().set_index(grouped.keys)
    )
    return {
        key: (plan.status[key], pdf.drop(columns=grouped.keys)) for key, pdf in grouped
    }


def create_segments(spark, class_sizes):
    """Create one segment per (churned, returning) pair of customer counts."""
    rows = [
        (segment, i, float(i * 7 % 11), 1.0, float(i), int(i >= n_churned))
        for segment, (n_churned, n_returning) in enumerate(class_sizes)
        for i in range(n_churned + n_returning)
    ]
    return spark.createDataFrame(
        rows, ["segment", "customer_id", *FEATURES, "will_return"]
    )


def assert_stratified(labels: pd.Series, is_test: pd.Series) -> None:
    assert is_test.sum() == math.ceil(len(labels) / 5)
    for label in (0, 1):
        held_out = is_test[labels == label]
        assert abs(held_out.sum() - len(held_out) / len(labels) * is_test.sum()) < 1
        assert not held_out.all()


def assert_oversampled(resampled: pd.DataFrame, examples: pd.DataFrame) -> None:
    original = resampled[resampled.copy_no == 0].sort_values(
        "customer_id", ignore_index=True
    )
    expected = examples.reset_index(drop=True)
    pd.testing.assert_frame_equal(
        original[examples.columns], expected, check_dtype=False
    )
    assert original.neighbour_id.isna().all() and original.gap.isna().all()

    synthetic = resampled[resampled.copy_no > 0]
    class_sizes = original.will_return.value_counts()
    assert len(synthetic) == (
        class_sizes.max() - class_sizes.min() if class_sizes.min() >= 2 else 0
    )
    if synthetic.empty:
        return
    minority = original[original.will_return == class_sizes.idxmin()]
    assert (
        synthetic.will_return == class_sizes.idxmin()
    ).all() and synthetic.gap.between(0, 1).all()
    assert (synthetic.groupby("customer_id").copy_no.rank() == synthetic.copy_no).all()
    assert synthetic.customer_id.isin(minority.customer_id).all()
    assert synthetic.neighbour_id.isin(minority.customer_id).all()
    base, neighbour = (
        minority.customer_id.searchsorted(ids)
        for ids in (synthetic.customer_id, synthetic.neighbour_id)
    )
    points = minority[FEATURES].to_numpy(float)
    assert (
        (brute_force.find_nearest_neighbours(points, 5)[0][base] == neighbour[:, None])
        .any(axis=1)
        .all()
    )
    interpolated = points[base] + synthetic.gap.to_numpy()[:, None] * (
        points[neighbour] - points[base]
    )
    assert np.allclose(synthetic[FEATURES], interpolated)


def assert_tomek_links_removed(pdf: pd.DataFrame) -> None:
    pdf = pdf.sort_values(["customer_id", "copy_no"])
    nearest = brute_force.find_nearest_neighbours(
        pdf[FEATURES].to_numpy(), 1, decimals=6
    )[0][:, 0]
    labels = pdf.will_return.to_numpy()
    in_tomek_link = (nearest[nearest] == np.arange(len(pdf))) & (
        labels != labels[nearest]
    )
    assert (pdf.removed == (in_tomek_link & (np.bincount(labels).min() >= 2))).all()


def test_split_handles_all_small_class_size_pairs(spark):
    class_sizes = [
        (n_churned, n_returning) for n_churned in range(13) for n_returning in range(13)
    ]
    split_pdf = split_examples(
        create_segments(spark, class_sizes), ["segment"]
    ).toPandas()
    for segment, pdf in split_pdf.groupby("segment"):
        minority_size = min(class_sizes[segment])
        assert set(pdf.status) == {
            ["single_class", "too_few", "ok"][min(minority_size, 2)]
        }
        if minority_size >= 2:
            assert_stratified(pdf.will_return, pdf.is_test)
        else:
            assert not pdf.is_test.any()


def test_split_depends_on_seed_and_test_share_but_not_partitioning(spark):
    examples = create_segments(spark, [(70, 30)])

    def get_test_ids(df, **kwargs):
        rows = split_examples(df, **kwargs).collect()
        return {row.customer_id for row in rows if row.is_test}

    assert (
        get_test_ids(examples)
        == get_test_ids(examples.repartition(7))
        != get_test_ids(examples, seed=1)
    )
    assert len(get_test_ids(examples, test_share=0.07)) == 7
    assert len(get_test_ids(examples, test_share=0.999)) == 98


def test_oversamples_small_minority_class_in_batches(spark, monkeypatch):
    monkeypatch.setattr(balancing, "COPIES_PER_BATCH", 7)
    examples = create_segments(spark, [(2, 61), (40, 3), (5, 5), (9, 1)])
    resampled = balancing.oversample(examples, by=["segment"]).toPandas()
    for segment, expected in examples.toPandas().groupby("segment"):
        assert_oversampled(resampled[resampled.segment == segment], expected)


def test_batched_logistic_regression_converges_with_monetary_outlier(
    spark, monkeypatch
):
    monkeypatch.setattr(logistic, "MODELS_PER_BATCH", 3)
    rng = np.random.default_rng(0)
    features = rng.uniform(1, 100, (200, 3))
    base_pdf = pd.DataFrame(features, columns=FEATURES)
    base_pdf["will_return"] = (rng.uniform(0, 100, 200) < features[:, 2]).astype(int)
    segments = [base_pdf.copy() for _ in range(4)]
    for pdf, outlier in zip(segments, [(1e9, 0), (1e9, 1), (1e16, 0), (1e16, 1)]):
        pdf.loc[0, ["monetary", "will_return"]] = outlier
    combined_pdf = pd.concat(
        segments, keys=range(4), names=["segment", "customer_id"]
    ).reset_index()

    examples = spark.createDataFrame(combined_pdf)
    models = fit_logistic(examples, by=["segment"])
    for _, pdf in (
        score_logistic(examples, models, by=["segment"]).toPandas().groupby("segment")
    ):
        labels = pdf.will_return.to_numpy()
        expected = brute_force.logistic_scores(pdf[FEATURES], labels, pdf[FEATURES])
        assert np.abs(pdf.score - expected).max() < 1e-4


def test_boosting_holdout_auc_is_comparable_to_mllib(spark, sample_dir):
    experiment = Experiment.prepare(read_labelled_customers(spark, sample_dir))
    predictions = experiment.predictions(["boosting"]).toPandas()
    df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        experiment.rows
    )
    mllib_gbt = GBTClassifier(
        labelCol="will_return", maxIter=100, maxDepth=3, maxBins=64
    )
    scored_df = mllib_gbt.fit(df.where("usage = 'train'")).transform(
        df.where("usage = 'test'")
    )
    score = vector_to_array(scored_df.probability)[1]
    mllib_predictions = scored_df.select("will_return", score.alias("p")).toPandas()
    min_auc = (
        brute_force.roc_auc(mllib_predictions.will_return, mllib_predictions.p) - 0.02
    )
    assert brute_force.roc_auc(predictions.actual, predictions.score) >= min_auc


def test_no_leakage_from_test_labels_or_other_segments(spark, monkeypatch):
    prepared_df = Experiment.prepare(
        create_segments(spark, [(40, 25), (30, 30)]), by=["segment"]
    ).rows
    flipped_df = prepared_df.selectExpr(
        "* EXCEPT (will_return)",
        "if(usage = 'test' OR segment = 1, 1 - will_return, will_return) AS will_return",
    )

    def compute_scores(df):
        predictions = Experiment(
            df, FEATURES, ["segment"], Settings(seed=1)
        ).predictions()
        return predictions.where("segment = 0").drop("actual").toArrow()

    expected = compute_scores(prepared_df)
    # The second run also exercises the code path for lookups that are too large to broadcast.
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(compute_scores(flipped_df), expected)


def test_results_include_untrainable_segments(spark):
    examples = create_segments(spark, [(6, 0), (6, 1), (2, 2)])
    results = (
        Experiment.prepare(examples, by=["segment"], balanced=True).results().toPandas()
    )
    single_class, too_few, *trained = results.sort_values("segment").itertuples()
    assert (single_class.model_type, single_class.accuracy) == ("N/A (Single Class)", 1)
    assert too_few.model_type == "N/A (Too Few)" and math.isnan(too_few.accuracy)
    assert {row.model_type for row in trained} == set(MODEL_TYPES)
    assert {(row.n_test, row.n_fit, math.isnan(row.roc_auc)) for row in trained} == {
        (1, 3, True)
    }
