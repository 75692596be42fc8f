"""Tests for saving and loading a cluster-then-predict model and scoring unseen customers."""

import pytest

from tests.support import assert_same_rows
from tillsight.operators.models.cluster_model import ClusterModel
from tillsight.settings import Settings
from tillsight.sources.outputs import Outputs

CUSTOMER_SCHEMA = (
    "customer_id long, recency int, frequency int, monetary double, t double"
)


def test_scores_with_per_cluster_trees_or_falls_back_to_return_rate(spark, tmp_path):
    # Three well-separated clusters. Recent buyers return in the first; the second is the reverse.
    rows = [(n, 10 + n % 2, 1, 5.0, 1.0, 1 - n % 2) for n in range(60)]
    rows += [(n, 10 + n % 2, 1, 5.0, 300.0, n % 2) for n in range(60, 100)]
    rows += [(n, 500, 9, 900.0, 100.0, int(n == 100)) for n in range(100, 110)]
    train_df = spark.createDataFrame(rows, f"{CUSTOMER_SCHEMA}, will_return int")
    fitted_model = ClusterModel.fit(train_df, Settings(n_clusters=3))
    fitted_model.save(Outputs(spark, str(tmp_path)))

    unseen_rows = [
        (-1, 10, 1, 5.0, 2.0),
        (-2, 10, 1, 5.0, 290.0),
        (-3, 450, 8, 800.0, 90.0),
    ]
    unseen_df = spark.createDataFrame(unseen_rows, CUSTOMER_SCHEMA)
    scores_df = ClusterModel.load(Outputs(spark, str(tmp_path))).score(unseen_df)
    first, second, third = scores_df.orderBy("customer_id", ascending=False).collect()
    assert [first.cluster, second.cluster, third.cluster] == [0, 1, 2]
    assert first.cluster_score > 0.9 and second.cluster_score < 0.1
    assert first.global_score == second.global_score
    assert third.cluster_score == pytest.approx(0.1)
    assert_same_rows(scores_df, fitted_model.score(unseen_df))


def test_rejects_non_kmeans_clustering(spark):
    with pytest.raises(ValueError, match="k-means"):
        ClusterModel.fit(
            spark.createDataFrame([], CUSTOMER_SCHEMA), Settings(method="spectral")
        )
