"""Test the resource usage of tree fitting and scoring: driver traffic, data passes and memory."""

import pickle

import numpy as np
import pyarrow as pa

from tests.test_trees import customers
from tillsight.operators.models import trees
from tillsight.operators.models.boosting import Boosting
from tillsight.operators.models.tree import LEAF


def test_boosting_collects_splits_not_histograms(spark, monkeypatch):
    df = spark.createDataFrame(customers(6000))
    original_collect = type(df).collect
    result_sizes = []

    def collect_spy(self):
        result = original_collect(self)
        result_sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(type(df), "collect", collect_spy)
    assert (
        trees.fit_trees(df, {"deep": Boosting(6, penalty=1.0, n_trees=2)}).count() == 2
    )
    assert 0 < sum(result_sizes) < 50_000


def test_low_cardinality_segments_share_passes_and_match_in_memory_fit(
    spark, monkeypatch
):
    df = spark.createDataFrame(customers(9000).round(1)).selectExpr(
        "*", "customer_id % 12 part"
    )
    models = {
        "flat": Boosting(2, n_trees=3),
        "deep": Boosting(3, penalty=1.0, n_trees=3),
    }
    in_memory_trees = sorted(trees.fit_trees(df, models, by=["part"]).collect())
    original_grow = trees.grow_across_tasks
    row_counts = []

    def grow_spy(trainers, binned):
        row_counts.append(binned.count)
        original_grow(trainers, binned)

    monkeypatch.setattr(trees, "grow_across_tasks", grow_spy)
    monkeypatch.setattr(trees, "MAX_ROWS_BOOSTED_IN_MEMORY", 100)
    assert sorted(trees.fit_trees(df, models, by=["part"]).collect()) == in_memory_trees
    assert row_counts == [9000]


def test_scoring_does_not_copy_forest(monkeypatch):
    feature = np.repeat(np.array([0, LEAF], np.int16), [4095, 4096])
    value = np.concatenate([np.full(4095, 0.5), np.linspace(0, 1 / 20, 4096)])
    tree = {"model": "forest", "is_log_odds": False, "feature": feature, "value": value}
    nodes = pa.Table.from_pylist(
        [{**tree, "tree": tree_id} for tree_id in reversed(range(20))]
    )
    values = np.array([[0.0, 1.0] * 25])
    allocated_bytes = []
    original_predict = trees.Tree.predict

    def predict_spy(tree, batch):
        allocated_bytes.append(pa.total_allocated_bytes())
        return original_predict(tree, batch)

    monkeypatch.setattr(trees.Tree, "predict", predict_spy)
    monkeypatch.setattr(trees, "ROWS_SCORED_AT_ONCE", 16)
    baseline_bytes = pa.total_allocated_bytes()
    assert (
        trees._predict_probabilities(nodes, "forest", values).to_pylist()
        == values[0].tolist()
    )
    assert max(allocated_bytes) - baseline_bytes < nodes.nbytes / 10


def test_boosting_collects_thresholds_not_training_rows(spark, monkeypatch):
    df = spark.createDataFrame(customers(30_000)).selectExpr(
        "*", "customer_id % 3 part"
    )
    result_sizes = []

    def track_result_size(action):
        def action_spy(self):
            result = action(self)
            result_sizes.append(len(pickle.dumps(result)))
            return result

        return action_spy

    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(type(df), name, track_result_size(getattr(type(df), name)))
    monkeypatch.setattr(trees, "MAX_ROWS_BOOSTED_IN_MEMORY", 100)
    assert (
        trees.fit_trees(df, {"flat": Boosting(2, n_trees=2)}, by=["part"]).count() == 6
    )
    assert 0 < sum(result_sizes) < 50_000
