"""Test random forests and boosting: fitting, consistency across execution plans and persistence."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tillsight.operators.models import experiments, trees
from tillsight.operators.models.boosting import (
    Boosting,
    BoostingTrainer,
    train_in_memory,
)
from tillsight.operators.models.experiments import Experiment
from tillsight.operators.models.forest import Forest
from tillsight.operators.models.tree import LEAF
from tillsight.operators.models.trees import fit_trees, score_trees
from tillsight.settings import DEFAULTS, Settings

FEATURES = ["recency", "frequency", "monetary"]


def customers(n, seed=0):
    """Generate ``n`` distinct customers with known return probabilities."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.random((n, 3)), columns=FEATURES).reset_index(
        names="customer_id"
    )
    pdf["chance"] = 0.1 + 0.8 * pdf.recency * (pdf.monetary > 0.3)
    return pdf.assign(will_return=(rng.random(n) < pdf.chance).astype(int))


def test_forest_fits_training_data_with_closely_spaced_values(spark):
    pdf = customers(4000).assign(
        recency=1.0, frequency=1.0, monetary=1e6 + np.arange(4000) / 100
    )
    df = spark.createDataFrame(pdf)
    scored = score_trees(df, fit_trees(df, {"forest": Forest()}), ["forest"]).toPandas()
    assert ((scored.forest > 0.5) == scored.will_return).mean() > 0.99


def test_saved_trees_score_unseen_customers(spark, tmp_path):
    fit_trees(spark.createDataFrame(customers(3000))).write.parquet(f"{tmp_path}/trees")
    unseen_df = spark.createDataFrame(customers(3000, seed=1))
    scored = score_trees(unseen_df, spark.read.parquet(f"{tmp_path}/trees")).toPandas()
    optimal_auc = brute_force.roc_auc(scored.will_return, scored.chance)
    assert len(scored) == 3000
    for name in trees.TREE_MODELS:
        assert (
            brute_force.roc_auc(scored.will_return, scored[name]) > optimal_auc - 0.04
        )


def test_distributed_boosting_matches_in_memory_fit(spark, monkeypatch):
    df = spark.createDataFrame(customers(9000))
    df = df.selectExpr("*", "int(log10(customer_id + 1)) AS part")
    models = {
        "flat": Boosting(2, n_trees=9),
        "deep": Boosting(4, penalty=1.0, n_trees=12),
    }
    in_memory_trees = sorted(fit_trees(df, models, by=["part"]).collect())
    monkeypatch.setattr(trees, "MAX_ROWS_BOOSTED_IN_MEMORY", 100)
    assert (
        sorted(fit_trees(df.repartition(5), models, by=["part"]).collect())
        == in_memory_trees
    )
    assert len(in_memory_trees) == 4 * 21


def test_unsegmented_fit_uses_distributed_boosting(spark, monkeypatch):
    df = spark.createDataFrame(customers(6000))
    models = {"flat": Boosting(2, n_trees=4)}
    in_memory_trees = fit_trees(
        df.selectExpr("*", "0 AS part"), models, by=["part"]
    ).drop("part")
    original_grow = trees.grow_across_tasks
    row_counts = []

    def grow_spy(trainers, binned):
        row_counts.append(binned.count)
        original_grow(trainers, binned)

    monkeypatch.setattr(trees, "grow_across_tasks", grow_spy)
    assert sorted(fit_trees(df, models).collect()) == sorted(in_memory_trees.collect())
    assert row_counts == [6000]
    assert fit_trees(df.where("false"), models).isEmpty()


def test_forest_respects_max_forest_rows(spark):
    df = spark.createDataFrame(customers(3000))
    trees_df = fit_trees(
        df, {"forest": Forest(10)}, settings=Settings(max_forest_rows=40)
    )
    assert all(1 < row.feature.count(LEAF) <= 40 for row in trees_df.collect())
    assert score_trees(df, trees_df, ["forest"]).dropna().count() == 3000


def test_one_boosted_stump_takes_a_penalised_newton_step():
    values = np.repeat([[0.0, 1.0, 2.0, 2.0]], 20, axis=1)
    labels = np.repeat([0, 1], 40)
    trainer = BoostingTrainer(
        Boosting(depth=1, penalty=1.0, n_trees=1), values, labels.mean()
    )
    train_in_memory(trainer, values, labels)
    step = 0.1 * 20 / (40 / 4 + 1)
    assert trainer.trees()[0].value == pytest.approx([1.5, -step, step])


def test_boosted_leaves_fit_residuals_of_previous_trees():
    pdf = customers(2000)
    values = pdf[FEATURES].to_numpy().T
    labels = pdf.will_return.to_numpy()
    trainer = BoostingTrainer(
        Boosting(depth=3, penalty=1.0, n_trees=15), values, labels.mean()
    )
    train_in_memory(trainer, values, labels)
    margins, *steps = (tree.predict(values) for tree in trainer.trees())
    for step in steps:
        prob = 1 / (1 + np.exp(-margins))
        leaf_values, leaf_ids = np.unique(step, return_inverse=True)
        newton_step = np.bincount(leaf_ids, labels - prob) / (
            np.bincount(leaf_ids, prob * (1 - prob)) + 1
        )
        assert leaf_values == pytest.approx(0.1 * newton_step, abs=1e-6)
        margins += step


def test_forest_learns_chequerboard_regardless_of_tree_partitioning():
    values = np.indices((6, 6), float).reshape(2, -1).repeat(50, axis=1)
    labels = values.sum(axis=0).astype(int) % 2

    def sum_votes(tree_ids):
        return sum(
            tree.predict(values)
            for tree in Forest(10).grow(values, labels, 0, tree_ids)
        )

    assert sum_votes(range(10)) == pytest.approx(labels)
    assert sum(sum_votes(range(part, 10, 3)) for part in range(3)) == pytest.approx(
        labels
    )


def test_score_defaults_to_half_only_for_empty_training_set(spark, monkeypatch):
    df = spark.createDataFrame(customers(40)).selectExpr(
        "*",
        "customer_id % 2 AS part",
        "if(customer_id < 10, 'test', if(customer_id % 2 = 0, 'removed', 'train')) AS usage",
        "'ok' AS status",
        "0 AS copy_no",
    )
    monkeypatch.setattr(
        experiments, "fit_trees", lambda *args: fit_trees(*args).where("false")
    )
    scores = Experiment(df, FEATURES, ["part"], DEFAULTS).scores("boosting")
    assert set(scores.select("part", "score").collect()) == {(0, 0.5), (1, None)}
