"""Test that customer-level tables are never collected to the driver for a broadcast join."""

import re

import pytest
from pyspark.sql import functions as F

from tests.purchases import write_purchases
from tests.support import assert_same_rows
from tillsight.operators import lookups
from tillsight.operators.clustering import coarsening
from tillsight.operators.models import trees
from tillsight.operators.models.boosting import Boosting
from tillsight.plans import study_models

JOBS = [
    study_models.leak_free_cluster_scores,
    study_models.cluster_based_models_balanced,
    study_models.best_model_confusion,
]


@pytest.mark.parametrize("job", JOBS)
def test_customer_tables_are_not_broadcast(spark, tmp_path, monkeypatch, capsys, job):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_explain(df):
        checkpointed_df = original_checkpoint(df)
        df.explain()
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_explain)
    monkeypatch.setattr(coarsening, "COARSEST_NODES", 100)
    for name in ("boosting", "deep_boosting"):
        monkeypatch.setitem(trees.TREE_MODELS, name, Boosting(2, n_trees=1))
    assert job(spark, write_purchases(tmp_path, 700)).count() > 0
    plans = capsys.readouterr().out
    join_strategies = re.findall(
        r"(\w+Join)\S* \[(?:customer_id|node|other|parent)#", plans
    )
    assert set(join_strategies) == {"SortMergeJoin"}


def test_segment_tables_are_broadcast_on_single_hashed_join_key(
    spark, tmp_path, monkeypatch, capsys
):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_explain(df):
        checkpointed_df = original_checkpoint(df)
        df.explain()
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_explain)
    monkeypatch.setattr(trees, "MAX_ROWS_BOOSTED_IN_MEMORY", 0)
    monkeypatch.setitem(trees.TREE_MODELS, "deep_boosting", Boosting(2, n_trees=1))
    study_models.best_model_confusion(
        spark, write_purchases(tmp_path, 700)
    ).checkpoint()
    join_keys = re.findall(r"BroadcastHashJoin \[(.*?)\], ", capsys.readouterr().out)
    assert join_keys and all(
        re.fullmatch(r"xxhash64\([^()]*\)", key) for key in join_keys
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("fingerprints", [2, 2**62])
def test_broadcast_join_is_correct_despite_hash_collisions(
    spark, monkeypatch, how, fingerprints
):
    name_expr = "nullif(string(id % 4), '0') AS name"
    df = spark.range(60).selectExpr("id", name_expr, "int(nullif(id % 5, 0)) AS part")
    lookup_df = spark.range(0, 30, 3).union(spark.range(3, 8))
    lookup_df = lookup_df.selectExpr(
        "id AS value", "nullif(id % 5, 0) AS part", name_expr
    )
    join_keys, xxhash64 = ["name", "part"], F.xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *cols: F.pmod(xxhash64(*cols), F.lit(fingerprints))
    )
    actual = lookups.broadcast_join(df, lookup_df, join_keys, how)
    expected = df.join(lookup_df, join_keys, how)
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, expected)
