"""Test that the study jobs do not collect training examples to the driver."""

import pytest

from tests.purchases import write_purchases
from tillsight.operators.models import trees
from tillsight.operators.models.boosting import Boosting
from tillsight.plans import study_models

JOBS = [
    study_models.study_score_log,
    study_models.leak_free_cluster_scores,
    study_models.cluster_based_models_balanced,
    study_models.best_model_confusion,
]


@pytest.mark.parametrize("job", JOBS)
def test_large_segments_are_not_collected_to_driver(spark, tmp_path, monkeypatch, job):
    dataframe_cls = type(spark.range(0))
    collected_columns = set()
    boosted_row_counts = []
    original_to_arrow = dataframe_cls.toArrow
    original_grow = trees.grow_across_tasks

    def spy_to_arrow(df):
        collected_columns.update(df.columns)
        return original_to_arrow(df)

    def spy_grow(tree_builders, rows):
        boosted_row_counts.append(rows.count)
        original_grow(tree_builders, rows)

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    monkeypatch.setattr(trees, "grow_across_tasks", spy_grow)
    monkeypatch.setattr(trees, "MAX_ROWS_BOOSTED_IN_MEMORY", 0)
    for name in ("boosting", "deep_boosting"):
        monkeypatch.setitem(trees.TREE_MODELS, name, Boosting(2, n_trees=1))
    assert job(spark, write_purchases(tmp_path, 700)).count() > 0
    assert sum(boosted_row_counts) > 0
    assert "will_return" not in collected_columns
