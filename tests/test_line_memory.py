"""Test that the number of invoice lines per task stays bounded as the input grows."""

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import build_edge_case_tables
from tests.purchases import write_purchases
from tests.support import assert_same_rows, write_tables
from tillsight import runtime
from tillsight.operators import cleaning, copies
from tillsight.plans import (
    clusters,
    customers,
    inputs,
    lines,
    study_clusters,
    study_models,
)

TASK_ROWS = 40
JOBS = [
    lines.approx_outlier_thresholds,
    lines.capped_lines,
    study_clusters.cluster_profile_report,
    study_models.score_next_window,
    clusters.segment_migration,
    lines.iqr_outlier_lines,
    lines.iqr_outlier_report,
    lines.outlier_thresholds,
    customers.repurchase_targets,
    customers.repurchase_targets_at_cutoff,
]


@pytest.mark.parametrize("job", JOBS)
def test_lines_per_task_are_bounded(spark, tmp_path, monkeypatch, job):
    data_dir = write_purchases(
        tmp_path, 5 * TASK_ROWS * spark.sparkContext.defaultParallelism
    )
    write_tables(tmp_path, profile_centres=build_edge_case_tables()["profile_centres"])
    expected = job(spark, data_dir).toArrow()
    captured_dfs = []
    original_distinct_rows = cleaning.distinct_rows
    original_init = inputs.Purchases.__init__

    def capture_distinct_rows(*args):
        captured_dfs.append(original_distinct_rows(*args))
        return captured_dfs[-1]

    def capture_saved_lines(purchases, saved_df, *args):
        captured_dfs.append(saved_df)
        original_init(purchases, saved_df, *args)

    monkeypatch.setattr(cleaning, "distinct_rows", capture_distinct_rows)
    monkeypatch.setattr(inputs.Purchases, "__init__", capture_saved_lines)
    for module in (runtime, copies):
        monkeypatch.setattr(module, "MAX_ROWS_PER_TASK", TASK_ROWS)
    assert_same_rows(job(spark, data_dir), expected)
    partition_ids = (
        df.select(F.spark_partition_id()).toPandas() for df in captured_dfs
    )
    assert max(ids.value_counts().max() for ids in partition_ids) <= 3 * TASK_ROWS
