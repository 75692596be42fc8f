"""Test cluster runtime safeguards: shared scratch storage, size limits and efficient query plans."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillsight import runtime
from tillsight.operators import lookups
from tillsight.operators.cleaning import audit_customer_lines, clean_lines
from tillsight.operators.clustering.segmentation import Segmentation
from tillsight.operators.models.experiments import Experiment
from tillsight.operators.splitting import MODEL_FEATURES
from tillsight.plans.inputs import Purchases, read_labelled_customers
from tillsight.sources.tables import read_table


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.new_scratch_path(
        spark, "table"
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        runtime.collect_bounded(spark.range(4), 3, "things")


def test_task_count_scales_with_row_count(spark):
    assert runtime.task_count(spark, 0) == 1
    assert runtime.task_count(spark, 10**10) == 10**10 // runtime.MAX_ROWS_PER_TASK


def test_task_retries_do_not_change_results(spark, odd_dir):
    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch

    def score_customers(df):
        clustered_df = Segmentation.fit(df, MODEL_FEATURES, ["kmeans"]).customers
        examples_df = df.join(
            clustered_df.select("customer_id", "kmeans_cluster"), "customer_id"
        )
        return Experiment.prepare(
            examples_df, by=["kmeans_cluster"], balanced=True
        ).scores("forest")

    baseline_df = read_labelled_customers(spark, odd_dir)
    flaky_df = baseline_df.repartition(3).mapInArrow(
        fail_first_attempt, baseline_df.schema
    )
    assert_same_rows(score_customers(flaky_df), score_customers(baseline_df))


def test_large_lookup_join_salts_skewed_keys(spark, monkeypatch, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(3000).selectExpr("id", "int(id = 0) AS key")
    lookup_df = session.sql("SELECT 0 AS key, 'hot' AS name")
    joined_df = lookups.join_lookup(skewed_df, lookup_df, ["key"], ["id"])
    assert "BroadcastHashJoin" in get_query_plan(joined_df, capsys)

    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    joined_df = lookups.join_lookup(skewed_df, lookup_df, ["key"], ["id"])
    assert "Broadcast" not in get_query_plan(joined_df, capsys)
    joined_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (len(joined_pdf), joined_pdf.name.count()) == (3000, 2999)
    assert joined_pdf.task.value_counts().max() < 1000


def test_cleaning_pushes_down_filters_and_deduplicates_before_shuffle(
    spark, odd_dir, capsys
):
    plan = get_query_plan(
        clean_lines(read_table(spark, odd_dir, "invoice_lines")), capsys
    )
    pushed_filters = next(
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert (
        "IsNotNull(customer_id)" in pushed_filters
        and "GreaterThan(quantity,0)" in pushed_filters
    )
    assert plan.count(") Exchange") == 1 and plan.count(") HashAggregate") == 2


def test_cleaning_audit_pushes_down_null_customer_filter(spark, odd_dir, capsys):
    audited_df, _ = audit_customer_lines(read_table(spark, odd_dir, "invoice_lines"))
    assert "PushedFilters: [IsNotNull(customer_id)]" in get_query_plan(
        audited_df, capsys
    )


def test_clean_lines_are_column_pruned_and_saved_to_checkpoint_dir(spark, odd_dir):
    purchases = Purchases.read(spark, odd_dir)
    assert "description" not in purchases.clean.columns
    assert all(
        spark.conf.get("spark.checkpoint.dir") in f
        for f in purchases.clean.inputFiles()
    )
