"""Test that more lines and customers increase the partition count, not the partition size."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.odd_tables import build_edge_case_tables
from tests.purchases import write_purchases
from tests.support import assert_same_rows, write_tables
from tillsight import runtime
from tillsight.operators import cleaning, copies
from tillsight.plans import clusters, customers, lines, study_clusters, study_models
from tillsight.sources import tables

TASK_ROWS = 40
FILE_ROWS = 10
JOBS = [
    lines.approx_outlier_thresholds,
    study_clusters.cluster_profile_report,
    study_models.score_next_window,
    clusters.segment_migration,
    lines.iqr_outlier_lines,
    lines.iqr_outlier_report,
    lines.outlier_thresholds,
    customers.repurchase_targets,
    customers.repurchase_targets_at_cutoff,
]


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    """Write synthetic purchases as small Parquet files, with enough rows for five tasks per core."""
    n_lines = 5 * TASK_ROWS * spark.sparkContext.defaultParallelism
    source_dir = write_purchases(tmp_path_factory.mktemp("whole"), n_lines)
    output_dir = tmp_path_factory.mktemp("many-files")
    pq.write_to_dataset(
        pq.read_table(tables.table_path(source_dir, "invoice_lines")),
        tables.table_path(output_dir, "invoice_lines"),
        basename_template="100% of day {i}.parquet",
        max_rows_per_file=FILE_ROWS,
        row_group_size=FILE_ROWS,
    )
    return write_tables(
        output_dir, profile_centres=build_edge_case_tables()["profile_centres"]
    )


def set_max_rows_per_task(monkeypatch, n_rows):
    for module in (runtime, copies):
        monkeypatch.setattr(module, "MAX_ROWS_PER_TASK", n_rows)


def largest_task(frame):
    return frame.select(F.spark_partition_id()).toPandas().value_counts().max()


@pytest.mark.parametrize("job", JOBS)
def test_scan_partition_size_is_bounded_for_many_small_files(
    spark, many_files, monkeypatch, job
):
    expected = job(spark, many_files).toArrow()
    original_distinct_rows = cleaning.distinct_rows
    input_dfs = []

    def spy_distinct_rows(frame, *args):
        input_dfs.append(frame)
        return original_distinct_rows(frame, *args)

    monkeypatch.setattr(cleaning, "distinct_rows", spy_distinct_rows)
    monkeypatch.setattr(runtime, "MAX_ROWS_PER_TASK", TASK_ROWS)
    assert_same_rows(job(spark, many_files), expected)
    assert max(map(largest_task, input_dfs)) <= 3 * TASK_ROWS


def test_split_scans_read_every_row_exactly_once(spark, many_files, monkeypatch):
    set_max_rows_per_task(monkeypatch, TASK_ROWS)
    read_args = spark, many_files, "invoice_lines"
    assert_same_rows(
        tables.read_table_for_shuffle(*read_args), tables.read_table(*read_args)
    )


@pytest.fixture(scope="module")
def one_file(many_files, tmp_path_factory):
    """Write the same synthetic purchases as row groups of a single Parquet file."""
    output_dir = tmp_path_factory.mktemp("one-file")
    pq.write_table(
        pq.read_table(tables.table_path(many_files, "invoice_lines")),
        tables.table_path(output_dir, "invoice_lines"),
        row_group_size=FILE_ROWS,
        write_statistics=False,
    )
    return write_tables(
        output_dir, profile_centres=build_edge_case_tables()["profile_centres"]
    )


SPLITTING_JOBS = [
    clusters.segment_migration,
    lines.iqr_outlier_lines,
    lines.iqr_outlier_report,
    lines.outlier_thresholds,
    customers.repurchase_targets,
    customers.repurchase_targets_at_cutoff,
]


@pytest.mark.parametrize("job", SPLITTING_JOBS)
def test_scan_partition_size_is_bounded_for_one_large_file(
    spark, one_file, monkeypatch, job
):
    expected = job(spark, one_file).toArrow()
    original_distinct_rows = cleaning.distinct_rows
    input_dfs = []

    def spy_distinct_rows(frame, *args):
        input_dfs.append(frame)
        return original_distinct_rows(frame, *args)

    monkeypatch.setattr(cleaning, "distinct_rows", spy_distinct_rows)
    monkeypatch.setattr(runtime, "MAX_ROWS_PER_TASK", TASK_ROWS)
    assert_same_rows(job(spark, one_file), expected)
    assert max(map(largest_task, input_dfs)) <= 3 * TASK_ROWS


def test_file_splitting_preserves_active_session_and_config(
    spark, one_file, monkeypatch
):
    set_max_rows_per_task(monkeypatch, TASK_ROWS)
    read_args = (spark, one_file, "invoice_lines")
    original_conf = spark.conf.getAll
    split_df = tables.read_table_for_shuffle(*read_args)
    assert_same_rows(split_df, tables.read_table(*read_args))
    assert split_df.sparkSession is spark is SparkSession.active()
    assert SparkSession.builder.getOrCreate() is spark
    assert spark.conf.getAll == original_conf


JOIN_JOBS = [
    study_clusters.cluster_profile_report,
    clusters.segment_migration,
]


@pytest.mark.parametrize("job", JOIN_JOBS)
def test_customer_join_partition_size_is_bounded(spark, many_files, monkeypatch, job):
    dataframe_cls = type(spark.range(0))
    joined_dfs = []
    original_join = dataframe_cls.join

    def spy_join(frame, other, on, *args):
        result_df = original_join(frame, other, on, *args)
        if on == "customer_id":
            joined_dfs.append(result_df)
        return result_df

    monkeypatch.setattr(dataframe_cls, "join", spy_join)
    monkeypatch.setattr(runtime, "MAX_ROWS_PER_TASK", TASK_ROWS)
    assert job(spark, many_files).count() > 0
    assert max(map(largest_task, joined_dfs)) <= 1.5 * TASK_ROWS


AGGREGATION_JOBS = [
    study_models.score_next_window,
    customers.repurchase_targets,
    customers.repurchase_targets_at_cutoff,
]


@pytest.mark.parametrize("job", AGGREGATION_JOBS)
def test_invoice_aggregation_partition_size_is_bounded(
    spark, many_files, monkeypatch, job
):
    grouped_data_cls = type(spark.range(0).groupBy())
    invoice_dfs = []
    original_agg = grouped_data_cls.agg

    def spy_agg(grouped, *exprs):
        result_df = original_agg(grouped, *exprs)
        if {"invoice", "monetary"} <= set(result_df.columns):
            invoice_dfs.append(result_df)
        return result_df

    monkeypatch.setattr(grouped_data_cls, "agg", spy_agg)
    set_max_rows_per_task(monkeypatch, TASK_ROWS)
    assert job(spark, many_files).count() > 0
    assert max(map(largest_task, invoice_dfs)) <= 3 * TASK_ROWS


@pytest.mark.parametrize(
    ("customer", "invoice"),
    [
        ("id % 997", "id"),
        ("if(id % 2 = 0, 0, id)", "id"),
        ("if(id % 2 = 0, 0, id)", "NULL"),
    ],
)
def test_repartition_spreads_skewed_customers_and_invoices(
    spark, monkeypatch, customer, invoice
):
    df = spark.range(0, 2000, numPartitions=10)
    df = df.selectExpr(f"{customer} AS customer_id", f"string({invoice}) AS invoice")
    set_max_rows_per_task(monkeypatch, 200)
    repartitioned_df = copies.repartition_for_grouping(df, df.columns)
    assert_same_rows(repartitioned_df, df)
    assert largest_task(repartitioned_df) <= 300
