"""Test deduplication of invoice line tables that are too large for a single task."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import as_arrow, assert_same_rows
from tillsight import runtime
from tillsight.operators import cleaning, copies

TASK_ROWS = 100


@pytest.fixture
def lines(spark):
    """Return synthetic lines: many distinct rows, one hot key, and edge-case duplicates."""
    common_fields = ("A1", "MUG", 1, "07.03.2023 09:05")
    distinct_rows = [
        (str(n), *common_fields, 2.5, n % 7, "Averland") for n in range(4000)
    ]
    prices = (None, math.nan, -math.nan, 0.0, -0.0, math.inf, 1.0)
    edge_cases = [
        (None, *common_fields, price, customer_id, None)
        for price in prices
        for customer_id in (None, 1)
    ]
    rows = [*edge_cases, *distinct_rows, *[distinct_rows[0]] * 2000, *edge_cases]
    return spark.createDataFrame(as_arrow("invoice_lines", rows))


@pytest.mark.parametrize("step", [cleaning.clean_lines, cleaning.audit_lines])
def test_deduplication_respects_max_rows_per_task(lines, monkeypatch, step):
    expected = step(lines).toArrow()
    for module in (runtime, copies):
        monkeypatch.setattr(module, "MAX_ROWS_PER_TASK", TASK_ROWS, raising=False)
    actual = step(lines).withColumn("task", F.spark_partition_id()).toArrow()
    assert_same_rows(actual.drop_columns("task"), expected)
    assert actual["task"].to_pandas().value_counts().max() <= TASK_ROWS


@pytest.mark.parametrize("step", [cleaning.clean_lines, cleaning.audit_lines])
def test_map_in_arrow_is_used_only_for_skewed_input(lines, monkeypatch, capsys, step):
    unskewed_df = lines.where("invoice IS DISTINCT FROM '0'")
    expected = step(unskewed_df).toArrow()
    for module in (runtime, copies):
        monkeypatch.setattr(module, "MAX_ROWS_PER_TASK", 5 * TASK_ROWS)
    assert_same_rows(step(unskewed_df), expected)
    for input_df, is_skewed in ((unskewed_df, False), (lines, True)):
        step(input_df).explain()
        assert ("MapInArrow" in capsys.readouterr().out) == is_skewed
