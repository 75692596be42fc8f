"""Test that streaming results are unaffected by arrival order, batching, restarts and crashes."""

import time
from random import Random

import pytest
from tests.support import assert_same_rows, run_sql
from tillsight.plans import lines_sql
from tillsight.sources.outputs import Outputs
from tillsight.streaming import jobs

STREAMED_TABLES = {
    jobs.stream_export_ingest: "export_lines",
    jobs.stream_clean_lines: "invoice_feed",
    jobs.stream_rfmt: "invoice_feed",
    jobs.stream_segment_assignment: "invoice_feed",
    jobs.stream_segment_revenue: "invoice_feed",
    jobs.stream_repurchase_labels: "invoice_feed",
    jobs.stream_model_metrics: "score_log",
}


def fail_before_commit(monkeypatch):
    """Fail after a micro-batch is written but before it is committed, forcing a replay."""
    original_run_stream = jobs.run_stream

    def run_and_crash(updates, save, table, interval):
        def save_and_crash(changes, version):
            save(changes, version)
            raise OSError("crashed")

        original_run_stream(updates, save_and_crash, table, interval)

    monkeypatch.setattr(jobs, "run_stream", run_and_crash)


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_streaming_ingest_matches_batch_load(spark, odd_dir, tmp_path):
    jobs.stream_export_ingest(spark, odd_dir, str(tmp_path))
    lines_df = (
        Outputs(spark, str(tmp_path))
        .read("ingested_lines")
        .filter("status != 'skipped'")
    )
    assert lines_df.filter("isnull(line_text) != isnull(reject_reason)").isEmpty()
    assert_same_rows(
        lines_df.drop("status", "line_text"), run_sql(lines_sql.LOADED_EXPORTS, odd_dir)
    )
