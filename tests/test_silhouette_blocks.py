"""Test that exact silhouettes stay correct and shuffle size stays bounded as block count grows."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tillsight.operators.clustering import silhouette

FEATURES = ["x", "y"]


def members(n_customers):
    """Generate segment memberships for two schemes; the second covers every other customer."""
    rng = np.random.default_rng(0)
    points = pd.DataFrame(
        rng.normal(size=(n_customers, 2)), columns=FEATURES
    ).reset_index(names="customer_id")
    by_sign = points.assign(scheme="sides", segment_id=(points.x > 0).astype(int))
    return pd.concat(
        [by_sign, points[::2].assign(scheme="dealt", segment_id=points.customer_id % 5)]
    )


def list_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for d in disk_manager.localDirs()
        for file in Path(str(d)).glob("*/shuffle_*.data")
    }


def measure_shuffle_growth(spark, monkeypatch, job):
    """Return the factor by which the job's shuffle size grows when block count nearly triples."""
    df = spark.createDataFrame(members(12_000))
    shuffle_sizes = []
    for block_rows in (700, 250):
        monkeypatch.setattr(silhouette, "MAX_BLOCK_ROWS", block_rows)
        result_df, files_before = job(
            silhouette.exact_silhouettes(df, FEATURES)
        ), list_shuffle_files(spark)
        result_df.collect()
        shuffle_sizes.append(
            sum(
                file.stat().st_size for file in list_shuffle_files(spark) - files_before
            )
        )
    return shuffle_sizes[1] / shuffle_sizes[0]


def test_each_block_pair_is_counted_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(silhouette, "MAX_BLOCK_ROWS", 12)
    members_pdf = members(300)
    actual = silhouette.exact_silhouettes(
        spark.createDataFrame(members_pdf), FEATURES
    ).toPandas()
    for scheme, rows in members_pdf.groupby("scheme"):
        expected = brute_force.silhouettes(
            rows[FEATURES].to_numpy(), rows.segment_id.to_numpy()
        )
        scheme_result = actual[actual.scheme == scheme].sort_values("customer_id")
        assert scheme_result.silhouette.to_numpy() == pytest.approx(expected, abs=1e-9)


def test_shuffle_size_grows_sublinearly_with_block_count(spark, monkeypatch):
    assert measure_shuffle_growth(spark, monkeypatch, lambda df: df) < 1.5


def test_scheme_ranking_shuffle_size_grows_sublinearly_with_block_count(
    spark, monkeypatch
):
    def rank_by_silhouette(df):
        return silhouette.rank_schemes(silhouette.segment_means(df))

    assert measure_shuffle_growth(spark, monkeypatch, rank_by_silhouette) < 1.5


def test_shuffles_only_ids_and_sums_after_blocks_are_materialised(spark, monkeypatch):
    monkeypatch.setattr(silhouette, "MAX_BLOCK_ROWS", 1500)
    df = spark.createDataFrame(members(4000).query("scheme == 'sides'"))
    result_df = silhouette.exact_silhouettes(df, FEATURES)
    files_before = list_shuffle_files(spark)
    assert len(result_df.collect()) == 4000
    shuffle_bytes = sum(
        file.stat().st_size for file in list_shuffle_files(spark) - files_before
    )
    # Per member: a double for each of 3 blocks x 2 segments, plus 2 member-level numeric fields.
    assert shuffle_bytes < 4000 * 8 * (3 * 2 + 2)
