"""Tests that embedding deduplication with cells and tiles matches an all-pairs comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import collect_multiset, with_conflicting_columns
from tests.llm.test_components import brute_force_components
from tillsight.llm import jobs
from tillsight.llm.cells import partition_into_cells
from tillsight.llm.embedding_dedup import group_embeddings

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_groups(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = brute_force_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return Counter(
        (n, adjacency[n].sum() - 1, root, n == root) for n, root in roots.items()
    )


@pytest.mark.parametrize("width", [4, 64])
def test_finds_near_threshold_pairs_and_skewed_group(spark, width):
    rng = np.random.default_rng(width)
    base_vectors = rng.normal(size=(900, width))
    noisy_copies = base_vectors + 0.19 * rng.normal(size=base_vectors.shape)
    dense_cluster = base_vectors[0] + 0.13 * rng.normal(size=(600, width))
    vectors = np.vstack(
        [base_vectors, noisy_copies, dense_cluster, dense_cluster[:300]]
    )
    labels = np.append(np.arange(1800) % 2, np.zeros(900, int))
    df = spark.createDataFrame(
        zip(range(2700), vectors.tolist(), labels.tolist()), SCHEMA
    )
    result_df = group_embeddings(df, cell_rows=30, block_rows=100)
    assert collect_multiset(result_df) == brute_force_groups(vectors, labels)


def test_splits_oversized_cells_until_within_size_limit(spark):
    vectors = np.random.default_rng(0).normal(size=(5000, 64)).tolist()
    df = spark.createDataFrame(enumerate(vectors), "node long, vector array<double>")
    assignments = partition_into_cells(
        df.selectExpr("*", "0L AS group"), 0.98, 40, 1000
    ).toPandas()
    primary_assignments = assignments[assignments.resident]
    assert sorted(primary_assignments.node) == list(range(5000))
    cell_sizes = primary_assignments.group.value_counts()
    assert cell_sizes.max() <= 40
    assert (cell_sizes * assignments.group.value_counts()).sum() < 0.03 * 5000**2


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 1)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [(30, [1.0, 2.0], 0)] * 2 + [
        (31, [1e300, 2e300], 0),
        (None, [1e-300, 2e-300], 0),
    ]
    expected += [(30, 3, 30, True)] * 2 + [(31, 3, 30, False), (None, 3, 30, False)]
    rows += [(40, [1.0, 2.0, 0.0], 0), (41, [1.0, 2.0, 0.1], 0)]
    expected += [(40, 1, 40, True), (41, 1, 40, False)]
    df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    assert collect_multiset(group_embeddings(df)) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert group_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_embedding_groups_job_matches_brute_force(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/embeddings.parquet").collect()
    _, vectors, labels = zip(*sorted(rows))
    expected = brute_force_groups(np.array(vectors), np.array(labels))
    assert collect_multiset(jobs.embedding_groups(spark, sample_dir)) == expected
