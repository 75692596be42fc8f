"""Tests that LSH Forest finds the same near-duplicate groups as an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    collect_multiset,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.llm.test_components import brute_force_components
from tillsight.llm import jobs, joins
from tillsight.llm.lsh_forest import Forest, prefix_neighbours
from tillsight.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tillsight.llm.sketches import JaccardBitmapFilter, compute_sketches


def build_shingle_set(text, size):
    words = words_of(text, lower=True)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_groups(rows, shingle_size, threshold_pct):
    shingles = {
        doc_id: set(map(hash, build_shingle_set(text, shingle_size)))
        for doc_id, text in rows
    }
    ids_by_size = sorted(
        filter(shingles.get, shingles), key=lambda doc_id: len(shingles[doc_id])
    )
    edges = [
        (a, b)
        for a, b in combinations(ids_by_size, 2)
        if 100 * len(shingles[a]) >= threshold_pct * len(shingles[b])
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    roots = brute_force_components(shingles, edges)
    return Counter(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.randrange(3)}"
    return " ".join(words)


def generate_near_duplicate_texts():
    """Generate a large near-threshold group, a chain, exact duplicates and shared boilerplate."""
    texts = [
        apply_random_edits(generate_text(0, 150), seed % 9, seed) for seed in range(300)
    ]
    texts += [
        " ".join(generate_text(1, 600).split()[i : i + 150]) for i in range(0, 400, 10)
    ]
    texts += [generate_text(2, 60)] * 50
    texts += [
        f"{generate_text(3, 60)} {generate_text(n, 3 + n % 20)}" for n in range(10, 130)
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("size", "percent", "broadcast"), [(3, 85, True), (5, 80, False)]
)
def test_large_groups_match_brute_force(spark, monkeypatch, size, percent, broadcast):
    if not broadcast:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rows = list(enumerate(generate_near_duplicate_texts()))
    forest = Forest(percent / 100, block_rows=16)
    result_df = group_near_duplicates(create_documents_df(spark, rows), size, forest)
    assert collect_multiset(result_df) == brute_force_groups(rows, size, percent)


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark):
    words = [f"w{n}" for n in range(22)]
    boundary_rows = [
        (200, " ".join(words)),
        (201, " ".join(words[:19])),
        (202, " ".join(words[4:])),
    ]
    rows = [*EDGE_CASE_ROWS, *boundary_rows, (None, generate_text(2, 40))]
    result_df = group_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows)), 3, Forest(0.85)
    )
    expected = Counter(
        (doc_id, len(build_shingle_set(text, 3)), doc_id, True)
        for doc_id, text in rows[:-1]
    )
    expected -= Counter([(4, 1, 4, True), (201, 17, 201, True)])
    expected += Counter(
        [(4, 1, 3, False), (201, 17, 200, False), (None, 38, 100, False)]
    )
    assert collect_multiset(result_df) == expected


def test_keeps_exactly_one_row_per_group(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, generate_text(2, 40)),
        (300, generate_text(2, 40) + " more"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        set(EDGE_CASE_ROWS) - {(4, "ONE")}
    )
    assert deduped_df.columns == docs.columns
    assert_extra_columns_preserved(deduped_df)


def test_bitmap_filter_returns_tight_jaccard_upper_bound():
    texts = [
        apply_random_edits(generate_text(0, n), n // 40, seed)
        for n in (80, 90, 170, 180)
        for seed in range(8)
    ]
    a, b = np.triu_indices(len(texts), 1)
    sketches = pa.RecordBatch.from_struct_array(compute_sketches(pa.array(texts), 3, 8))
    *_, upper_bounds = JaccardBitmapFilter(sketches).passing(a, b, 0.0)
    shingles = [build_shingle_set(text, 3) for text in texts]
    jaccard = np.array(
        [
            len(shingles[i] & shingles[j]) / len(shingles[i] | shingles[j])
            for i, j in zip(a, b)
        ]
    )
    assert (upper_bounds >= jaccard).all()
    assert (upper_bounds - jaccard)[jaccard > 0.7].mean() < 0.03


def test_prefix_depth_adapts_to_region_density():
    regions = np.array([1, 1, 1, 1, 1, 1, 2, 2, 3])
    paths = np.array(
        [[0, 0], [0, 1], [0, 2], [1, 0], [1, 1], [1, 2], [0, 0], [1, 0], [1, 0]]
    )
    pairs = set(zip(*prefix_neighbours(regions, paths, 2)))
    assert pairs == {(0, 1), (1, 2), (0, 2), (3, 4), (4, 5), (3, 5), (6, 7)}


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_near_duplicate_groups_job_matches_brute_force(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_multiset(
        jobs.near_duplicate_groups(spark, sample_dir)
    ) == brute_force_groups(rows, 3, 85)
