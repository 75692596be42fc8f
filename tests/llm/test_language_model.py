"""Tests that the Bloom filter never undercounts and scores approximate an exact-count model."""

import math
import zlib
from collections import Counter

import numpy as np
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
from tillsight.llm import jobs
from tillsight.llm.bloom import build_filter, lookup_levels
from tillsight.llm.language_model import fit_ngram_model, score_texts


def tokenize_text(text):
    return [*words_of(text, lower=True), None]


def build_exact_scorer(train_texts, order):
    """Build a reference scorer that applies the same quantisation and smoothing to exact counts."""

    def extract_ngrams(text):
        tokens = [None] * order + tokenize_text(text)
        ends = range(order + 1, len(tokens) + 1)
        return [
            [tuple(tokens[end - n : end]) for n in range(1, order + 1)] for end in ends
        ]

    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    denominator = 1 + sum(
        1 + count for ngram, count in counts.items() if len(ngram) == 1
    )

    def get_quantised_count(ngram):
        return counts[ngram] and 0.75 * 2 ** counts[ngram].bit_length() - 0.5

    def compute_probability(ngrams):
        prob = (get_quantised_count(ngrams[0]) + 1) / denominator
        for ngram in ngrams[1:]:
            context_count = (
                get_quantised_count(ngram[:-1]) if ngram[-2] else len(train_texts)
            )
            weight = 0.5 * context_count / (context_count + 50)
            prob = (1 - weight) * prob + weight * min(
                get_quantised_count(ngram) / (context_count or 1), 1
            )
        return prob

    return lambda text: sum(
        math.log10(compute_probability(ngrams)) for ngrams in extract_ngrams(text)
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=100_000, dtype=np.uint64)
    counts = np.append(rng.zipf(1.7, 50_000), np.zeros(50_000, int))
    bloom = build_filter(keys[:50_000], counts[:50_000])
    levels = lookup_levels(
        bloom, keys, np.zeros(len(keys), int), np.full(len(keys), len(bloom))
    )
    errors = levels - [int(count).bit_length() for count in counts]
    assert errors.min() == 0
    assert (errors > 0).mean() < 0.015


@pytest.mark.parametrize("order", [2, 3])
def test_broadcast_and_shuffle_plans_agree_and_approximate_exact_scores(spark, order):
    train_rows = EDGE_CASE_ROWS + [(n, generate_text(n, 100)) for n in range(200, 300)]
    model = fit_ngram_model(
        create_documents_df(spark, train_rows), order, text_bytes_per_shard=10_000
    )
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*EDGE_CASE_ROWS, (7, generate_text(999, 500) + " unseen")]
        )
    )
    broadcast_df = score_texts(docs, model)
    shuffle_df = score_texts(docs, model, max_broadcast_bytes=0)
    assert collect_multiset(shuffle_df, "*") == collect_multiset(broadcast_df, "*")
    assert_extra_columns_preserved(broadcast_df, "n_tokens", "score")
    exact_scorer = build_exact_scorer([text for _, text in train_rows], order)
    for row in broadcast_df.collect():
        assert row.score == pytest.approx(exact_scorer(row.text), rel=0.02, abs=0.7)


def test_scores_are_unchanged_by_many_blocks_and_skewed_shards(spark):
    rows = EDGE_CASE_ROWS + [
        (n, generate_text(n % 3 and n, 100)) for n in range(200, 500)
    ]
    docs = create_documents_df(spark, rows)
    model = fit_ngram_model(docs.filter("doc_id % 2 = 0"), text_bytes_per_shard=10_000)
    shuffle_df = score_texts(docs, model, max_broadcast_bytes=0, block_bytes=5_000)
    assert collect_multiset(shuffle_df) == collect_multiset(score_texts(docs, model))


def test_word_order_affects_ngram_score_but_not_baseline(spark):
    phrases = [generate_text(n, 5) for n in range(20)]
    texts = [" ".join(np.random.default_rng(n).choice(phrases, 20)) for n in range(201)]
    model = fit_ngram_model(create_documents_df(spark, enumerate(texts[1:])))
    held_out_df = create_documents_df(
        spark, enumerate([texts[0], " ".join(reversed(texts[0].split()))])
    )
    original_row, reversed_row = (
        score_texts(held_out_df, model).orderBy("doc_id").collect()
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.score > 0.6 * original_row.base_score > reversed_row.score


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_ngram_model(create_documents_df(spark, []))
    for broadcast_limit in (0, 1000):
        assert (
            score_texts(
                create_documents_df(spark, []), model, broadcast_limit
            ).collect()
            == []
        )
        (row,) = score_texts(
            create_documents_df(spark, [(1, "a b")]), model, broadcast_limit
        ).collect()
        assert row[3:] == (3, 0, 0, 0.0, 0.0)


def test_scoring_job_baseline_matches_exact_unigram_model(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    held_out = {
        doc.doc_id: zlib.crc32(str(doc.doc_id).encode()) % 7 == 2 for doc in docs
    }
    counts = Counter(
        t for doc in docs if not held_out[doc.doc_id] for t in tokenize_text(doc.text)
    )
    total = counts.total()
    denominator = counts.total() + len(counts) + 1
    rows = {
        row.doc_id: row
        for row in jobs.language_model_scores(spark, sample_dir).collect()
    }
    for doc in docs:
        token_counts, row = [counts[token] for token in tokenize_text(doc.text)], rows[
            doc.doc_id
        ]
        assert row[1:5] == (
            held_out[doc.doc_id],
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        assert row.base_score == pytest.approx(
            np.log10((np.array(token_counts) + 1) / denominator).sum()
        )
        assert -math.inf < row.score < 0
