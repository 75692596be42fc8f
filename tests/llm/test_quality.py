"""Tests for document quality metrics and likelihood-ratio filtering of unseen text."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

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
from tillsight.llm.quality import assess_quality, drop_low_quality, fit_log_ratios

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_metrics(doc_id, text):
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    n_repeated = len({start + n for start in starts for n in range(8)})
    chars = "".join(words)
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    n_symbols = sum(map(chars.count, "#*$%&|<>"))
    return (
        doc_id,
        len(words),
        len(chars),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference_on_edge_cases_and_repetitive_text(spark):
    fragments = ["a ", "a ", "a ", "a ", "A ", "<é#> ", "\n", "\n \n", "a\r\n"]
    texts = ["".join(random.Random(n).choices(fragments, k=n)) for n in range(150)]
    text_at_threshold = (
        f"{generate_text(6, 9)} {generate_text(7, 42)} {generate_text(6, 9)}"
    )
    rows = EDGE_CASE_ROWS + list(
        enumerate([*texts, text_at_threshold, generate_text(8, 20)], 200)
    )
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    report_df = assess_quality(docs, fit_log_ratios(docs, docs))
    assert collect_multiset(report_df, *METRIC_COLUMNS) == Counter(
        reference_metrics(*row) for row in rows
    )
    assert report_df.filter("kept = base_failed").isEmpty()
    assert_extra_columns_preserved(report_df, "kept")


def test_drops_only_low_quality_documents(spark):
    clean_rows = [(n, generate_text(n, 80)) for n in range(300)]
    noisy_rows = [
        (n, generate_text(n, 80).replace(" ", "$$$ ")) for n in range(300, 340)
    ]
    for rows in (clean_rows, clean_rows + noisy_rows):
        docs = with_conflicting_columns(create_documents_df(spark, rows))
        filtered_df = drop_low_quality(
            docs, fit_log_ratios(create_documents_df(spark, clean_rows[:100]), docs)
        )
        assert collect_multiset(filtered_df, "doc_id", "text") == Counter(clean_rows)
        assert_extra_columns_preserved(filtered_df)


def test_predictions_match_held_out_labels(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labelled_df = docs.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    is_held_out = F.col("doc_id") % 2 == 0
    ratios = fit_log_ratios(
        labelled_df.filter(~is_held_out & (F.col("quality") == 1)), docs
    )
    report_df = assess_quality(labelled_df.filter(is_held_out), ratios).filter(
        "NOT base_failed"
    )
    confusion = collect_multiset(report_df, "quality", "kept")
    assert confusion[1, False] == 0
    assert confusion[0, False] >= 9 * confusion[0, True] + 5


def test_empty_input_returns_zero_log_ratios_and_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert not np.any(
        fit_log_ratios(empty_df, create_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert assess_quality(empty_df, fit_log_ratios(empty_df, empty_df)).collect() == []


def test_job_reports_metrics_for_every_document(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    report_df = jobs.quality_report(spark, sample_dir)
    assert collect_multiset(report_df, *METRIC_COLUMNS) == Counter(
        reference_metrics(*row) for row in rows
    )
