"""Tests that the ordinal toxicity model recovers known parameters and grades unseen text.

The insults are synthetic nonsense words.
"""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    collect_multiset,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillsight.llm import jobs
from tillsight.llm.ordinal import SparseMatrix, fit_ordinal
from tillsight.llm.toxicity import drop_toxic, fit_severity, score_severity

INSULTS = [[""], ["zork", "Quux!"], ["grelx", "wump,"], ["KHAAX", "yeckle"]]
LABEL_SCHEMA = "doc_id long, grade int"


def generate_graded_text(seed, grade):
    first, second = random.Random(seed).choices(INSULTS[grade], k=2)
    return f"{generate_text(seed, 20)} {first} {generate_text(-seed, 20)} {second}"


@pytest.fixture(scope="module")
def model(spark):
    rows = EDGE_CASE_ROWS + [
        (n, generate_graded_text(n, n % 4)) for n in range(200, 1000)
    ]
    labels = [(n, n % 4) for n in range(200, 1000)]
    labels += [(0, 0), (1, None), (None, 3), (3, -1), (203, 0)]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    return fit_severity(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), max_examples=700
    )


def test_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.poisson(0.5, (6000, 4))
    grades = np.searchsorted(
        [1, 2.5, 5], dense @ [2, 1, 0.5, 0] + rng.logistic(size=6000)
    )
    features = SparseMatrix(*np.nonzero(dense), dense[dense > 0], dense.shape)
    weights, thresholds = fit_ordinal(features, grades, l1=0.0, l2=0.0)
    assert weights == pytest.approx([2, 1, 0.5, 0], abs=0.12)
    assert thresholds == pytest.approx([1, 2.5, 5], abs=0.2)


def test_predicts_grades_for_unseen_text(spark, model):
    docs = create_documents_df(
        spark, [(n, generate_graded_text(n, n % 4)) for n in range(2000, 2400)]
    )
    rows = score_severity(docs, model).collect()
    assert np.mean([row.grade == row.doc_id % 4 for row in rows]) > 0.95
    assert np.mean([abs(row.expected_severity - row.doc_id % 4) for row in rows]) < 0.1
    assert collect_multiset(drop_toxic(docs, model), "doc_id") == Counter(
        (n,) for n in range(2000, 2400, 4)
    )


def test_long_toxic_text_keeps_its_grade(spark, model):
    text = " ".join(generate_graded_text(n, 3) for n in range(10_000))
    assert (
        score_severity(create_documents_df(spark, [(0, text)]), model).first().grade
        == 3
    )


def test_detects_toxic_passage_at_any_offset_in_long_text(spark, model):
    clean_words = generate_text(7, 20_037).split()
    offsets = [0, *range(9_900, 10_100, 10), len(clean_words)]
    rows = [
        (i, " ".join([*clean_words[:i], generate_graded_text(i, 2), *clean_words[i:]]))
        for i in offsets
    ]
    assert collect_multiset(
        score_severity(create_documents_df(spark, rows), model), "toxic"
    ) == {(True,): len(rows)}


def test_long_clean_text_is_not_dropped(spark, model):
    assert (
        drop_toxic(
            create_documents_df(spark, [(0, generate_text(8, 1_000_000))]), model
        ).count()
        == 1
    )


def test_edge_case_rows_are_scored_and_empty_text_scores_lowest(spark, model):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    scored_df = score_severity(docs, model)
    rows = scored_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    min_severity = min(row.expected_severity for row in rows)
    assert all(row.expected_severity == min_severity for row in rows if not row.text)
    assert not any(row.toxic for row in rows)
    assert_extra_columns_preserved(scored_df, "grade")
    assert_extra_columns_preserved(drop_toxic(docs, model))


def test_model_trained_without_toxic_examples_drops_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    for train_df, labels in ((empty_df, []), (docs, [(3, 0), (100, 0)])):
        fitted_model = fit_severity(
            train_df, spark.createDataFrame(labels, LABEL_SCHEMA)
        )
        assert drop_toxic(docs, fitted_model).count() == len(EDGE_CASE_ROWS)
    assert score_severity(empty_df, fitted_model).collect() == []


def test_predictions_match_held_out_labels(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").selectExpr(
        "doc_id", "toxic grade"
    )
    is_held_out = F.col("doc_id") % 3 == 0
    fitted_model = fit_severity(docs, labels_df.where(~is_held_out))
    held_out_df = docs.join(
        labels_df.where(is_held_out).toDF("doc_id", "flag"), "doc_id"
    )
    confusion = collect_multiset(
        score_severity(held_out_df, fitted_model), "flag", "toxic"
    )
    assert len(fitted_model.thresholds) == 3
    assert confusion[1, True] >= 5 * (confusion[1, False] + confusion[0, True]) + 1


def test_job_grades_every_document(spark, sample_dir):
    grades_pdf = jobs.toxicity_grades(spark, sample_dir).toPandas()
    assert (
        len(grades_pdf) == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
    assert grades_pdf.expected_severity.between(0, 3).all()
    assert (grades_pdf.toxic == (grades_pdf.grade > 0)).all()
    assert set(grades_pdf.grade) == {0, 1, 2, 3}
