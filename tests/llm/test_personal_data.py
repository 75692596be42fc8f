"""Tests for PII regex patterns, the sequence tagger, and their combined detection of unseen values.

All addresses and numbers in this module are synthetic.
"""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    assert_extra_columns_preserved,
    collect_multiset,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_credentials import build_digest_row
from tillsight.llm import jobs
from tillsight.llm.personal_data.network import Network
from tillsight.llm.personal_data.patterns import KINDS, find_pattern_spans
from tillsight.llm.personal_data.scan import find_personal_data, mask_personal_data
from tillsight.llm.personal_data.tagger import (
    OVERLAP,
    WINDOW,
    reconcile_windows,
    predict_spans,
    train_tagger,
)
from tillsight.llm.personal_data.weak_labels import (
    generate_synthetic_value,
    generate_weak_labels,
)


def reference_base_spans(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_card(value):
        checksum = sum(
            sum(divmod(d * (1 + n % 2), 10))
            for n, d in enumerate(extract_digits(value)[::-1])
        )
        return 13 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (k, *m.span())
        for k, p, is_valid in rules
        for m in re.finditer(p, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def network(spark):
    return train_tagger(
        generate_weak_labels(
            create_documents_df(spark, [(n, generate_text(n, 60)) for n in range(500)])
        )
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"@._+- 1é(", "a.b", "a@b.c", "2.25", "0.0", "4111", "1111" * 3]
        )
    )
)
def test_optimized_patterns_match_reference(fragments):
    text = "".join(fragments)
    assert find_pattern_spans(pa.array([text])) == [reference_base_spans(text)]


def test_patterns_scale_linearly_on_repeated_characters():
    texts = ["a" * 10**6 + " x@y.z", "1" * 10**6 + " 1.2.3.4", "0" * 10**6 + ".2.3.4"]
    assert [len(spans) for spans in find_pattern_spans(pa.array(texts))] == [1, 1, 1]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = Network(*(x.astype(float) for x in Network.untrained(2, rng).parameters))
    codes = rng.integers(5, size=(7, 3))
    tags = rng.choice([0, 1, 3], size=(7, 3))
    for param, gradient in zip(
        model.parameters, model.loss_and_gradients(codes, tags)[1]
    ):
        step = 1e-7 * rng.normal(size=param.shape)
        param += step
        loss_plus = model.loss_and_gradients(codes, tags)[0]
        param -= 2 * step
        loss_minus = model.loss_and_gradients(codes, tags)[0]
        param += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_viterbi_finds_most_likely_path():
    rng = np.random.default_rng(1)
    model = Network.untrained(1, rng)
    model.output[:] *= 20
    model.transitions[:] += rng.normal(size=(3, 3))
    paths = [np.array(path)[:, None] for path in product(range(3), repeat=4)]
    for codes in rng.integers(128, size=(6, 4, 1)):
        losses = np.array([model.loss_and_gradients(codes, path)[0] for path in paths])
        assert np.exp(-losses).sum() == pytest.approx(1)
        assert (model.decode(codes) == paths[losses.argmin()]).all()


def test_overlapping_windows_are_stitched_where_tags_match():
    paths = np.zeros((3, WINDOW), np.int8)
    paths[0, WINDOW - OVERLAP + 20 : WINDOW - OVERLAP + 40] = 2
    starts, ends = reconcile_windows(paths, owners=np.array([0, 0, 1]))
    assert (starts.tolist(), ends.tolist()) == (
        [0, 40, 0],
        [WINDOW - OVERLAP + 40, WINDOW, WINDOW],
    )


def test_detects_unseen_values_across_window_boundaries(network):
    rng, texts, expected = random.Random(5), [], []
    for n in range(1000):
        kind = KINDS[n % 4]
        prefix = generate_text(1000 + n, 200)[:n] + " "
        value = generate_synthetic_value(kind, VOCABULARY, rng)
        texts.append(f"{prefix}{value} {generate_text(3000 + n, 30)}")
        expected.append([(kind, len(prefix), len(prefix + value))])
    assert sum(a == b for a, b in zip(predict_spans(network, texts), expected)) >= 930


def test_masks_values_missed_by_patterns_without_false_positives(spark, network):
    masks = {
        "kim@example.com": "[EMAIL]",
        "kim [at] example [dot] com": "[EMAIL]",
        "(202) 555-0143": "[PHONE]",
        "+1 (202) 555-0143": "[PHONE]",
        "192[.]0[.]2[.]17": "[IP]",
        "4111.1111.1111.1111": "[CARD]",
    }
    masks |= {
        x: x for x in ("4111111111111112", "2024-05-17", "1.999.3.4", "1,234,567.89")
    }
    rows = [
        (n, f"{generate_text(n, 9)} {value} {generate_text(n, 9)}")
        for n, value in enumerate(masks)
    ]
    masked_rows = (
        mask_personal_data(create_documents_df(spark, rows), network)
        .orderBy("doc_id")
        .collect()
    )
    assert [" ".join(row.text.split()[9:-9]) for row in masked_rows] == list(
        masks.values()
    )


def test_edge_case_rows_are_unchanged(spark, network):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    masked_df = mask_personal_data(docs, network)
    spans_df = find_personal_data(docs, network)
    assert collect_multiset(masked_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)
    assert [row.spans for row in spans_df.collect()] == [[]] * len(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(masked_df)
    assert_extra_columns_preserved(spans_df, "spans")
    assert train_tagger(generate_weak_labels(docs, 50), steps=2)


def test_empty_input_returns_no_network_and_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert train_tagger(generate_weak_labels(docs)) is None
    assert find_personal_data(docs, None).collect() == []


def test_job_reports_all_pattern_spans_and_none_for_clean_text(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    rows_by_id = {
        row.doc_id: row for row in jobs.personal_data_scan(spark, sample_dir).collect()
    }
    for doc in docs:
        spans, row = reference_base_spans(doc.text), rows_by_id[doc.doc_id]
        assert row[:6] == build_digest_row(doc.doc_id, spans, KINDS)
        assert {"{}:{}:{}".format(*span) for span in spans} <= set(row.spans.split(","))
        assert re.search("[0-9@]", doc.text) or not row.spans
