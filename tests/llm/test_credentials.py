"""Tests for credential detection: strong matches always count, weak ones need a nearby counterpart.

All keys, passwords and addresses are fake test data.
"""

import hashlib
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    with_conflicting_columns,
)
from tillsight.llm import jobs
from tillsight.llm.credentials import find_credentials

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_OPAQUE_TOKEN = "MadeUp0ForTests1" * 2
CASES = {
    "pwd: abc!": [],
    "user = kim and https://example.com/a": [],
    FAKE_OPAQUE_TOKEN: [],
    FAKE_ACCESS_KEY: ["access"],
    f"{FAKE_ACCESS_KEY}\n{FAKE_OPAQUE_TOKEN}": ["access", "opaque"],
    "user = kim\npwd: abc!": ["user", "passphrase"],
    "user = kim\n\npwd: abc!": [],
    "user = kim\n[other]\npwd: abc!": [],
    f"user = kim{' ' * 300}pwd: abc!": ["user", "passphrase"],
    f"user = kim{' ' * 301}pwd: abc!": [],
    f"pwd: abc!{' ' * 300}user = kim": ["passphrase", "user"],
    "host=db.example.com:5432 password=madeup1": ["host", "assign"],
    "postgres://kim:madeup@db.example.com/shop": ["url", "url_login"],
    f"https://example.com/a?b={FAKE_OPAQUE_TOKEN}": [],
    "user=kim pwd=abc " * 3000: ["user", "passphrase"] * 3000,
}


def reference_base_spans(text):
    key_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", key_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def build_digest_row(doc_id, spans, kinds):
    """Return a row with the document id, the span count per kind and a checksum of the spans."""
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    counts = Counter(kind for kind, *_ in spans)
    return (
        doc_id,
        *(counts[kind] for kind in kinds),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def found(spark):
    result_df = find_credentials(create_documents_df(spark, enumerate(CASES))).orderBy(
        "doc_id"
    )
    return dict(zip(CASES, result_df.collect()))


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_weak_matches_require_nearby_counterpart_in_same_scope(found, text):
    assert [span.kind for span in found[text].spans] == CASES[text]


def test_links_secret_to_nearest_user_and_url(spark):
    text = "😀 user=far user=kim token=madeup1 https://example.com login=lee pwd=abc"
    (row,) = find_credentials(create_documents_df(spark, [(1, text)])).collect()
    assert [
        [text[part.start : part.end] for part in parts] for parts in row.credentials
    ] == [
        ["token=madeup1", "user=kim", "https://example.com"],
        ["pwd=abc", "login=lee", "https://example.com"],
    ]


def test_secret_scan_job_reports_all_strong_spans(spark, tmp_path):
    fragments = [
        "token",
        "ToKen",
        "toKen",
        "API_key",
        "=",
        " : ",
        '"',
        " ",
        "é😀",
        "abc",
        "0f" * 6,
    ]
    fragments += ["AKIA", "MADEUP00", "\n\n", " user=kim "]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=300)) for seed in range(200)
    ]
    rows = (
        EDGE_CASE_ROWS
        + list(enumerate(texts, 200))
        + [(200, texts[0]), (200, texts[1])]
    )
    with_conflicting_columns(create_documents_df(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = jobs.secret_scan(spark, str(tmp_path))
    kinds = ("assign", "access", "hex")
    expected = Counter(
        build_digest_row(doc_id, reference_base_spans(text), kinds)
        for doc_id, text in rows
    )
    assert collect_multiset(result_df, *result_df.columns[:5]) == expected
    for row in result_df.filter("doc_id > 200").collect():
        base_spans = {
            "{}:{}:{}".format(*span)
            for span in reference_base_spans(texts[row.doc_id - 200])
        }
        assert base_spans <= set(row.spans.split(","))


def test_edge_case_rows_and_empty_input_have_no_spans(spark):
    rows = find_credentials(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS[:8]))
    ).collect()
    assert [(row.spans, row.credentials) for row in rows] == [([], [])] * 8
    assert find_credentials(create_documents_df(spark, [])).collect() == []
