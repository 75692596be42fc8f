"""Tests that packing preserves all tokens, leaves no gaps and keeps each sequence's source mix."""

import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_multiset,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillsight.llm import jobs, packing
from tillsight.llm.packing import DeficitRoundRobin, assemble_sequences, pack_documents
from tillsight.llm.vocabularies import tokenizer_path

SOURCES = ["web"] * 6 + ["books"] * 3 + ["code", None]
MIXED_ROWS = [
    (n, generate_text(n, 20 + n % 90), SOURCES[n % len(SOURCES)]) for n in range(400)
]


@cache
def library(name):
    return tokenizers.Tokenizer.from_file(tokenizer_path(name))


def encode_document(text, name=jobs.PACKING_TOKENIZER):
    return [*library(name).encode(text or "", add_special_tokens=False).ids, 1]


def pack(docs, name=jobs.PACKING_TOKENIZER, **options):
    return pack_documents(docs, tokenizer_path(name), 1, 256, **options)


def assert_contiguous(pieces, sequence_length):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(position, sequence_length) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


def count_tokens_by_source(pieces):
    """Return per-source token counts for every sequence except the last."""
    counts = defaultdict(Counter)
    for piece in pieces:
        counts[piece.sequence_id][piece.source] += piece.length
    return [counts[sequence_id] for sequence_id in range(len(counts) - 1)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_reconstruct_document_token_ids(spark, name):
    rows = MIXED_ROWS[:40] + [
        (1000 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    pieces = pack(
        with_conflicting_columns(create_documents_df(spark, rows)), name
    ).collect()
    assert_contiguous(pieces, 256)
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: encode_document(text, name) for doc_id, text, _ in rows
    }


def test_packs_duplicate_rows_and_null_ids(spark):
    pieces = pack(create_documents_df(spark, EDGE_CASE_ROWS)).collect()
    assert_contiguous(pieces, 256)
    first_pieces = Counter(
        (piece.doc_id, piece.doc_tokens) for piece in pieces if piece.start == 0
    )
    assert first_pieces == Counter(
        (doc_id, len(encode_document(text))) for doc_id, text in EDGE_CASE_ROWS
    )


def test_sequences_match_corpus_mix_regardless_of_partitioning(spark, monkeypatch):
    pieces_df = pack(create_documents_df(spark, MIXED_ROWS, 1))
    monkeypatch.setattr(packing, "TOKENS_PER_BUCKET", 500)
    assert collect_multiset(
        pack(create_documents_df(spark, MIXED_ROWS[::-1], 7))
    ) == collect_multiset(pieces_df)

    sequences = count_tokens_by_source(pieces_df.collect())
    sizes = Counter(
        source for _, text, source in MIXED_ROWS for _ in encode_document(text)
    )
    for source, size in sizes.items():
        actual_tokens = np.cumsum([sequence[source] for sequence in sequences])
        target_tokens = 256 * size / sizes.total() * np.arange(1, len(sequences) + 1)
        assert np.abs(actual_tokens - target_tokens).max() <= len(sizes)


def test_target_shares_hold_until_source_is_exhausted(spark):
    pieces = pack(
        create_documents_df(spark, MIXED_ROWS), shares={"code": 0.5, "web": 0.25}
    ).collect()
    assert_contiguous(pieces, 256)
    assert sum(p.length for p in pieces) == sum(
        len(encode_document(text)) for _, text, _ in MIXED_ROWS
    )
    sequences = count_tokens_by_source(pieces)
    exhausted_at = next(
        i for i, sequence in enumerate(sequences) if not sequence["code"]
    )
    assert exhausted_at > 10
    assert all(
        abs(s["code"] - 128) <= 3 and abs(s["web"] - 64) <= 3
        for s in sequences[: exhausted_at - 2]
    )
    assert all(
        abs(s["web"] - 128) <= 3
        for s in sequences[exhausted_at + 1 : exhausted_at + 20]
    )


def test_larger_windows_preserve_mix_with_longer_pieces(spark):
    docs = create_documents_df(spark, MIXED_ROWS)
    pieces = pack(docs, shares={"web": 0.5}, sequences_per_window=8).collect()
    assert_contiguous(pieces, 256)
    web_tokens = np.reshape(
        [sequence["web"] for sequence in count_tokens_by_source(pieces)[:80]], (-1, 8)
    )
    assert np.abs(web_tokens.sum(axis=1) - 1024).max() <= 3
    assert len(pieces) < 0.7 * pack(docs, shares={"web": 0.5}).count()


def test_many_small_sources_share_a_queue(spark):
    pieces = pack(
        create_documents_df(
            spark, [(n, generate_text(n, 10), f"host{n}") for n in range(500)]
        )
    ).collect()
    assert_contiguous(pieces, 256)
    assert len(pieces) <= 500 + max(piece.sequence_id for piece in pieces)


def test_preserves_small_source_shares_with_one_dominant_source(spark, monkeypatch):
    small_sources = [None, *(f"host{n}" for n in range(149))]
    rows = [
        (n, generate_text(n, 20 + n % 70), (small_sources + ["web"] * 75)[n % 225])
        for n in range(1800)
    ]
    pieces = pack(create_documents_df(spark, rows, 1)).collect()
    monkeypatch.setattr(packing, "TOKENS_PER_BUCKET", 5000)
    assert collect_multiset(pack(create_documents_df(spark, rows[::-1], 7))) == Counter(
        map(tuple, pieces)
    )

    assert_contiguous(pieces, 256)
    expected = {doc_id: encode_document(text) for doc_id, text, _ in rows}
    actual = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(actual[piece.doc_id])
        assert piece.doc_tokens == len(expected[piece.doc_id])
        actual[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert actual == expected

    sequences = count_tokens_by_source(pieces)
    sizes = Counter(source for doc_id, _, source in rows for _ in expected[doc_id])
    for source, size in sizes.items():
        actual_tokens = np.cumsum([sequence[source] for sequence in sequences])
        target_tokens = 256 * size / sizes.total() * np.arange(1, len(sequences) + 1)
        assert np.abs(actual_tokens - target_tokens).max() <= 1.25 * 64


def test_schedule_matches_iterative_deficit_round_robin():
    shares = [Fraction(5, 16), Fraction(1, 16), Fraction(10, 16)]
    deficits = [Fraction(0)] * 3
    served = [0] * 3
    history = []
    for _ in range(200):
        history.append(list(served))
        for queue, share in enumerate(shares):
            tokens, deficits[queue] = divmod(deficits[queue] + 37 * share, 1)
            served[queue] += tokens
    schedule = DeficitRoundRobin(np.full(3, 10**6), np.array(shares, float), 37)
    assert schedule.served(np.arange(200)).tolist() == history


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 300), st.floats(0.02, 1)), min_size=1),
    st.integers(1, 64),
)
def test_assigns_unique_position_to_every_token(queues, window):
    sizes, shares = map(np.array, zip(*queues))
    schedule = DeficitRoundRobin(sizes, shares, window)
    _, starts, lengths = schedule.turns(
        np.arange(len(sizes)), np.zeros_like(sizes), sizes
    )
    positions = sorted(
        i for start, n in zip(starts, lengths) for i in range(start, start + n)
    )
    assert positions == list(range(sizes.sum()))


@pytest.mark.parametrize(
    ("n_words", "padded_length"), [(256 + 63, 64), (256 + 64, 256)]
)
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, n_words, padded_length
):
    text = "the " * n_words
    sequences = sorted(
        assemble_sequences(
            pack(create_documents_df(spark, [(0, text)])), 7, 256
        ).collect()
    )
    token_ids = np.frombuffer(
        b"".join(sequence.ids for sequence in sequences), "<u4"
    ).tolist()
    assert token_ids == encode_document(text) + [7] * (
        256 + padded_length - n_words - 1
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack(create_documents_df(spark, [])).collect() == []


def test_packed_pieces_job_returns_checksum_per_piece(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    tokens_by_doc = {
        doc.doc_id: np.array(encode_document(doc.text), "<u4") for doc in docs
    }
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    assert_contiguous(pieces, 2048)
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    for piece in pieces:
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
