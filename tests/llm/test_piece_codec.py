"""Tests that shared-prefix Viterbi encoding and piece decoding match the SentencePiece library."""

import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    VOCABULARY,
    assert_extra_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import generate_repeated_fragments
from tillsight.llm import jobs
from tillsight.llm.piece_codec import decode_pieces, encode_pieces
from tillsight.llm.piece_lattice import Lattice
from tillsight.llm.vocabularies import tokenizer_path

ROWS = EDGE_CASE_ROWS + [
    (200 + seed, generate_repeated_fragments(seed)) for seed in range(60)
]


def write_unigram_model(path, extra_pieces=()):
    """Write a unigram model with synthetic pieces and scores, and return its path."""
    model, rng = ModelProto(), random.Random(0)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    pieces = {"▁", *"".join(SYLLABLES), *SYLLABLES, *VOCABULARY[::7], *extra_pieces}
    for piece in sorted(pieces | {f"▁{word}" for word in VOCABULARY[::5]}):
        model.pieces.add(piece=piece, score=-rng.randrange(200, 900) / 64)
    path.write_bytes(model.SerializeToString())
    return str(path)


@pytest.fixture(params=["bpe", "unigram"])
def model_path(request, tmp_path):
    if request.param == "bpe":
        return tokenizer_path(jobs.PIECE_MODEL)
    return write_unigram_model(tmp_path / "unigram.model")


def test_encode_and_decode_match_sentencepiece(spark, model_path):
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    encoded_df = encode_pieces(
        with_conflicting_columns(create_documents_df(spark, ROWS)), model_path
    )
    decoded_df = decode_pieces(encoded_df, model_path, "decoded")
    rows = decoded_df.collect()
    assert len(rows) == len(ROWS)
    for row in rows:
        assert row.ids == processor.encode(row.text or "")
        assert row.decoded == processor.decode(row.ids)
    assert_extra_columns_preserved(decoded_df, "ids")


def test_decoding_arbitrary_ids_matches_sentencepiece(spark):
    path = tokenizer_path(jobs.PIECE_MODEL)
    rng = random.Random(1)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    id_lists = [
        [rng.randrange(3, rng.choice([300, 32_000])) for _ in range(9)]
        for _ in range(300)
    ]
    id_lists += [[1, 28705, 272, 2], [0, 272], [1, 2]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<long>")
    for ids, text in decode_pieces(df, path).collect():
        assert text == processor.decode(ids)


def test_decode_handles_null_and_unknown_ids(spark):
    id_lists = [None, [], [None], [-4], [10**6]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded_df = decode_pieces(df, tokenizer_path(jobs.PIECE_MODEL))
    assert [row.text for row in decoded_df.collect()] == ["", "", " ⁇ ", " ⁇ ", " ⁇ "]


def test_each_trie_node_is_scored_once(monkeypatch):
    lattice = Lattice({0: "a", 1: "b", 2: "ab"}, [-1.0, -1.0, -1.5], False)
    calls = []
    extend = lattice._extend_by_score
    monkeypatch.setattr(
        lattice, "_extend_by_score", lambda *a: calls.append(a) or extend(*a)
    )
    assert list(lattice.segment(["aa", "aab", "aaba", "ab"])) == [
        [0, 0],
        [0, 2],
        [0, 2, 0],
        [2],
    ]
    assert len(calls) == len({"a", "aa", "aab", "aaba", "ab"})


def test_rejects_model_with_pieces_spanning_words(spark, tmp_path):
    with pytest.raises(ValueError, match="not supported"):
        encode_pieces(
            create_documents_df(spark, []),
            write_unigram_model(tmp_path / "x.model", ["a▁b"]),
        )


def test_empty_input_returns_no_rows(spark, model_path):
    encoded_df = encode_pieces(create_documents_df(spark, []), model_path)
    assert decode_pieces(encoded_df, model_path).collect() == []


def test_job_round_trips_every_document(spark, sample_dir):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(jobs.PIECE_MODEL)
    )
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = (
        jobs.piece_round_trip(spark, sample_dir)
        .join(F.broadcast(docs), "doc_id")
        .collect()
    )
    assert len(rows) == docs.count()
    assert all(row.round_trip and row.ids == processor.encode(row.text) for row in rows)
