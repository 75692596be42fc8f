"""Tests that token counts match the tokenizer libraries regardless of how text is chunked."""

import random
from collections import Counter
from functools import cache

import pytest
import sentencepiece
import tokenizers

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    collect_multiset,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillsight.llm import jobs
from tillsight.llm.token_counts import count_tokens, count_tokens_with_overlap
from tillsight.llm.vocabularies import TokenizerFile, tokenizer_path

FRAGMENTS = [
    " ",
    "a",
    "ab",
    "=",
    "\n",
    "1",
    "𓀀",
    "漢",
    "é",
    "é",
    "▁",
    "<|endoftext|>",
    " the",
]


@cache
def library_counter(name):
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        )
        return lambda text: len(processor.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def generate_repeated_fragments(seed):
    rng = random.Random(seed)
    return "".join(
        rng.choice(FRAGMENTS) * rng.choice([1, 1, 2, 7, 60, 333]) for _ in range(40)
    )


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    rows = EDGE_CASE_ROWS + [
        (200 + seed, generate_repeated_fragments(seed)) for seed in range(60)
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    counts_df = count_tokens(
        docs, tokenizer_path(name), chunk_chars=151, overlap_chars=101
    )
    count = library_counter(name)
    assert collect_multiset(counts_df, "doc_id", "n_tokens") == Counter(
        (doc_id, count(text)) for doc_id, text in rows
    )
    assert_extra_columns_preserved(counts_df, "n_tokens")


def test_chunks_align_on_first_pass_for_prose_but_not_repeated_characters(spark):
    texts = [("prose", generate_text(0, 2000)), ("run", "a" * 3000)]
    tokenizer_file = TokenizerFile.read(spark, tokenizer_path(jobs.PIECE_MODEL))
    counts_df = count_tokens_with_overlap(
        spark.createDataFrame(texts, ["digest", "text"]), tokenizer_file, 151, 101
    )
    expected = library_counter(jobs.PIECE_MODEL)(texts[0][1])
    assert dict(counts_df.collect()) == {"prose": expected, "run": None}


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(
        create_documents_df(spark, []), tokenizer_path(jobs.PIECE_MODEL)
    ).isEmpty()


def test_job_counts_tokens_for_every_document(spark, sample_dir):
    count = library_counter(jobs.PIECE_MODEL)
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    expected = [
        (d.doc_id, len(d.text.encode()), n := count(d.text), n > 4096) for d in docs
    ]
    assert collect_multiset(jobs.token_counts(spark, sample_dir)) == Counter(expected)
