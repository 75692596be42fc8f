"""Tests that operators use bounded worker memory and are safe under task retries."""

from functools import cache
from pathlib import Path

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    generate_text,
)
from tests.llm.test_packing import encode_document, pack
from tillsight.llm import jobs, vocabularies
from tillsight.llm.batches import BATCH_BYTES, computed
from tillsight.llm.near_duplicates import group_near_duplicates
from tillsight.llm.vocabularies import JsonTokenizer, CachedWordEncoder, tokenizer_path
from tillsight.llm.words import Words

PIECES = [*"aJIΣé.,'s~ \n\v\x1c\xa0̌̇", "<|endoftext|>", "<|ENDOFTEXT|>", "The"]


@cache
def word_encoder():
    return JsonTokenizer(
        Path(tokenizer_path(jobs.PACKING_TOKENIZER)).read_bytes()
    ).encoder()


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(PIECES)).map("".join) | st.text(), min_size=1))
def test_cached_word_encoding_matches_full_text_encoding(texts):
    assert word_encoder()(pa.array(texts)).to_pylist() == [
        encode_document(text)[:-1] for text in texts
    ]


def test_full_cache_evicts_and_reencodes_words(monkeypatch):
    def encode(words):
        miss_counts.append(len(words))
        return pa.array(
            [list(word.as_py().encode()) for word in words], pa.list_(pa.int32())
        )

    miss_counts = []
    encoder = CachedWordEncoder()
    text = generate_text(0, 300)
    for limit in (10**6, 10**6, 1000):
        monkeypatch.setattr(vocabularies, "MAX_REMEMBERED_BYTES", limit)
        (ids,) = encoder.spell(Words.of(pa.array([text])), encode).to_pylist()
        assert bytes(ids).decode() == text.replace(" ", "")
    assert (
        len(set(text.split())) == miss_counts[0] > miss_counts[2] > miss_counts[1] == 0
    )


def test_python_worker_batch_size_is_bounded(spark):
    def get_batch_bytes(texts):
        return pa.repeat(texts.nbytes, len(texts))

    texts_df = spark.range(2000, numPartitions=1).select(
        F.rpad("id", 10_000, "x").alias("text")
    )
    sizes_df = texts_df.select(
        computed(F.col("text"), lambda: get_batch_bytes, "long", limit=2**30)
    )
    assert max(sizes_df.collect())[0] < 1.1 * BATCH_BYTES


def test_task_retries_do_not_change_results(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    baseline_df = create_documents_df(
        spark,
        EDGE_CASE_ROWS
        + [(n, f"{generate_text(n % 5, 60)} {n}") for n in range(200, 240)],
    )
    flaky_df = baseline_df.mapInArrow(fail_first_attempt, baseline_df.schema)
    for operator in (group_near_duplicates, pack):
        assert collect_multiset(operator(flaky_df)) == collect_multiset(
            operator(baseline_df)
        )
