"""Exact token counts, with large documents distributed across tasks.

A large text is split into overlapping chunks that are encoded independently. Tokens near a chunk
boundary may be wrong, so adjacent chunks are merged at an anchor token that both have at the same
offset, which guarantees that they agree from there on (see ``TokensWithOffsets``). If an overlap
has no anchor, e.g. inside a long run of one letter, the text is retried with larger overlaps,
eventually as a single chunk.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.arrays import to_python_list
from tillsight.llm.batches import (
    Kernel,
    computed,
    split_batches,
    unique_column_name,
    text_or_empty,
)
from tillsight.llm.vocabularies import TokensWithOffsets, TokenizerFile
from tillsight.runtime import materialize_parquet

OVERLAP_GROWTH_FACTOR = 8
# Characters this close to a chunk boundary may be part of a special token or normalised sequence.
EDGE_CHARS = 32
MAX_OVERLAP_CHARS = 2**30 - 1


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens the tokenizer produces for the full ``text``.

    No BOS, EOS or other special tokens are added. Texts larger than ``chunk_chars`` bytes are
    deduplicated and counted in chunks; chunk size and overlap do not affect the result.

    Null or empty text has 0 tokens. All rows, including duplicates, and all columns are preserved,
    except that an existing ``n_tokens`` is replaced. Empty input returns an empty DataFrame.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    tokenizer_file = TokenizerFile.read(docs.sparkSession, tokenizer_path)

    def make_count_kernel() -> Kernel:
        encode = tokenizer_file.open().encoder()
        return lambda texts: encode(texts).value_lengths().cast(pa.int64())

    docs = docs.drop("n_tokens")
    is_large = F.octet_length(text_or_empty()) > chunk_chars
    small_docs = docs.filter(~is_large).withColumn(
        "n_tokens", computed(text_or_empty(), make_count_kernel, "long")
    )

    digest_col = unique_column_name(docs, "digest")
    large_docs = docs.filter(is_large).withColumn(
        digest_col, F.sha2(text_or_empty(), 256)
    )
    texts = large_docs.select(
        F.col(digest_col).alias("digest"), text_or_empty()
    ).dropDuplicates(["digest"])
    counts = _count_in_chunks(texts, tokenizer_file, chunk_chars, overlap_chars).toDF(
        digest_col, "n_tokens"
    )
    return small_docs.unionByName(large_docs.join(counts, digest_col).drop(digest_col))


def _count_in_chunks(
    texts: DataFrame, tokenizer_file: TokenizerFile, stride: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` per ``digest``, retrying unaligned texts with larger overlaps."""
    results = []
    while True:
        counts = materialize_parquet(
            count_tokens_with_overlap(
                texts, tokenizer_file, max(stride, overlap), overlap
            ),
            "token-counts",
        )
        results.append(counts.filter(F.col("n_tokens").isNotNull()))
        unaligned = counts.filter(F.col("n_tokens").isNull())
        if unaligned.isEmpty():
            return reduce(DataFrame.unionByName, results)
        texts = materialize_parquet(
            texts.join(unaligned, "digest", "left_semi"), "unaligned-texts"
        )
        overlap = min(overlap * OVERLAP_GROWTH_FACTOR, MAX_OVERLAP_CHARS)


def count_tokens_with_overlap(
    texts: DataFrame, tokenizer_file: TokenizerFile, stride: int, overlap: int
) -> DataFrame:
    """Count the tokens in ``text`` for each ``digest`` using a fixed overlap.

    ``n_tokens`` is null if any two adjacent chunks fail to align.
    """

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_file.open()
        for batch in split_batches(batches, "chunk"):
            encodings = [
                tokenizer.locate(chunk) for chunk in to_python_list(batch["chunk"])
            ]
            key_list_type = pa.list_(pa.int64())
            yield pa.record_batch(
                {
                    "digest": batch["digest"],
                    "number": batch["number"],
                    "n_tokens": np.array([len(tokens.ids) for tokens in encodings]),
                    "head": pa.array(
                        [
                            _encode_overlap_tokens(tokens, 0, overlap)
                            for tokens in encodings
                        ],
                        key_list_type,
                    ),
                    "tail": pa.array(
                        [
                            _encode_overlap_tokens(tokens, stride, overlap)
                            for tokens in encodings
                        ],
                        key_list_type,
                    ),
                }
            )

    # A regex scans the text only once, unlike one substring call per chunk.
    chunk_pattern = f"(?s)(?=(.{{1,{stride + overlap}}}+)).{{1,{stride}}}+"
    exploded_chunks = F.posexplode(
        F.regexp_extract_all("text", F.lit(chunk_pattern))
    ).alias("number", "chunk")
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (
        texts.select("digest", exploded_chunks)
        .filter((F.col("number") == 0) | (F.length("chunk") > overlap))
        .repartition(n_partitions, "digest", "number")
        .mapInArrow(
            encode_chunks,
            "digest string, number int, n_tokens long, head array<long>, tail array<long>",
        )
        .withColumn(
            "next", F.lead("head").over(Window.partitionBy("digest").orderBy("number"))
        )
    )
    anchor = F.get(F.array_remove(F.array_intersect("tail", "next"), -1), 0)
    duplicate_count = (
        F.size("tail")
        - F.array_position("tail", anchor)
        + F.array_position("next", anchor)
    )
    net_count = F.col("n_tokens") - F.when(F.col("next").isNull(), 0).otherwise(
        duplicate_count
    )
    return (
        chunks.select("digest", net_count.alias("own"))
        .groupBy("digest")
        .agg(F.when(F.count("own") == F.count("*"), F.sum("own")).alias("n_tokens"))
    )


def _encode_overlap_tokens(
    tokens: TokensWithOffsets, start: int, overlap: int
) -> np.ndarray:
    """Pack each overlap token's offset, id and length into a key, or -1 if not a safe anchor."""
    offsets = tokens.starts - start
    token_keys = (
        offsets << 32 | tokens.ids << 8 | np.minimum(tokens.ends - tokens.starts, 255)
    )
    is_anchor = (
        tokens.decisive
        & (offsets >= EDGE_CHARS)
        & (tokens.ends - start <= overlap - EDGE_CHARS)
    )
    return np.where(is_anchor, token_keys, -1)[
        offsets >= 0 if start else offsets < overlap
    ]
