"""An n-gram language model whose counts are stored in a log-frequency Bloom filter.

Each text is tokenised into ASCII-lowercased words followed by an end token. All n-grams in the
training data are counted, without pruning. The filter is built in shards of bounded size. Each
shard also stores exact unigram counts, which provide a baseline score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillsight.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    lookup_sorted,
    run_start_mask,
    run_lengths,
    run_sums,
    unpack_binary,
)
from tillsight.llm.batches import (
    computed,
    limit_arrow_batch_size,
    to_struct_array,
    split_batches,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from tillsight.llm.bloom import build_filter, lookup_levels, dequantise_counts
from tillsight.llm.joins import broadcast_if_small
from tillsight.llm.words import Words, ngrams, pad_sequences
from tillsight.runtime import materialize_parquet

END_TOKEN_HASH = np.uint64(1)
KEYS_PER_PARTIAL_COUNT = 2_000_000
# Score in small chunks to leave worker memory for the Bloom filter.
SCORING_CHUNK_BYTES = 2**19
MAX_BROADCAST_BYTES = 256 * 2**20
BLOCK_BYTES = 4 * 2**20
# Per-row overhead, which also bounds the size of a block of empty texts.
ROW_BYTES = 32
# Maximum interpolation weight of an n-gram order, and the context count that yields half of it.
MAX_ORDER_WEIGHT = 0.5
HALF_WEIGHT_COUNT = 50.0
STORED_ARRAYS = ("filter", "tokens", "counts")
LOOKUP_SCHEMA = "block long, shard long, n_keys long, keys binary"
SCORE_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


@dataclass(frozen=True)
class ModelStats:
    """A model's n-gram ``order``, shard count and training corpus statistics."""

    order: int
    shards: int
    texts: int
    tokens: int
    distinct_tokens: int


@dataclass(frozen=True)
class NgramModel:
    """A fitted model. Each row of ``shards`` holds a ``filter``, ``tokens`` and their ``counts``."""

    shards: DataFrame
    totals: ModelStats


def fit_ngram_model(
    train_df: DataFrame, order: int = 2, text_bytes_per_shard: int = 2**21
) -> NgramModel:
    """Fit a model on all n-grams up to ``order`` in ``text``, treating null texts as empty."""
    if order < 1:
        raise ValueError("order must be at least 1")
    limit_arrow_batch_size(train_df.sparkSession)
    texts = train_df.select(text_or_empty())
    n_texts, text_bytes = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_shards = math.ceil(((text_bytes or 0) + 1) / text_bytes_per_shard)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_buffer = []
        for chunk in split_batches(batches):
            key_buffer.append(_ngram_keys(chunk["text"], order)[0])
            if sum(map(len, key_buffer)) >= KEYS_PER_PARTIAL_COUNT:
                yield _count_keys_by_shard(np.concatenate(key_buffer), n_shards)
                key_buffer = []
        if key_buffer:
            yield _count_keys_by_shard(np.concatenate(key_buffer), n_shards)

    shards = (
        texts.mapInArrow(count_ngrams, "shard long, keys binary, counts binary")
        .groupBy("shard")
        .applyInArrow(
            _build_shard,
            "shard long, filter binary, tokens binary, counts binary, "
            "filter_size long, n_distinct long, n_tokens long",
        )
    )
    shards = materialize_parquet(shards, "ngram-filter")
    n_tokens, n_distinct = shards.agg(F.sum("n_tokens"), F.sum("n_distinct")).first()
    return NgramModel(
        shards, ModelStats(order, n_shards, n_texts, n_tokens or 0, n_distinct or 0)
    )


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``score``, the log10 probability of each full ``text``, and supporting metrics.

    The metrics are ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and
    ``base_score``, computed from exact unigram counts with add-one smoothing. The model interpolates
    its n-gram orders, giving each more weight when its context is more frequent. Models of up to
    ``max_broadcast_bytes`` are broadcast. Otherwise, texts are partitioned into blocks of about
    ``block_bytes`` and their n-grams are shuffled to the shards. Both paths give the same results.

    A null or empty text is scored as just the end token. All rows are preserved, including
    duplicates, as are all columns whose names differ from the added ones. Empty input gives an
    empty result, and a model fitted on no texts scores everything 0.
    """
    model_bytes = model.shards.agg(
        F.sum(8 * F.col("filter_size") + 16 * F.col("n_distinct"))
    ).first()[0]
    if (model_bytes or 0) + 16 * model.totals.shards <= max_broadcast_bytes:
        return _score_with_broadcast(docs, model)
    return _score_with_shuffle(docs, model, block_bytes)


def _score_with_broadcast(docs: DataFrame, model: NgramModel) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(_collect_model(model))
    stats = model.totals

    def score_batch(texts: pa.Array) -> pa.StructArray:
        filter_words, offsets, sizes, tokens, counts = broadcast_model.value
        keys, lengths = _ngram_keys(texts, stats.order)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        shard_ids = _get_shard_ids(unique_keys, stats.shards)
        levels = lookup_levels(
            filter_words, unique_keys, offsets[shard_ids], sizes[shard_ids]
        )
        return _scores(
            _encode_lookup_results(unique_keys, levels, tokens, counts)[inverse],
            lengths,
            stats,
        )

    scores = computed(
        text_or_empty(), lambda: score_batch, SCORE_SCHEMA, SCORING_CHUNK_BYTES
    )
    return with_struct_fields(docs, scores)


def _score_with_shuffle(
    docs: DataFrame, model: NgramModel, block_bytes: int
) -> DataFrame:
    """Score texts in hash-partitioned blocks, looking up each block's n-grams in the shards.

    Keys are deduplicated, so each is shuffled once per block regardless of its frequency. Shards
    are range-partitioned by key, so a block's lookup results, sorted by shard, align with its
    sorted keys and do not need to include them.
    """
    stats = model.totals

    def build_requests(block: pa.Table) -> pa.Table:
        keys = np.sort(_ngram_keys(block["text"].combine_chunks(), stats.order)[0])
        keys = keys[run_start_mask(keys)]
        shard_ids, lengths = np.unique(
            _get_shard_ids(keys, stats.shards), return_counts=True
        )
        routing_columns = {
            "block": pa.repeat(block["block"][0], len(shard_ids)),
            "shard": shard_ids,
        }
        return pa.table(
            {**routing_columns, "n_keys": lengths, "keys": pack_binary(keys, lengths)}
        )

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        keys, lengths = _ngram_keys(block["text"].combine_chunks(), stats.order)
        results = unpack_binary(block_responses.sort_by("shard")["answers"], np.int64)[
            0
        ]
        inverse = np.unique(keys, return_inverse=True)[1]
        return pa.table(
            {"row": block["row"], "scores": _scores(results[inverse], lengths, stats)}
        )

    row_id_col = unique_column_name(docs, "row")
    scores_col = unique_column_name(docs, "scores")
    docs = materialize_parquet(
        docs.withColumn(row_id_col, F.monotonically_increasing_id()), "numbered-texts"
    )
    texts = docs.select(F.col(row_id_col).alias("row"), text_or_empty())
    total_bytes = texts.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
    texts = texts.withColumn(
        "block", F.pmod(F.xxhash64("row"), math.ceil(total_bytes / block_bytes))
    )
    requests = texts.groupBy("block").applyInArrow(build_requests, LOOKUP_SCHEMA)
    responses = _lookup_in_shards(
        materialize_parquet(requests, "ngrams"), model, block_bytes
    )
    cogrouped = texts.groupBy("block").cogroup(responses.groupBy("block"))
    scores = cogrouped.applyInArrow(
        score_block, f"row long, scores struct<{SCORE_SCHEMA}>"
    ).toDF(row_id_col, scores_col)
    return with_struct_fields(docs.join(scores, row_id_col), F.col(scores_col)).drop(
        row_id_col, scores_col
    )


def _lookup_in_shards(
    requests: DataFrame, model: NgramModel, group_bytes: int
) -> DataFrame:
    """Look up ``keys`` and return ``answers``. Hot shards are salted and replicated to limit skew."""

    def lookup_keys(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
        keys, lengths = unpack_binary(shard_requests["keys"], np.uint64)
        keys, inverse = np.unique(keys, return_inverse=True)
        filter_words, tokens, counts = (
            unpack_binary(shard[c], np.uint64)[0] for c in STORED_ARRAYS
        )
        offsets = np.zeros(len(keys), np.int64)
        sizes = np.full(len(keys), len(filter_words))
        levels = lookup_levels(
            np.append(filter_words, np.uint64(0)), keys, offsets, sizes
        )
        results = pack_binary(
            _encode_lookup_results(keys, levels, tokens, counts)[inverse], lengths
        )
        return shard_requests.select(["block", "shard"]).append_column(
            "answers", results
        )

    required_salts = F.ceil(F.sum(8 * F.col("n_keys") + ROW_BYTES) / group_bytes).alias(
        "parts"
    )
    hot_shards = (
        requests.groupBy("shard").agg(required_salts).filter(F.col("parts") > 1)
    )
    hot_shards = broadcast_if_small(materialize_parquet(hot_shards, "crowded-shards"))
    n_salts = F.coalesce("parts", F.lit(1))

    def group_by_salted_shard(df: DataFrame, salt: Column) -> GroupedData:
        salted = df.join(hot_shards, "shard", "left").withColumn("part", salt)
        return salted.drop("parts").groupBy("shard", "part")

    grouped_requests = group_by_salted_shard(requests, F.pmod("block", n_salts))
    shard_replicas = group_by_salted_shard(
        model.shards, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return grouped_requests.cogroup(shard_replicas).applyInArrow(
        lookup_keys, "block long, shard long, answers binary"
    )


def _ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the n-grams ending at each token, and the token count of each text.

    The lowest bit of a hash is set for unigrams.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    ngram_hashes = [
        ngrams(*pad_sequences(hashes, words.lengths, n, 1, END_TOKEN_HASH), n + 1)[0]
        for n in range(order)
    ]
    keys = np.stack(ngram_hashes, axis=1) & ~np.uint64(1)
    keys[:, 0] |= np.uint64(1)
    return keys.ravel(), words.lengths + 1


def _get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition keys so that the shards' sorted tokens concatenate into one sorted array."""
    return (keys >> np.uint64(33)).astype(np.int64) * n_shards >> 31


def _count_keys_by_shard(keys: np.ndarray, n_shards: int) -> pa.RecordBatch:
    keys.sort()
    is_run_start = run_start_mask(keys)
    keys = keys[is_run_start]
    counts = run_lengths(is_run_start).astype(np.uint32)
    shard_ids, lengths = np.unique(_get_shard_ids(keys, n_shards), return_counts=True)
    return pa.record_batch(
        {
            "shard": shard_ids,
            "keys": pack_binary(keys, lengths),
            "counts": pack_binary(counts, lengths),
        }
    )


def _build_shard(tallies: pa.Table) -> pa.Table:
    keys, inverse = np.unique(
        unpack_binary(tallies["keys"], np.uint64)[0], return_inverse=True
    )
    counts = np.bincount(
        inverse, unpack_binary(tallies["counts"], np.uint32)[0]
    ).astype(np.int64)
    filter_words = build_filter(keys, counts)
    is_unigram = keys & np.uint64(1) == 1
    return pa.table(
        {
            "shard": tallies["shard"][:1],
            "filter": [filter_words.tobytes()],
            "tokens": [keys[is_unigram].tobytes()],
            "counts": [counts[is_unigram].tobytes()],
            "filter_size": [len(filter_words)],
            "n_distinct": [is_unigram.sum()],
            "n_tokens": [counts[is_unigram].sum()],
        }
    )


def _collect_model(model: NgramModel) -> tuple[np.ndarray, ...]:
    """Collect the full filter, shard offsets and sizes, tokens and token counts to the driver."""
    sizes, n_distinct = np.zeros((2, model.totals.shards), np.int64)
    for row in model.shards.select("shard", "filter_size", "n_distinct").collect():
        sizes[row.shard], n_distinct[row.shard] = row.filter_size, row.n_distinct
    filter_offsets = lengths_to_offsets(np.maximum(sizes, 1))
    token_offsets = lengths_to_offsets(n_distinct)
    filter_words = np.zeros(filter_offsets[-1], np.uint64)
    tokens = np.empty(token_offsets[-1], np.uint64)
    counts = np.empty(token_offsets[-1], np.min_scalar_type(model.totals.tokens))
    for shard_id, *buffers in model.shards.select(
        "shard", *STORED_ARRAYS
    ).toLocalIterator():
        for target, offsets, buffer in zip(
            (filter_words, tokens, counts),
            (filter_offsets, token_offsets, token_offsets),
            buffers,
        ):
            target[offsets[shard_id] : offsets[shard_id + 1]] = np.frombuffer(
                buffer, np.uint64
            )
    return filter_words, filter_offsets, sizes, tokens, counts


def _encode_lookup_results(
    keys: np.ndarray, levels: np.ndarray, tokens: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Pack each key's level into the low byte and any exact unigram count into the higher bits."""
    unigram_indices = np.flatnonzero(keys & np.uint64(1))
    token_indices = lookup_sorted(tokens, keys[unigram_indices])
    levels[unigram_indices[token_indices >= 0]] |= (
        counts[token_indices[token_indices >= 0]].astype(np.int64) << 8
    )
    return levels


def _scores(
    lookup_results: np.ndarray, lengths: np.ndarray, stats: ModelStats
) -> pa.StructArray:
    lookup_results = lookup_results.reshape(-1, stats.order).T
    exact_counts = lookup_results[0] >> 8
    approx_counts = dequantise_counts(lookup_results & 255)
    smoothed_total = stats.tokens + stats.distinct_tokens + 1
    ngram_count = np.minimum(approx_counts[0], stats.tokens)
    probability = (ngram_count + 1) / smoothed_total
    for next_order_count in approx_counts[1:]:
        context_count = np.roll(ngram_count, 1)
        context_count[lengths_to_offsets(lengths)[:-1]] = stats.texts
        # An n-gram cannot occur more often than its prefix or suffix, so capping its count
        # removes many Bloom filter false positives.
        ngram_count = np.minimum(
            next_order_count, np.minimum(context_count, ngram_count)
        )
        weight_per_count = MAX_ORDER_WEIGHT / (context_count + HALF_WEIGHT_COUNT)
        probability += weight_per_count * (ngram_count - context_count * probability)
    return to_struct_array(
        n_tokens=lengths,
        n_known=run_sums(exact_counts > 0, lengths),
        train_tokens=np.full(len(lengths), stats.tokens),
        base_score=run_sums(np.log10((exact_counts + 1) / smoothed_total), lengths),
        score=run_sums(np.log10(probability), lengths),
    )
