"""Packing of tokenised documents into training sequences with a consistent source mix.

Each source is a token queue scheduled by deficit round-robin. In each round, a queue is credited
with its share of one sequence, emits as many whole tokens as its credit allows, and carries the
deficit forward. The state after any number of rounds has a closed form, so each task can place its
documents from their queue positions alone, and deficits still carry across tasks.

The number of small sources is unbounded, so they are multiplexed into one shared queue. A second
round-robin fills it: each source emits a short run of tokens (a *turn*) whenever its cumulative
token count falls behind its share.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.arrays import (
    lengths_to_run_ids,
    pack_binary,
    concat_ranges,
    run_start_mask,
    run_lengths,
    run_sums,
    unpack_binary,
)
from tillsight.llm.batches import Kernel, computed, split_batches, text_or_empty
from tillsight.llm.joins import broadcast_if_small
from tillsight.llm.vocabularies import TokenizerFile
from tillsight.runtime import materialize_parquet

PLACEMENT_CHUNK_BYTES = 2**19
TOKENS_PER_BUCKET = 2**17
MAX_BUCKET_BITS = 20
MAX_DEDICATED_QUEUES = 128
# Maximum turn length in the shared queue, per sequence in a window.
SHARED_TURN_TOKENS = 64
TURN_SCHEMA = "start long, doc_tokens long, n_tokens long, due double, ids binary"
PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class DeficitRoundRobin:
    """Deficit round-robin over queues of ``sizes`` tokens, serving ``window_tokens`` per round.

    Each queue accrues its share of credit per unit of virtual time. When a queue is exhausted, its
    share of the window is redistributed proportionally, so virtual time advances faster.
    """

    def __init__(
        self, sizes: np.ndarray, shares: np.ndarray, window_tokens: int
    ) -> None:
        self.sizes = sizes
        self.shares = shares
        self.window = window_tokens
        finish_times = sizes / shares
        self._times = np.unique(np.append(finish_times, 0))[:-1]
        self._tokens = np.minimum(sizes, self._times[:, None] * shares).sum(axis=1)
        self._speeds = (shares * (finish_times > self._times[:, None])).sum(axis=1)

    def served(self, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens served from each queue before each of the given rounds."""
        n_tokens = rounds * self.window
        phase = np.searchsorted(self._tokens, n_tokens, side="right") - 1
        virtual_time = (
            self._times[phase] + (n_tokens - self._tokens[phase]) / self._speeds[phase]
        )
        return np.minimum(
            self.sizes, np.floor(virtual_time[:, None] * self.shares)
        ).astype(np.int64)

    def turns(
        self, queue_ids: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split spans of queued tokens into the turns that serve them.

        Returns each turn's span index, offset in the global token stream and length.
        """
        first_round = np.maximum(self._round_near(queue_ids, positions + 1) - 1, 0)
        n_rounds = self._round_near(queue_ids, positions + lengths) + 2 - first_round
        span_indices = lengths_to_run_ids(n_rounds)
        rounds = concat_ranges(first_round, n_rounds)
        served_before = self.served(rounds)
        served_after = self.served(rounds + 1)
        queue_index = np.arange(len(rounds)), queue_ids[span_indices]
        starts = np.maximum(served_before[queue_index], positions[span_indices])
        ends = np.minimum(
            served_after[queue_index], (positions + lengths)[span_indices]
        )
        is_earlier_queue = np.arange(len(self.sizes)) < queue_ids[span_indices, None]
        offsets = (
            np.where(is_earlier_queue, served_after, served_before).sum(axis=1)
            + starts
            - served_before[queue_index]
        )
        is_nonempty = ends > starts
        return (
            span_indices[is_nonempty],
            offsets[is_nonempty],
            (ends - starts)[is_nonempty],
        )

    def _round_near(self, queue_ids: np.ndarray, credit: np.ndarray) -> np.ndarray:
        virtual_time = credit / self.shares[queue_ids]
        phase = np.searchsorted(self._times, virtual_time, side="right") - 1
        n_tokens = (
            self._tokens[phase]
            + (virtual_time - self._times[phase]) * self._speeds[phase]
        )
        return (n_tokens // self.window).astype(np.int64)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    shares: Mapping[str, float] | None = None,
    sequences_per_window: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Tokenise documents and split them into pieces that fill every sequence except the last.

    Reads ``doc_id``, ``source`` and ``text``. Each document is encoded as its token ids followed by
    ``end_id``, and every token belongs to exactly one piece. A piece has ``doc_id``, ``source``,
    its ``start`` in the document, ``length``, ``doc_tokens``, ``sequence_id``, its ``offset`` in
    the sequence, and ``ids`` as little-endian uint32 values.

    ``shares`` sets a source's target fraction of each sequence until that source is exhausted.
    Unlisted sources split the remainder in proportion to size, so by default every sequence matches
    the corpus distribution. Those under 1/128 of the corpus, and the null source, accumulate credit
    for turns of at most 64 tokens, and so stay within about one turn of their target. Each source
    is shuffled using ``seed``. Increasing ``sequences_per_window`` enforces the mix only across
    that many sequences, which makes pieces proportionally longer.

    A null or empty text is encoded as just the end id, and a long text spans multiple sequences.
    Each row is packed independently, including duplicates and rows with null ids. Other columns are
    ignored, and empty input gives an empty result.
    """
    shares = dict(shares or {})
    window_tokens = sequence_length * sequences_per_window
    if (
        sum(shares.values()) > 1 + 1e-9
        or min(shares.values(), default=1) * window_tokens < 1
    ):
        raise ValueError(
            "shares must add up to 1 at most, and each be worth a token per window"
        )
    tokenizer_file = TokenizerFile.read(docs.sparkSession, tokenizer_path)
    id_dtype = np.dtype(
        "<u2" if max(tokenizer_file.open().size - 1, end_id) < 2**16 else "<u4"
    )
    encoded = materialize_parquet(
        _encode_documents(docs, tokenizer_file, end_id, id_dtype), "token-ids"
    )
    queue_id, scheduler, n_shared_sources = _assign_queues(
        encoded, shares, window_tokens
    )
    rows = encoded.withColumns(
        {
            "queue": queue_id,
            "draw": F.xxhash64(F.lit(seed), "doc_id", "n_tokens"),
            "start": F.lit(0).cast("long"),
            "doc_tokens": F.col("n_tokens"),
        }
    )
    if n_shared_sources > 1:
        shared_queue_id = len(scheduler.sizes) - 1
        max_turn_tokens = SHARED_TURN_TOKENS * sequences_per_window
        is_shared = F.col("queue") == shared_queue_id
        turns = _split_into_turns(
            rows.filter(is_shared),
            int(scheduler.sizes[shared_queue_id]),
            max_turn_tokens,
            id_dtype,
        )
        rows = rows.filter(~is_shared).unionByName(
            turns.withColumn("queue", F.lit(shared_queue_id))
        )
    queued = _with_queue_positions(rows, int(scheduler.sizes.sum()))

    def assign_to_sequences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "ids", PLACEMENT_CHUNK_BYTES):
            yield _pieces(chunk, scheduler, sequence_length, id_dtype)

    return queued.mapInArrow(
        assign_to_sequences, f"doc_id long, source string, {PIECE_SCHEMA}"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``n_tokens`` and ``ids``.

    ``ids`` uses the same encoding as the pieces. A short sequence is padded with ``pad_id``, unless
    its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("offset", "ids")))["ids"].alias("parts"),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    ids = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return sequences.select(
        "sequence_id", "n_tokens", F.concat(ids, padding).alias("ids")
    )


def _encode_documents(
    docs: DataFrame, tokenizer_file: TokenizerFile, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    def make_encoder() -> Kernel:
        encode = tokenizer_file.open().encoder()

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            lengths = ids.value_lengths().to_numpy()
            flat_ids = ids.flatten().to_numpy().astype(id_dtype)
            return pack_binary(
                np.insert(flat_ids, np.cumsum(lengths), end_id), lengths + 1
            )

        return encode_batch

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        computed(text_or_empty(), make_encoder, "binary").alias("ids"),
    ).withColumn("n_tokens", (F.octet_length("ids") / id_dtype.itemsize).cast("long"))


def _assign_queues(
    encoded: DataFrame, shares: dict[str, float], window_tokens: int
) -> tuple[Column, DeficitRoundRobin, int]:
    """Return the queue id column, the scheduler and the number of sources sharing the last queue."""
    source_sizes = encoded.groupBy("source").agg(F.sum("n_tokens").alias("size"))
    total_tokens, n_sources = source_sizes.agg(
        F.coalesce(F.sum("size"), F.lit(0)), F.count("*")
    ).first()
    is_large = F.col("size") * MAX_DEDICATED_QUEUES >= total_tokens
    has_dedicated_queue = F.col("source").isNotNull() & (
        is_large | F.col("source").isin(list(shares))
    )
    dedicated_sources = sorted(source_sizes.filter(has_dedicated_queue).collect())
    sizes = np.array(
        [
            *(row.size for row in dedicated_sources),
            total_tokens - sum(row.size for row in dedicated_sources),
        ],
        np.int64,
    )
    requested_shares = np.array(
        [*(shares.get(row.source, 0.0) for row in dedicated_sources), 0.0]
    )
    default_shares = (
        (1 - requested_shares.sum())
        * sizes
        / max(sizes[requested_shares == 0].sum(), 1)
    )
    target_shares = np.where(
        requested_shares > 0,
        requested_shares,
        np.maximum(default_shares, 1 / window_tokens),
    )

    source_names = F.lit([row.source for row in dedicated_sources]).cast(
        "array<string>"
    )
    position = F.array_position(source_names, F.col("source"))
    queue_id = F.when(position > 0, position - 1).otherwise(len(dedicated_sources))
    return (
        queue_id,
        DeficitRoundRobin(sizes, target_shares, window_tokens),
        n_sources - len(dedicated_sources),
    )


def _split_into_turns(
    docs: DataFrame, total_tokens: int, max_turn_tokens: int, id_dtype: np.dtype
) -> DataFrame:
    """Split documents into turns of at most ``max_turn_tokens``, with ``draw`` encoding the due time.

    Each source accrues credit for all its tokens between virtual times 0 and 1. A turn is due once
    the source's deficit covers a fraction of its length. The fraction varies by source, as jitter
    that keeps equally sized sources from all being scheduled at once.
    """

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "ids", PLACEMENT_CHUNK_BYTES):
            ids, doc_tokens = unpack_binary(chunk["ids"], id_dtype)
            n_turns = (doc_tokens + max_turn_tokens - 1) // max_turn_tokens
            doc_indices = lengths_to_run_ids(n_turns)
            starts = max_turn_tokens * concat_ranges(np.zeros_like(n_turns), n_turns)
            lengths = np.minimum(doc_tokens[doc_indices] - starts, max_turn_tokens)
            jitter = chunk["queue"].to_numpy()[doc_indices] % 2**32 / 2**32
            required_credit = (
                chunk["position"].to_numpy()[doc_indices] + starts + jitter * lengths
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "source": chunk["source"].take(doc_indices),
                    "start": starts,
                    "doc_tokens": doc_tokens[doc_indices],
                    "n_tokens": lengths,
                    "due": required_credit
                    / chunk["queue_size"].to_numpy()[doc_indices],
                    "ids": pack_binary(ids, lengths),
                }
            )

    queued_by_source = _with_queue_positions(
        docs.withColumn("queue", F.xxhash64("source")), total_tokens
    )
    turns = queued_by_source.mapInArrow(
        split_documents, f"doc_id long, source string, {TURN_SCHEMA}"
    )
    sort_key = ((F.col("due") - 0.5) * 2.0**64).cast("long")
    return materialize_parquet(
        turns.withColumn("draw", sort_key).drop("due"), "shared-turns"
    )


def _with_queue_positions(df: DataFrame, total_tokens: int) -> DataFrame:
    """Add ``position``, each row's token offset in its queue ordered by ``draw``, and ``queue_size``.

    The prefix sum is computed within buckets of the shuffled order and then across buckets, so even
    the largest source is distributed across all tasks.
    """
    bucket_bits = min(
        max((total_tokens // TOKENS_PER_BUCKET).bit_length(), 1), MAX_BUCKET_BITS
    )
    df = df.withColumn("bucket", F.shiftright("draw", 64 - bucket_bits))
    buckets = df.groupBy("queue", "bucket").agg(F.sum("n_tokens").alias("size"))
    bucket_offset = F.sum("size").over(
        Window.partitionBy("queue").orderBy("bucket")
    ) - F.col("size")
    queue_size = F.sum("size").over(Window.partitionBy("queue"))
    buckets = buckets.select(
        "queue", "bucket", bucket_offset.alias("ahead"), queue_size.alias("queue_size")
    )
    buckets = materialize_parquet(buckets, "queue-buckets")
    bucket_window = (
        Window.partitionBy("queue", "bucket")
        .orderBy("draw", "doc_id", "source", "ids")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    position = (
        F.col("ahead") + F.sum("n_tokens").over(bucket_window) - F.col("n_tokens")
    )
    columns = ["doc_id", "source", "start", "doc_tokens", "queue", "queue_size", "ids"]
    return df.join(broadcast_if_small(buckets), ["queue", "bucket"]).select(
        *columns, position.alias("position")
    )


def _pieces(
    docs: pa.RecordBatch, scheduler: DeficitRoundRobin, size: int, id_dtype: np.dtype
) -> pa.RecordBatch:
    """Merge each document's contiguous turns, then split them at sequence boundaries."""
    ids, n_tokens = unpack_binary(docs["ids"], id_dtype)
    doc_indices, offsets, lengths = scheduler.turns(
        docs["queue"].to_numpy(), docs["position"].to_numpy(), n_tokens
    )
    is_run_start = run_start_mask(doc_indices, offsets + lengths - np.cumsum(lengths))
    doc_indices = doc_indices[is_run_start]
    offsets = offsets[is_run_start]
    lengths = run_sums(lengths, run_lengths(is_run_start))

    n_pieces = (offsets + lengths - 1) // size - offsets // size + 1
    run_ids = lengths_to_run_ids(n_pieces)
    sequence_ids = concat_ranges(offsets // size, n_pieces)
    starts = np.maximum(offsets[run_ids], sequence_ids * size)
    lengths = (
        np.minimum((offsets + lengths)[run_ids], (sequence_ids + 1) * size) - starts
    )
    doc_indices = doc_indices[run_ids]
    doc_offsets = np.cumsum(n_tokens) - n_tokens - docs["start"].to_numpy()
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "source": docs["source"].take(doc_indices),
            "start": np.cumsum(lengths) - lengths - doc_offsets[doc_indices],
            "length": lengths,
            "doc_tokens": docs["doc_tokens"].take(doc_indices),
            "sequence_id": sequence_ids,
            "offset": starts - sequence_ids * size,
            "ids": pack_binary(ids.astype("<u4"), lengths),
        }
    )
