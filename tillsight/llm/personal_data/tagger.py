"""Tagger training and sliding-window inference over full texts."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
    run_lengths,
)
from tillsight.llm.batches import text_or_empty
from tillsight.llm.personal_data.network import (
    BEYOND,
    OUTSIDE_TAG,
    Network,
    encode_characters,
)
from tillsight.llm.personal_data.patterns import KINDS, Span
from tillsight.llm.sampling import hash_sample
from tillsight.runtime import materialize_parquet

WINDOW = 384
OVERLAP = 64
WINDOWS_PER_STEP = 768
TRAINING_WINDOW = 80
TRAINING_BATCH = 48
EXAMPLE_CHARACTERS = 2048
GAP_BETWEEN_EXAMPLES = 8


def train_tagger(
    labelled: DataFrame, max_examples: int = 8000, steps: int = 900, seed: int = 0
) -> Network | None:
    """Train the network on rows of ``text`` and ``spans`` (``kind``, ``start`` and ``end``).

    Texts are split into examples of 2,048 characters, and at most ``max_examples`` are sampled by
    hash. Null ``spans`` are treated as empty, and unknown kinds are ignored. Returns None if there
    is no text, in which case detection uses only the regex patterns.
    """
    chunk_starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(EXAMPLE_CHARACTERS))
    chunk_start = F.col("first")
    chunk_end = F.col("first") + EXAMPLE_CHARACTERS
    examples = (
        labelled.select(text_or_empty(), "spans")
        .filter(F.col("text") != "")
        .withColumn("first", F.explode(chunk_starts))
        .select(
            F.substring("text", chunk_start + 1, EXAMPLE_CHARACTERS).alias("text"),
            chunk_start,
            F.filter(
                "spans", lambda s: (s["start"] < chunk_end) & (s["end"] > chunk_start)
            ).alias("spans"),
        )
    )
    rows = hash_sample(
        materialize_parquet(examples, "labelled-spans"), max_examples, "text", "spans"
    ).collect()
    if not rows:
        return None

    codes, offsets = _encode_with_padding(
        [row.text for row in rows], GAP_BETWEEN_EXAMPLES, TRAINING_WINDOW
    )
    tags = np.full(len(codes), OUTSIDE_TAG, np.int8)
    for offset, row in zip(offsets, rows):
        row_tags = tags[offset : offset + len(row.text)]
        for span in (span for span in row.spans or [] if span.kind in KINDS):
            start = span.start - row.first
            inside_tag = 2 * KINDS.index(span.kind) + 2
            row_tags[max(start, 0) : span.end - row.first] = inside_tag
            row_tags[max(start, 0)] = inside_tag - 1

    rng = np.random.default_rng(seed)
    network = Network.untrained(len(KINDS), rng)
    network.train(_sample_windows(codes, tags, rng), steps)
    return network


def predict_spans(network: Network, texts: list[str]) -> list[list[Span]]:
    """Return the spans that the network predicts for each text, without truncating the input."""
    stride, margin = WINDOW - OVERLAP, OVERLAP // 2
    lengths = np.array([len(text) for text in texts])
    window_counts = np.maximum(
        -(-(lengths + 2 * GAP_BETWEEN_EXAMPLES - OVERLAP) // stride), 1
    )
    padding = window_counts * stride + OVERLAP - lengths
    codes, offsets = _encode_with_padding(texts, padding, margin)
    window_starts = np.repeat(offsets - GAP_BETWEEN_EXAMPLES, window_counts)
    window_starts += concat_ranges(np.zeros_like(window_counts), window_counts) * stride

    windows = sliding_window_view(codes, WINDOW)
    batches = np.array_split(window_starts, -(-len(window_starts) // WINDOWS_PER_STEP))
    paths = np.concatenate([network.decode(windows[batch].T).T for batch in batches])
    starts, ends = reconcile_windows(paths, lengths_to_run_ids(window_counts))
    tags = np.full(len(codes), OUTSIDE_TAG, np.int8)
    for row in np.flatnonzero(paths.any(axis=1)):
        tags[window_starts[row] :][starts[row] : ends[row]] = paths[
            row, starts[row] : ends[row]
        ]

    positions = np.flatnonzero(tags)
    kinds = (tags[positions] - 1) // 2
    is_span_start = run_start_mask(kinds, positions - np.arange(len(positions))) | (
        tags[positions] % 2 == 1
    )
    spans = [[] for _ in texts]
    for pos, kind, length in zip(
        positions[is_span_start], kinds[is_span_start], run_lengths(is_span_start)
    ):
        row = np.searchsorted(offsets - GAP_BETWEEN_EXAMPLES, pos, side="right") - 1
        start, end = np.clip(
            [pos, pos + length] - offsets[row], 0, lengths[row]
        ).tolist()
        if start < end:
            spans[row].append((KINDS[kind], start, end))
    return spans


def reconcile_windows(
    paths: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range of tags to keep from each window, giving each text one contiguous path.

    Adjacent windows are joined where their tags agree, as close as possible to the middle of their
    overlap, where both have the most context. A span can therefore cross multiple windows.
    """
    centre_distance = np.abs(np.arange(OVERLAP) - OVERLAP // 2)
    mismatches = paths[:-1, -OVERLAP:] != paths[1:, :OVERLAP]
    split_points = (centre_distance + OVERLAP * mismatches).argmin(axis=1)
    same_text = owners[1:] == owners[:-1]
    ends = np.where(same_text, WINDOW - OVERLAP + split_points, WINDOW)
    return np.append(0, split_points * same_text), np.append(ends, WINDOW)


def _encode_with_padding(
    texts: list[str], padding: np.ndarray | int, margin: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode all texts into one array and return it with each text's start offset.

    The array is padded by ``padding`` after each text and by ``margin`` at both ends.
    """
    lengths = np.array([len(text) for text in texts])
    offsets = lengths_to_offsets(lengths + padding) + margin
    codes = np.full(offsets[-1] + margin, BEYOND, np.uint8)
    unpadded_codes = encode_characters("".join(texts))
    for offset, start, length in zip(offsets, lengths_to_offsets(lengths), lengths):
        codes[offset : offset + length] = unpadded_codes[start : start + length]
    return codes, offsets[:-1]


def _sample_windows(
    codes: np.ndarray, tags: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    while True:
        starts = rng.integers(len(codes) - TRAINING_WINDOW, size=TRAINING_BATCH)
        indices = np.arange(TRAINING_WINDOW)[:, None] + starts
        yield codes[indices], tags[indices]
