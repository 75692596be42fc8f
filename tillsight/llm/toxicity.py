"""Toxicity severity scoring using ordinal regression on word and stem features.

A text's score is the maximum over its sliding windows. Windows overlap and cover every word, so
surrounding text cannot dilute an abusive passage. The full text is also scored as a window to
detect abuse that is spread thinly across it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrays import (
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    lookup_sorted,
    concat_ranges,
    run_start_mask,
)
from tillsight.llm.batches import (
    computed,
    limit_arrow_batch_size,
    to_struct_array,
    split_batches,
    text_or_empty,
    with_struct_fields,
)
from tillsight.llm.joins import broadcast_if_small
from tillsight.llm.ordinal import SparseMatrix, exceedance_probabilities, fit_ordinal
from tillsight.llm.sampling import hash_sample
from tillsight.llm.words import DROP_PUNCTUATION, Words, string_hashes
from tillsight.runtime import materialize_parquet

STEM_LENGTHS = (4, 5, 6)
# Length normalisation pivot: above about this many words, feature values decay as 1/sqrt(length).
PIVOT_WORDS = 200
WINDOW_WORDS = 200
WINDOW_STEP = WINDOW_WORDS // 2
# Number of top-scoring windows per non-toxic example to use as hard negatives.
HARMLESS_WINDOWS = 8
MAX_FEATURES = 2**16
SEVERITY_FIELDS = (
    "expected_severity double, grade int, toxic_probability double, toxic boolean"
)


@dataclass(frozen=True)
class SeverityModel:
    """Sorted feature hashes (``cues``), their ``weights``, and the grade ``thresholds``."""

    cues: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_features: int = 2048,
    l1: float = 0.1,
    l2: float = 0.01,
) -> SeverityModel:
    """Fit a model to ``labels`` with ``doc_id`` and ``grade`` (0 is non-toxic, higher is worse).

    Training uses at most ``max_examples`` labelled documents, sampled by id hash and deduplicated
    by text. Word and stem counts are aggregated in Spark, and only the ``max_features`` most
    strongly associated with toxic texts are collected.

    An initial fit on full texts ranks each example's windows. The model is then refitted on the
    top-scoring windows, so its thresholds account for the highest scores in long non-toxic texts.

    If the labels are binary, positive examples are split evenly into grades 1 to 3 by their score
    under the initial fit. Null labels and labels below 0 are skipped, and conflicts resolve to the
    highest grade. Without toxic examples, the model classifies everything as non-toxic.
    """
    if not 0 < max_features <= MAX_FEATURES:
        raise ValueError(f"max_cues must be from 1 to {MAX_FEATURES:,}")
    limit_arrow_batch_size(docs.sparkSession)
    examples = _sample_examples(docs, labels, max_examples)
    feature_hashes = _select_features(examples, max_features)
    weights, thresholds = fit_ordinal(
        *_collect_features(examples, feature_hashes), l1, l2
    )
    features, grades = _collect_features(examples, feature_hashes, weights)
    if len(thresholds) == 1:
        scores = features.times(weights)
        tertiles = np.quantile(scores[grades > 0], [1 / 3, 2 / 3])
        grades = grades * (1 + np.searchsorted(tertiles, scores))
    weights, thresholds = fit_ordinal(features, grades, l1, l2)
    return SeverityModel(feature_hashes[weights > 0], weights[weights > 0], thresholds)


def score_severity(
    docs: DataFrame, model: SeverityModel, min_probability: float = 0.5
) -> DataFrame:
    """Add severity columns based on the highest-scoring window of each ``text``.

    The columns are ``expected_severity``, the median ``grade``, ``toxic_probability`` (of a grade
    above 0) and ``toxic``, which is true when that probability is at least ``min_probability``.

    Null or empty text has no features and gets the lowest score. All rows, including duplicates,
    and all other columns are preserved. Empty input returns an empty DataFrame.
    """
    return with_struct_fields(docs, _severity_column(model, min_probability))


def drop_toxic(
    docs: DataFrame, model: SeverityModel, min_probability: float = 0.5
) -> DataFrame:
    """Filter out rows that ``score_severity`` flags as toxic, leaving the schema unchanged."""
    return docs.filter(~_severity_column(model, min_probability)["toxic"])


def _severity_column(model: SeverityModel, min_probability: float) -> Column:
    def score_batch(texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts, DROP_PUNCTUATION)
        starts, sizes, n_windows = _sliding_windows(words.lengths)
        window_scores = _features(words, starts, sizes, model.cues).times(model.weights)
        scores = np.maximum.reduceat(window_scores, lengths_to_offsets(n_windows)[:-1])
        exceedance_probs = exceedance_probabilities(scores, model.thresholds)
        probability = exceedance_probs[:, :1].sum(axis=1)
        return to_struct_array(
            expected_severity=exceedance_probs.sum(axis=1),
            grade=(exceedance_probs >= 0.5).sum(axis=1, dtype=np.int32),
            toxic_probability=probability,
            toxic=probability >= min_probability,
        )

    return computed(text_or_empty(), lambda: score_batch, SEVERITY_FIELDS)


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample labelled documents, one text per id, and return each distinct ``text`` and ``grade``."""
    grades = (
        labels.filter(F.col("doc_id").isNotNull() & (F.col("grade") >= 0))
        .groupBy("doc_id")
        .agg(F.max("grade").cast("long").alias("grade"))
    )
    sampled_labels = materialize_parquet(
        hash_sample(grades, limit, "doc_id"), "sampled-labels"
    )
    examples = (
        docs.select("doc_id", text_or_empty())
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("grade").alias("grade"))
    )
    return materialize_parquet(examples, "graded-examples")


def _select_features(examples: DataFrame, limit: int) -> np.ndarray:
    """Select the features whose toxic rate most exceeds the base rate, ranked by z-score."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"], DROP_PUNCTUATION)
            doc_indices = lengths_to_run_ids(words.lengths)
            is_toxic = batch["grade"].to_numpy() > 0
            for hashes in _word_features(words.vocabulary):
                feature_hashes, feature_ids = np.unique(hashes, return_inverse=True)
                feature_doc_keys = np.sort(feature_ids[words.ids] << 32 | doc_indices)
                feature_doc_keys = feature_doc_keys[run_start_mask(feature_doc_keys)]
                n_texts = np.bincount(feature_doc_keys >> 32)
                n_toxic = np.bincount(
                    feature_doc_keys >> 32, is_toxic[feature_doc_keys & 0xFFFFFFFF]
                ).astype(np.int64)
                yield pa.record_batch(
                    {"feature": feature_hashes, "n": n_texts, "toxic": n_toxic}
                )

    base_rate = examples.agg(F.avg(F.signum("grade"))).first()[0] or 0.0
    association_score = (F.col("toxic") - base_rate * F.col("n")) / F.sqrt("n")
    top_features = (
        examples.mapInArrow(count_doc_frequencies, "feature long, n long, toxic long")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .filter((F.col("feature") != 0) & (F.col("n") > 1) & (association_score > 0))
        .orderBy(association_score.desc(), "feature")
        .limit(limit)
    )
    return np.sort(np.array([row.feature for row in top_features.collect()], np.int64))


def _collect_features(
    examples: DataFrame, feature_hashes: np.ndarray, weights: np.ndarray | None = None
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect features and grades for full texts, or for top-scoring windows if given ``weights``.

    Rows are sorted by text hash for a deterministic order.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"], DROP_PUNCTUATION)
            starts, sizes, n_windows = _sliding_windows(words.lengths)
            doc_indices = lengths_to_run_ids(n_windows)
            selected = lengths_to_offsets(n_windows)[:-1]
            if weights is not None:
                scores = _features(words, starts, sizes, feature_hashes).times(weights)
                top_k = np.where(batch["grade"].to_numpy() > 0, 1, HARMLESS_WINDOWS)
                ranked_windows = np.lexsort((-scores, doc_indices))
                selected = ranked_windows[
                    concat_ranges(selected, np.minimum(top_k, n_windows))
                ]
            window_features = _features(
                words, starts[selected], sizes[selected], feature_hashes
            )
            lengths = np.bincount(window_features.rows, minlength=len(selected))
            yield pa.record_batch(
                {
                    "digest": batch["digest"].take(doc_indices[selected]),
                    "grade": batch["grade"].take(doc_indices[selected]),
                    "cues": to_list_array(
                        window_features.columns.astype(np.int32), lengths
                    ),
                    "values": to_list_array(window_features.values, lengths),
                }
            )

    schema = "digest long, grade long, cues array<int>, values array<double>"
    features_df = examples.withColumn("digest", F.xxhash64("text")).mapInArrow(
        extract_features, schema
    )
    table = features_df.toArrow().sort_by("digest")
    features = SparseMatrix(
        lengths_to_run_ids(pc.list_value_length(table["cues"]).to_numpy()),
        pc.list_flatten(table["cues"]).to_numpy(),
        pc.list_flatten(table["values"]).to_numpy(),
        (len(table), len(feature_hashes)),
    )
    return features, table["grade"].to_numpy()


def _word_features(vocabulary: pa.Array) -> Iterator[np.ndarray]:
    """Yield hashes of the lowercased words, then of their stems (0 where a word is too short)."""
    lowercased = pc.utf8_lower(vocabulary)
    lengths = pc.utf8_length(lowercased).to_numpy()
    yield string_hashes(lowercased).view(np.int64)
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(lowercased, 0, stem_length).dictionary_encode()
        hashes = splitmix64(string_hashes(stems.dictionary)).view(np.int64)
        yield hashes[stems.indices.to_numpy()] * (lengths >= stem_length)


def _sliding_windows(n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return window offsets into the flattened words, window sizes, and window counts per text.

    A text's first window spans the full text, and its last window ends at its last word.
    """
    max_start = np.maximum(n_words - WINDOW_WORDS, 0)
    counts = np.where(
        max_start > 0, 2 + (max_start + WINDOW_STEP - 1) // WINDOW_STEP, 1
    )
    doc_indices = lengths_to_run_ids(counts)
    window_indices = concat_ranges(np.zeros_like(counts), counts)
    starts = lengths_to_offsets(n_words)[doc_indices] + np.clip(
        (window_indices - 1) * WINDOW_STEP, 0, max_start[doc_indices]
    )
    return (
        starts,
        np.where(window_indices > 0, WINDOW_WORDS, n_words[doc_indices]),
        counts,
    )


def _features(
    words: Words, starts: np.ndarray, sizes: np.ndarray, feature_hashes: np.ndarray
) -> SparseMatrix:
    """Build a window-by-feature matrix of sublinear term frequencies, normalised by window size."""
    occurrences = []
    for hashes in _word_features(words.vocabulary):
        columns = lookup_sorted(feature_hashes, hashes)[words.ids]
        positions = np.flatnonzero(columns >= 0)
        first, end = np.searchsorted(positions, [starts, starts + sizes])
        occurrences.append(
            lengths_to_run_ids(end - first) << 32
            | columns[positions[concat_ranges(first, end - first)]]
        )
    cell_keys, counts = np.unique(np.concatenate(occurrences), return_counts=True)
    rows, columns = np.divmod(cell_keys, 2**32)
    values = (1 + np.log(counts)) / np.sqrt(1 + sizes[rows] / PIVOT_WORDS)
    return SparseMatrix(rows, columns, values, (len(starts), len(feature_hashes)))
