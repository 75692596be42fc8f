"""Document quality filtering using heuristic rules and similarity to a trusted corpus.

Similarity is the log-likelihood ratio between two multinomials over hashed unigrams and bigrams,
one fitted on trusted texts and one on the raw corpus, divided by the number of n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    lookup_sorted,
    concat_ranges,
    run_sums,
)
from tillsight.llm.batches import (
    computed,
    limit_arrow_batch_size,
    to_struct_array,
    split_batches,
    text_or_empty,
    with_struct_fields,
)
from tillsight.llm.words import ISOLATE_PUNCTUATION, Words, ngrams

SYMBOL_PATTERN = "[#*$%&|<>]"
MAX_BUCKET_BITS = 22
REPORT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, log_ratio double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    A document needs at least ``min_words`` words, of which at most ``max_repeat_percent`` percent
    may be in a repeated n-gram of ``repeat_window`` words. Text typical of the raw corpus has a log
    ratio near 0, so ``min_log_ratio`` is set below that to avoid dropping rows from a clean corpus.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8
    min_log_ratio: float = -0.2


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, bucket_bits: int = 17, smoothing: float = 5.0
) -> np.ndarray:
    """Compute the trusted-to-raw log probability ratio for each of ``2 ** bucket_bits`` buckets.

    Every ``text`` in both DataFrames is counted. ``smoothing`` is a pseudocount added to each
    bucket at the scale of the trusted corpus, which downweights rare buckets. If there is no
    trusted text, all log ratios are 0.
    """
    if not 1 <= bucket_bits <= MAX_BUCKET_BITS:
        raise ValueError(f"bucket_bits must be from 1 to {MAX_BUCKET_BITS}")
    n_buckets = 2**bucket_bits
    limit_arrow_batch_size(raw.sparkSession)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * n_buckets, np.int64)
        for batch in split_batches(batches):
            corpus_ids = batch["side"].to_numpy()
            for buckets, lengths in _ngram_buckets(batch["text"], n_buckets):
                counts += np.bincount(
                    np.repeat(corpus_ids * n_buckets, lengths) + buckets,
                    minlength=2 * n_buckets,
                )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    texts = trusted.select(F.lit(0).alias("side"), text_or_empty())
    texts = texts.unionByName(raw.select(F.lit(1).alias("side"), text_or_empty()))
    bucket_totals = (
        texts.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.bincount(
        bucket_totals[0].to_numpy(), bucket_totals[1].to_numpy(), 2 * n_buckets
    )
    trusted_counts, raw_counts = counts.reshape(2, n_buckets)
    expected_counts = raw_counts * trusted_counts.sum() / max(raw_counts.sum(), 1)
    return np.log((trusted_counts + smoothing) / (expected_counts + smoothing))


def assess_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics computed over the full ``text``, and the pass/fail flag ``kept``.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` and
    ``log_ratio``. ``base_failed`` is true if the text is too short or too repetitive. A document is
    kept if it is neither and its log ratio is at least ``rules.min_log_ratio``.

    Null or empty text gets all-zero metrics and fails as too short. All rows, including duplicates,
    and all other columns are preserved; existing columns with these names are replaced. Empty input
    returns an empty DataFrame.
    """
    return with_struct_fields(docs, _build_report_column(docs, log_ratios, rules))


def drop_low_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with their columns unchanged."""
    return docs.filter(_build_report_column(docs, log_ratios, rules)["kept"])


def _build_report_column(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules
) -> Column:
    broadcast_log_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def assess_batch(texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts)
        char_counts = pc.utf8_length(words.vocabulary).to_numpy()
        symbol_counts = pc.count_substring_regex(
            words.vocabulary, SYMBOL_PATTERN
        ).to_numpy()
        repeat_counts = _count_repeated_words(words, rules.repeat_window)
        failed = words.lengths < rules.min_words
        failed |= 100 * repeat_counts > rules.max_repeat_percent * words.lengths
        similarity = _mean_log_ratios(texts, broadcast_log_ratios.value)
        return to_struct_array(
            n_words=words.lengths,
            word_chars=run_sums(char_counts[words.ids], words.lengths),
            n_symbols=run_sums(symbol_counts[words.ids], words.lengths),
            n_dup_lines=_count_duplicate_lines(texts),
            n_repeat_words=repeat_counts,
            base_failed=failed,
            kept=~failed & (similarity >= rules.min_log_ratio),
            log_ratio=similarity,
        )

    return computed(text_or_empty(), lambda: assess_batch, REPORT_SCHEMA)


def _ngram_buckets(
    texts: pa.Array, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash buckets and per-text n-gram counts for unigrams, then bigrams.

    Runs of punctuation count as words and case is preserved, as both help detect low-quality text.
    """
    words = Words.of(texts, ISOLATE_PUNCTUATION)
    word_hashes = words.hashes()
    for n in (1, 2):
        ngram_hashes, lengths = ngrams(word_hashes, words.lengths, n)
        yield (ngram_hashes % np.uint64(n_buckets)).astype(np.int64), lengths


def _mean_log_ratios(texts: pa.Array, log_ratios: np.ndarray) -> np.ndarray:
    sums = counts = 0
    for buckets, lengths in _ngram_buckets(texts, len(log_ratios)):
        sums = sums + run_sums(log_ratios[buckets], lengths)
        counts = counts + lengths
    return sums / np.maximum(counts, 1)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten().dictionary_encode()
    ids = lines.indices.to_numpy()
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )
    keys = np.sort(
        (lengths_to_run_ids(line_lists.value_lengths().to_numpy()) << 32 | ids)[
            is_nonblank[ids]
        ]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words, ngram_size: int) -> np.ndarray:
    keys, counts = ngrams(
        splitmix64(lengths_to_run_ids(words.lengths) << 32 | words.ids),
        words.lengths,
        ngram_size,
    )
    sorted_keys = np.sort(keys)
    is_repeated = (
        lookup_sorted(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]], keys) >= 0
    )
    starts = concat_ranges(lengths_to_offsets(words.lengths)[:-1], counts)[is_repeated]
    covered = np.zeros(len(words.ids), bool)
    for offset in range(ngram_size):
        covered[starts + offset] = True
    return run_sums(covered, words.lengths)
