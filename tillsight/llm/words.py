"""Vectorised word splitting and n-gram hashing for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tillsight.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    pack_binary,
    to_python_list,
    concat_ranges,
    run_start_mask,
    run_lengths,
    unpack_binary,
)


def _byte_classes(delimiters: str, apart: str = "") -> np.ndarray:
    classes = np.ones(256, np.uint8)
    classes[list(delimiters.encode())] = 0
    classes[list(apart.encode())] = 2
    return classes


# Lookup tables for word splitting. A word is a run of bytes of one class; class 0 is discarded.
SPLIT_ON_WHITESPACE = _byte_classes(string.whitespace)
ISOLATE_PUNCTUATION = _byte_classes(string.whitespace, apart=string.punctuation)
DROP_PUNCTUATION = _byte_classes(string.whitespace + string.punctuation)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in order, dictionary-encoded as ``ids`` into a ``vocabulary``.

    ``lengths`` holds each text's word count. Per-word operations run once per distinct word.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, byte_classes: np.ndarray = SPLIT_ON_WHITESPACE
    ) -> "Words":
        data, sizes = unpack_binary(texts, np.uint8)
        offsets = lengths_to_offsets(sizes)
        classes = byte_classes[data]
        is_run_start = run_start_mask(classes)
        is_run_start[offsets[:-1][sizes > 0]] = True
        is_word_byte = classes > 0
        lengths = np.diff(
            np.searchsorted(np.flatnonzero(is_run_start & is_word_byte), offsets)
        )
        words = pack_binary(
            data[is_word_byte], run_lengths(is_run_start[is_word_byte])
        ).dictionary_encode()
        return cls(
            words.dictionary.view(pa.string()), words.indices.to_numpy(), lengths
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return string_hashes(self.vocabulary)[self.ids]


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Compute 64-bit string hashes that are stable across processes."""
    values = to_python_list(strings.cast(pa.binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def ngrams(
    hashes: np.ndarray, lengths: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's word n-grams and the n-gram count per text."""
    counts = np.maximum(lengths - n + 1, 0)
    n_windows = max(len(hashes) - n + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset, multiplier in enumerate(splitmix64(np.arange(n)) | np.uint64(1)):
        combined += hashes[offset : offset + n_windows] * multiplier
    return (
        splitmix64(combined[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)]),
        counts,
    )


def pad_sequences(
    hashes: np.ndarray,
    lengths: np.ndarray,
    before: int,
    after: np.ndarray | int,
    pad_value: np.uint64,
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text's word hashes with ``pad_value`` and return the new hashes and lengths."""
    padded_lengths = lengths + before + after
    padded = np.full(padded_lengths.sum(), pad_value, np.uint64)
    padded[concat_ranges(lengths_to_offsets(padded_lengths)[:-1] + before, lengths)] = (
        hashes
    )
    return padded, padded_lengths
