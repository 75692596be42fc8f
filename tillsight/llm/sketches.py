"""Shingle sets and their sketches: fingerprint, MinHash signature and parity bitmap."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillsight.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    run_start_mask,
    run_sums,
    unpack_binary,
)
from tillsight.llm.batches import slice_by_size, to_struct_array
from tillsight.llm.words import Words, ngrams, pad_sequences

SYMBOL_DTYPE = np.dtype(np.uint16)
SKETCH_SCHEMA = "n_shingles long, fingerprint binary, signature binary, bitmap binary"
BITS_PER_SHINGLE = 3
# Small enough to fit in the CPU cache.
VALUES_PER_STEP = 2**16


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes and the count per text.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields one shingle,
    and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    padding = np.where(
        words.lengths > 0, np.maximum(shingle_size - words.lengths, 0), 0
    )
    hashes, counts = ngrams(
        *pad_sequences(words.hashes(), words.lengths, 0, padding, np.uint64(0)),
        shingle_size
    )
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets, offsets[1:]):
        hashes[start:stop].sort()
    distinct_mask = run_start_mask(hashes)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return hashes[distinct_mask], run_sums(distinct_mask, counts)


def compute_sketches(
    texts: pa.Array, shingle_size: int, n_permutations: int
) -> pa.StructArray:
    """Compute the sketches of each text's shingle set. An empty set has a null fingerprint."""
    hashes, sizes = compute_shingle_sets(texts, shingle_size)
    shingle_sets = np.split(hashes, lengths_to_offsets(sizes)[1:-1])
    fingerprints = [
        xxhash.xxh3_128_digest(shingles) if len(shingles) else None
        for shingles in shingle_sets
    ]
    return to_struct_array(
        n_shingles=sizes,
        fingerprint=pa.array(fingerprints, pa.binary()),
        signature=pack_binary(
            _minhash_signatures(hashes, sizes, n_permutations).ravel(),
            (sizes > 0) * n_permutations,
        ),
        bitmap=_build_bitmaps(hashes, sizes),
    )


def _minhash_signatures(
    hashes: np.ndarray, sizes: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Compute a MinHash signature for each non-empty set, keeping 16 bits per permutation."""
    values = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    sizes = sizes[sizes > 0]
    multipliers = splitmix64(np.arange(n_permutations)).astype(np.uint32) | np.uint32(1)
    offsets = lengths_to_offsets(sizes)
    min_hashes = np.empty((n_permutations, len(sizes)), np.uint32)
    for batch in slice_by_size(sizes, VALUES_PER_STEP):
        batch_values = values[offsets[batch.start] : offsets[batch.stop]]
        starts = offsets[batch] - offsets[batch.start]
        permuted = np.empty_like(batch_values)
        for row, multiplier in zip(min_hashes, multipliers):
            np.minimum.reduceat(
                np.multiply(batch_values, multiplier, out=permuted),
                starts,
                out=row[batch],
            )
    return splitmix64(min_hashes.T).astype(SYMBOL_DTYPE)


def _build_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a parity bitmap for each set by flipping one bit per shingle.

    Widths are powers of two, so a bitmap can be XOR-folded to a smaller width.
    """
    n_bits = 2 ** np.ceil(np.log2(np.maximum(sizes * BITS_PER_SHINGLE, 64))).astype(
        np.int64
    )
    bit_positions = np.repeat(lengths_to_offsets(n_bits)[:-1], sizes)
    bit_positions += hashes.view(np.int64) & np.repeat(n_bits - 1, sizes)
    bitmap_words = np.zeros(n_bits.sum() // 64, np.int64)
    np.bitwise_xor.at(bitmap_words, bit_positions >> 6, 1 << (bit_positions & 63))
    return pack_binary(bitmap_words, n_bits // 64)


class JaccardBitmapFilter:
    """Prunes candidate pairs using a Jaccard upper bound from ``n_shingles`` and ``bitmap``.

    Shared shingles flip the same bits, so the Hamming distance between two bitmaps is a lower bound
    on the size of the sets' symmetric difference. The bound is tight for similar sets and never
    causes false negatives.
    """

    def __init__(self, batch: pa.RecordBatch) -> None:
        self._sizes = batch["n_shingles"].to_numpy()
        self._words, self._widths = unpack_binary(batch["bitmap"], np.uint64)
        self._folds: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def passing(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index pairs that may reach the threshold, with their upper bounds."""
        threshold -= 1e-9
        sizes = self._sizes[left], self._sizes[right]
        size_mask = np.minimum(*sizes) >= threshold * np.maximum(*sizes)
        left = left[size_mask]
        right = right[size_mask]
        total_sizes = np.add(*sizes)[size_mask]
        widths = np.minimum(self._widths[left], self._widths[right])
        hamming_distances = np.empty(len(left), np.int64)
        for width in np.unique(widths):
            bitmap_indices, bitmaps = self._folded(width)
            pair_indices = np.flatnonzero(widths == width)
            for batch in np.array_split(
                pair_indices, 1 + len(pair_indices) * width // VALUES_PER_STEP
            ):
                diff_bits = (
                    bitmaps[bitmap_indices[left[batch]]]
                    ^ bitmaps[bitmap_indices[right[batch]]]
                )
                hamming_distances[batch] = np.bitwise_count(diff_bits).sum(axis=1)
        bounds = (total_sizes - hamming_distances) / (total_sizes + hamming_distances)
        return (
            left[bounds >= threshold],
            right[bounds >= threshold],
            bounds[bounds >= threshold],
        )

    def _folded(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a row-to-bitmap index and the bitmaps XOR-folded to ``width``.

        Bitmaps narrower than ``width`` are excluded.
        """
        if width not in self._folds:
            is_foldable = self._widths >= width
            bitmap_words = self._words[
                concat_ranges(
                    lengths_to_offsets(self._widths)[:-1][is_foldable],
                    self._widths[is_foldable],
                )
            ]
            starts = lengths_to_offsets(self._widths[is_foldable] // width)[:-1]
            folded = np.bitwise_xor.reduceat(bitmap_words.reshape(-1, width), starts)
            self._folds[width] = np.cumsum(is_foldable) - 1, folded
        return self._folds[width]
