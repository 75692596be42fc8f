"""A log-frequency Bloom filter, based on Talbot and Osborne (2007).

A count is quantised to its bit length, its *level*, and a key is inserted once for each level up
to its own. A lookup probes successive levels until the first miss. Levels are therefore never
underestimated, and are overestimated only at the false positive rate.
"""

import numpy as np

from tillsight.llm.arrays import splitmix64, concat_ranges

# These settings give a false positive rate of about 1% per probe.
BITS_PER_ENTRY = 12
BITS_PER_PROBE = 5
MAX_LEVEL = 63


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a Bloom filter of 64-bit words, sized for the given counts."""
    levels = np.frexp(counts)[1]
    words = np.zeros(levels.sum() * BITS_PER_ENTRY // 64 + 1, np.uint64)
    entry_levels = concat_ranges(np.ones_like(levels), levels)
    word_indices, masks = _probe(np.repeat(keys, levels), entry_levels, len(words))
    np.bitwise_or.at(words, word_indices, masks)
    return words


def lookup_levels(
    words: np.ndarray, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Look up each key's level in its filter, located in ``words`` by ``starts`` and ``sizes``."""
    levels = np.zeros(len(keys), np.int64)
    active = np.arange(len(keys))
    for level in range(1, MAX_LEVEL + 1):
        word_indices, masks = _probe(keys[active], np.array([level]), sizes[active])
        active = active[words[starts[active] + word_indices] & masks == masks]
        levels[active] = level
        if not len(active):
            break
    return levels


def dequantise_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return np.append(0, 0.75 * 2.0 ** np.arange(1, MAX_LEVEL + 1) - 0.5)[levels]


def _probe(
    keys: np.ndarray, levels: np.ndarray, sizes: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and bit masks. An entry's bits share a word, so a probe is one read."""
    hashes = splitmix64(keys ^ splitmix64(levels))
    masks = np.zeros(len(keys), np.uint64)
    for shift in range(0, 6 * BITS_PER_PROBE, 6):
        masks |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return (hashes >> np.uint64(33)).astype(np.int64) * sizes >> 31, masks
