"""Candidate pair generation using an LSH forest over MinHash signatures.

Each tree sorts the sets by a different rotation of their signature. Sets that share the first
``depth`` symbols fall into the same LSH bucket, called a *region*. The depth is the largest at which
a pair exactly at the similarity threshold still shares at least one region with high probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrays import (
    concat_ranges,
    run_start_mask,
    run_lengths,
    run_sums,
    unpack_binary,
)
from tillsight.llm.batches import slice_by_size, rebatch_by_key
from tillsight.llm.joins import broadcast_if_small
from tillsight.llm.sketches import SYMBOL_DTYPE, JaccardBitmapFilter
from tillsight.llm.tiles import replicate_to_tiles
from tillsight.runtime import materialize_parquet

MAX_REGION_DEPTH = 12
SYMBOLS_BELOW_REGION = 24
NEIGHBOURS = 4
PROPOSALS_PER_SET = 3
PAIRS_PER_STEP = 2**18


@dataclass(frozen=True)
class Forest:
    """An LSH forest whose false negative rate at similarity ``threshold`` is at most ``max_miss``."""

    threshold: float
    trees: int = 40
    max_miss: float = 1e-5
    block_rows: int = 512

    @property
    def depth(self) -> int:
        depths = range(1, MAX_REGION_DEPTH + 1)
        valid_depths = [
            d for d in depths if (1 - self.threshold**d) ** self.trees <= self.max_miss
        ]
        if not valid_depths:
            raise ValueError(
                f"{self.trees} trees are too few for a threshold of {self.threshold}"
            )
        return valid_depths[-1]

    def shared_regions(self, sketches: DataFrame) -> DataFrame:
        """Return one row per ``node`` and non-singleton ``region``, with the node's ``path`` in it."""
        prefix_bytes = self.depth * SYMBOL_DTYPE.itemsize
        path_bytes = SYMBOLS_BELOW_REGION * SYMBOL_DTYPE.itemsize
        start = F.col("tree") * prefix_bytes + 1
        node_regions = sketches.select(
            "node",
            "n_shingles",
            "bitmap",
            F.concat("signature", "signature").alias("ring"),
        ).withColumn("tree", F.explode(F.lit(list(range(self.trees)))))
        node_regions = node_regions.select(
            "node",
            "n_shingles",
            "bitmap",
            F.xxhash64("tree", F.substring("ring", start, prefix_bytes)).alias(
                "region"
            ),
            F.substring(
                "ring", start + prefix_bytes, min(path_bytes, self.trees * prefix_bytes)
            ).alias("path"),
        )
        shared_regions = (
            node_regions.groupBy("region")
            .count()
            .filter(F.col("count") > 1)
            .select("region")
        )
        return node_regions.join(
            broadcast_if_small(materialize_parquet(shared_regions, "regions")),
            "region",
            "left_semi",
        )

    def neighbours(self, node_regions: DataFrame) -> DataFrame:
        """Return a few candidate edges ``a``-``b`` per set, from its longest-prefix matches."""
        threshold = self.threshold

        def generate_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nodes = batch["node"].to_numpy()
                regions = batch["region"].to_numpy()
                paths = unpack_binary(batch["path"], SYMBOL_DTYPE)[0].reshape(
                    len(batch), -1
                )
                pairs = prefix_neighbours(regions, paths, NEIGHBOURS)
                a, b, bounds = JaccardBitmapFilter(batch).passing(*pairs, threshold)
                best_indices, _ = _argmax_by_key(bounds, a)
                candidate_slots = regions[a] % PROPOSALS_PER_SET
                candidates = {
                    "a": nodes[a],
                    "b": nodes[b],
                    "bound": bounds,
                    "lane": candidate_slots,
                }
                yield pa.record_batch(candidates).take(best_indices)

        sort_keys = ["region", "path", "node"]
        return (
            node_regions.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(generate_candidates, "a long, b long, bound double, lane long")
            .groupBy("a", "lane")
            .agg(F.max_by("b", "bound").alias("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )

    def bridges(self, node_regions: DataFrame, best_only: bool) -> DataFrame:
        """Return cross-component pairs ``a``-``b`` that share a region and pass the bitmap filter.

        With ``best_only``, return only the top candidate for each pair of components ``low`` and
        ``high``; ``has_others`` indicates whether more exist. Pairs within a region's largest
        component are skipped, so a large cluster of near-duplicates has only linear cost.
        """
        threshold = self.threshold

        def scan_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_key(batches, "tile"):
                yield from _sweep_tiles(batch, threshold, best_only)

        largest_components = (
            node_regions.groupBy("region", "component")
            .count()
            .groupBy("region")
            .agg(
                F.max_by("component", "count").alias("largest"),
                F.count("*").alias("components"),
            )
            .filter(F.col("components") > 1)
        )
        rows = node_regions.join(
            broadcast_if_small(
                materialize_parquet(largest_components, "mixed-regions")
            ),
            "region",
        ).select(
            F.col("region").alias("group"),
            (F.col("component") != F.col("largest")).alias("resident"),
            "node",
            "component",
            "n_shingles",
            "bitmap",
        )
        pairs = replicate_to_tiles(rows, self.block_rows).mapInArrow(
            scan_tiles, "low long, high long, a long, b long, bound double, rivals long"
        )
        if not best_only:
            return pairs.select("a", "b").distinct()
        pair = F.struct("bound", "a", "b")
        has_others = (F.max("rivals") > 0) | (F.min(pair) != F.max(pair))
        best_pairs = pairs.groupBy("low", "high").agg(
            F.max(pair).alias("best"), has_others.alias("has_others")
        )
        return best_pairs.select("low", "high", "best.a", "best.b", "has_others")


def prefix_neighbours(
    regions: np.ndarray, paths: np.ndarray, n_neighbours: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of sorted rows that share a subtree at either row's search depth.

    Paired rows are at most ``n_neighbours`` apart. A row's search depth is the deepest level at
    which its subtree still contains ``n_neighbours`` other rows, so dense regions are searched by
    long prefixes and sparse regions are searched in full.
    """
    adjacent_prefix_lengths = np.cumprod(
        paths[1:] == paths[:-1], axis=1, dtype=np.int8
    ).sum(axis=1)
    prefix_lengths = [
        np.where(regions[1:] == regions[:-1], adjacent_prefix_lengths, -1)
    ]
    for gap in range(1, n_neighbours):
        prefix_lengths.append(
            np.minimum(prefix_lengths[-1][:-1], prefix_lengths[0][gap:])
        )
    depths = np.zeros(len(regions), np.int64)
    for offset in range(n_neighbours + 1):
        depth_view = depths[offset : offset + len(prefix_lengths[-1])]
        np.maximum(depth_view, prefix_lengths[-1], out=depth_view)
    left_indices = [
        np.flatnonzero(lengths >= np.minimum(depths[:-gap], depths[gap:]))
        for gap, lengths in enumerate(prefix_lengths, 1)
    ]
    return np.concatenate(left_indices), np.concatenate(
        [a + gap for gap, a in enumerate(left_indices, 1)]
    )


def _sweep_tiles(
    tiles: pa.RecordBatch, threshold: float, best_only: bool
) -> Iterator[pa.RecordBatch]:
    bitmap_filter = JaccardBitmapFilter(tiles)
    row_indices = np.arange(len(tiles))
    nodes = tiles["node"].to_numpy()
    components = tiles["component"].to_numpy()
    tile_sizes = run_lengths(run_start_mask(tiles["tile"].to_numpy()))
    tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)
    right_counts = run_sums(np.array(tiles["right"]), tile_sizes)
    right_starts = np.maximum(
        row_indices + 1, tile_ends - np.repeat(right_counts, tile_sizes)
    )
    pair_counts = (tile_ends - right_starts) * np.array(tiles["left"])
    for chunk in slice_by_size(pair_counts, PAIRS_PER_STEP):
        a = np.repeat(row_indices[chunk], pair_counts[chunk])
        b = concat_ranges(right_starts[chunk], pair_counts[chunk])
        is_cross_component = components[a] != components[b]
        a, b, bounds = bitmap_filter.passing(
            a[is_cross_component], b[is_cross_component], threshold
        )
        low, high = np.sort([components[a], components[b]], axis=0)
        a, b = np.sort([nodes[a], nodes[b]], axis=0)
        best_indices, n_alternatives = _argmax_by_key(
            bounds, *((low, high) if best_only else (a, b))
        )
        candidates = pa.record_batch(
            {"low": low, "high": high, "a": a, "b": b, "bound": bounds}
        )
        yield candidates.take(best_indices).append_column(
            "rivals", pa.array(n_alternatives)
        )


def _argmax_by_key(
    scores: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the highest score and the number of other scores for each key."""
    order = np.lexsort((-scores, *keys))
    is_run_start = run_start_mask(*(key[order] for key in keys))
    return order[is_run_start], run_lengths(is_run_start) - 1
