"""Detect near-duplicate embedding vectors.

Vectors are compared within spherical k-means cells using blocked matrix multiplication. Each tile
emits only a count and one edge per vector, so a large duplicate group never explodes into pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    lookup_sorted,
    run_start_mask,
    run_lengths,
)
from tillsight.llm.batches import rebatch_by_key
from tillsight.llm.cells import to_unit_vectors, partition_into_cells
from tillsight.llm.components import connected_components, find_local_roots
from tillsight.llm.tiles import replicate_to_tiles
from tillsight.runtime import materialize_parquet

FINGERPRINT_COLUMNS = ["print_a", "print_b"]


def group_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    scope_col: str | None = "label",
    cell_rows: int = 2048,
    sample_rows: int = 8192,
    block_rows: int = 1024,
) -> DataFrame:
    """Group ``vec_id``/``embedding`` rows linked by a cosine similarity of at least ``min_cosine``.

    For each row, returns ``vec_id``, ``n_links`` (the number of other directly linked rows),
    ``component_id`` (the smallest reachable id) and ``kept`` (true for that representative).
    Similarities are exact in double precision, and only vectors with the same dimension and
    ``scope_col`` value are compared. Cells are split down to ``cell_rows``, each using centroids
    fitted on at most ``sample_rows`` of its vectors.

    A vector has no links if it is null, empty or zero, has a null or non-finite element, or has a
    null ``scope_col``. Duplicate rows link to each other and get the same result. A null id is the
    representative only if all ids in its group are null. Other columns are ignored, and empty input
    gives empty output.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must lie above 0 and be at most 1")
    fingerprinted = _with_fingerprint(embeddings, scope_col)
    distinct = fingerprinted.filter(F.col("print_a").isNotNull()).groupBy(
        *FINGERPRINT_COLUMNS, "scope"
    )
    distinct = distinct.agg(
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
        F.first("vector").alias("vector"),
    )
    distinct = materialize_parquet(
        distinct.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )
    nodes = distinct.selectExpr("node", "scope AS group", "copies", "vector")
    assignments = partition_into_cells(nodes, min_cosine, cell_rows, sample_rows)
    matches = _compare_in_cells(assignments, min_cosine, block_rows)

    components = connected_components(matches.selectExpr("node AS a", "root AS b"))
    node_stats = (
        distinct.drop("vector", "scope")
        .join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    min_ids = node_stats.groupBy("component").agg(
        F.min("first_id").alias("smallest_id")
    )
    component_id = F.coalesce("smallest_id", "vec_id")
    return fingerprinted.join(
        node_stats.join(min_ids, "component"), FINGERPRINT_COLUMNS, "left"
    ).select(
        "vec_id",
        F.zeroifnull(F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _with_fingerprint(embeddings: DataFrame, scope_col: str | None) -> DataFrame:
    """Add a 128-bit fingerprint of each vector and its scope; null if the row cannot be linked."""
    vector = F.col("embedding")
    label = F.col(scope_col) if scope_col else F.lit(0)
    is_valid = label.isNotNull() & F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid &= F.exists(vector, lambda x: x != 0)
    return embeddings.select(
        "vec_id",
        vector.alias("vector"),
        F.xxhash64(label, F.size(vector)).alias("scope"),
        *(
            F.when(is_valid, F.xxhash64(F.lit(name), label, vector)).alias(name)
            for name in FINGERPRINT_COLUMNS
        ),
    )


def _compare_in_cells(
    assignments: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return the ``links`` count and local ``root`` of each linked ``node`` in each tile."""
    node_window = Window.partitionBy("node")
    primary_cell = F.max(F.when(F.col("resident"), F.col("group"))).over(node_window)
    assignments = assignments.withColumns(
        {"home": primary_cell, "cells": F.collect_list("group").over(node_window)}
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            offsets = lengths_to_offsets(
                run_lengths(run_start_mask(batch["tile"].to_numpy()))
            )
            tiles = (batch[start:stop] for start, stop in zip(offsets, offsets[1:]))
            yield pa.concat_batches([_compare_tile(tile, min_cosine) for tile in tiles])

    tiles = replicate_to_tiles(assignments, block_rows)
    return materialize_parquet(
        tiles.mapInArrow(compare_partition, "node long, links long, root long"),
        "vector-links",
    )


def _compare_tile(tile: pa.RecordBatch, min_cosine: float) -> pa.RecordBatch:
    points = to_unit_vectors(tile["vector"])
    left = np.flatnonzero(tile["left"])
    right = np.flatnonzero(tile["right"])
    a, b = np.nonzero(
        (points[left] @ points[right].T >= min_cosine) & (left[:, None] < right)
    )
    a, b = left[a], right[b]

    # Vectors replicated to each other's primary cell match twice; count them in the lower cell id.
    cell_ids, cell_indices = np.unique(tile["cells"].flatten(), return_inverse=True)
    primary = cell_ids.searchsorted(tile["home"])
    assignment_keys = np.sort(
        lengths_to_run_ids(tile["cells"].value_lengths().to_numpy()) << 32
        | cell_indices
    )
    owns_pair = (primary[a] <= primary[b]) | (
        lookup_sorted(assignment_keys, a << 32 | primary[b]) < 0
    )
    a, b = a[owns_pair], b[owns_pair]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    size = len(tile)
    n_links = (
        np.bincount(a, copies[b], size) + np.bincount(b, copies[a], size)
    ).astype(np.int64)
    result = {
        "node": nodes,
        "links": n_links,
        "root": nodes[find_local_roots(a, b, size)],
    }
    return pa.record_batch(result).filter(n_links > 0)
