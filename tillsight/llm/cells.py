"""Partition embedding vectors into cells with hierarchical spherical k-means.

Every vector has one primary cell, where it is marked ``resident``. Vectors near a boundary are
also replicated to the neighbouring cells. An oversized cell is split again by its own k-means, so
cells stay small regardless of the number of vectors.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrays import splitmix64
from tillsight.llm.joins import broadcast_if_small
from tillsight.runtime import materialize_parquet

MAX_BRANCHES = 256
ITERATIONS = 10
# Groups smaller than this are not worth running k-means on.
MIN_SPLIT_ROWS = 16
ROWS_PER_BLOCK = 4096
# A similar pair is missed only if its difference, projected onto the normal of the boundary between
# the two cells, reaches about twice this many standard deviations.
PROBE_DEVIATIONS = 2.5


def partition_into_cells(
    vectors: DataFrame, min_cosine: float, cell_rows: int, sample_rows: int
) -> DataFrame:
    """Assign each ``node`` and ``vector`` to cells, overwriting ``group`` and adding ``resident``.

    Each k-means is fitted on at most ``sample_rows`` vectors and then assigns all of them. A cell
    with more than ``cell_rows`` primary members is split again, unless it holds most of its
    parent's: those are near-duplicates, which no boundary can separate.
    """
    assignments = vectors.withColumns(
        {"resident": F.lit(True), "parent_size": F.lit(2**62)}
    )
    size, max_size = F.col("size"), MIN_SPLIT_ROWS
    while True:
        cell_sizes = assignments.groupBy("group", "parent_size").agg(
            F.count_if("resident").alias("size"),
            F.ceil(F.count("*") / ROWS_PER_BLOCK).alias("blocks"),
        )
        oversized = cell_sizes.filter(
            (size > max_size) & (2 * size <= F.col("parent_size"))
        )
        oversized = materialize_parquet(oversized.drop("parent_size"), "crowded-cells")
        if oversized.isEmpty():
            return assignments.drop("parent_size")
        joined = assignments.join(broadcast_if_small(oversized), "group", "left")
        reassigned = _split_cells(
            joined.filter(size.isNotNull()), min_cosine, sample_rows
        )
        unchanged = joined.filter(size.isNull()).select(assignments.columns)
        assignments = materialize_parquet(
            unchanged.union(reassigned.select(assignments.columns)), "cells"
        )
        max_size = cell_rows


def to_unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix with L2-normalised rows."""
    return _normalise_rows(
        vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    )


def spherical_kmeans(
    sample: np.ndarray, n_clusters: int, min_cosine: float
) -> np.ndarray:
    """Fit unit centroids with Lloyd's algorithm, seeded by the first rows of a shuffled sample."""
    centroids = _deduplicate_points(sample[:n_clusters], min_cosine)
    for _ in range(ITERATIONS):
        is_member = (sample @ centroids.T).argmax(axis=1) == np.arange(len(centroids))[
            :, None
        ]
        sums = is_member.astype(np.float64) @ sample
        centroids = np.where(
            sums.any(axis=1, keepdims=True), _normalise_rows(sums), centroids
        )
    return _deduplicate_points(centroids, min_cosine)


def _split_cells(df: DataFrame, min_cosine: float, sample_rows: int) -> DataFrame:
    """Fit each cell's centroids in one task, then replicate them to assign each block of rows."""

    def fit_centroids(sampled: pa.Table) -> pa.Table:
        sample = to_unit_vectors(
            sampled.sort_by("draw")["vector"][:sample_rows].combine_chunks()
        )
        n_clusters = min(math.isqrt(sampled["size"][0].as_py()), MAX_BRANCHES)
        centroids = spherical_kmeans(sample, n_clusters, min_cosine)
        model = sampled.select(["group", "blocks"])[:1].append_column(
            "centres", [[centroids.ravel()]]
        )
        return model.append_column("margin", [[_probe_margin(sample, min_cosine)]])

    def assign_cells(block: pa.Table, model: pa.Table) -> pa.Table:
        points = to_unit_vectors(block["vector"].combine_chunks())
        centroids = model["centres"][0].values.to_numpy().reshape(-1, points.shape[1])
        cosines = points @ centroids.T
        nearest = cosines.argmax(axis=1)
        centroid_distances = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))[
            nearest
        ]
        gaps = cosines.max(axis=1, keepdims=True) - cosines
        row, cell = np.nonzero(
            gaps <= model["margin"][0].as_py() * centroid_distances + 1e-12
        )
        group = splitmix64(block["group"].to_numpy()[row] + cell).view(np.int64)
        is_primary = block["resident"].to_numpy()[row] & (cell == nearest[row])
        assignments = block.drop_columns(["group", "resident"]).take(row)
        return assignments.append_column("group", [group]).append_column(
            "resident", [is_primary]
        )

    sample_key = F.pmod(F.xxhash64("group", "vector"), F.lit(2**52)) / 2**52
    models = (
        df.filter(
            F.col("resident") & (sample_key * F.col("size") < 1.2 * sample_rows + 100)
        )
        .withColumn("draw", sample_key)
        .groupBy("group")
        .applyInArrow(
            fit_centroids,
            "group long, blocks long, centres array<double>, margin double",
        )
    )
    block_models = materialize_parquet(models, "centres").selectExpr(
        "*", "explode(sequence(0L, blocks - 1)) AS block"
    )
    blocks = df.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    cogrouped = blocks.groupBy("group", "block").cogroup(
        block_models.groupBy("group", "block")
    )
    return cogrouped.applyInArrow(assign_cells, blocks.schema).withColumn(
        "parent_size", F.col("size")
    )


def _probe_margin(sample: np.ndarray, min_cosine: float) -> float:
    """Return the distance to a boundary within which a vector is replicated across it.

    Half the maximum distance between similar vectors is always enough. The higher the effective
    dimensionality, the less of that distance lies across any single boundary.
    """
    distinct_points = _deduplicate_points(sample[:MAX_BRANCHES], min_cosine)
    variances = (
        np.linalg.svdvals(distinct_points - distinct_points.mean(axis=0)) ** 2 + 1e-12
    )
    effective_dims = variances.sum() ** 2 / (variances**2).sum()
    return math.sqrt(2 - 2 * min_cosine) * min(
        0.5, PROBE_DEVIATIONS / math.sqrt(effective_dims)
    )


def _deduplicate_points(points: np.ndarray, min_cosine: float) -> np.ndarray:
    """Drop points that are near-duplicates of an earlier point."""
    return points[~np.tril(points @ points.T >= min_cosine, -1).any(axis=1)]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise rows without overflow or underflow; zero rows stay zero."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
