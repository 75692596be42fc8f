"""Spectral clustering of the exact nearest-neighbour graph.

Points are embedded using the graph Laplacian's lowest eigenvectors, then clustered with k-means.
The eigenvectors come from subspace iteration on the full edge list: each step averages a node's
neighbours, each cycle of steps applies a Chebyshev filter, and a Rayleigh-Ritz projection follows.
The lowest eigenvalues are so close that random initialisation would need thousands of steps, so the
initial vectors come from a coarsened graph. Cycles repeat until the full-graph residuals are small.

All joins are sort-merge joins. A broadcast would send all vectors through the driver on every step.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numeric import double_sql
from tillsight.operators.clustering.coarsening import (
    approximate_eigenvectors,
    merge_parallel_edges,
)
from tillsight.operators.clustering.kmeans import fit_kmeans
from tillsight.operators.neighbours import nearest_neighbours
from tillsight.operators.points import PointSet
from tillsight.reporting import log
from tillsight.runtime import checkpoint_dataframe
from tillsight.settings import GRAPH_NEIGHBOURS, N_CLUSTERS, SEED

EXTRA_EIGENVECTORS = 4
STEPS_PER_CHECKPOINT = 6
MAX_CYCLES = 30
# Each cycle runs enough steps to damp the unwanted eigenvectors by this factor.
DAMPING = 5
# Limit on residual / eigengap, which bounds a vector's component along the unwanted eigenvectors.
TOLERANCE = 0.1
# Eigenvalues and residuals below this threshold are treated as zero.
EPSILON = 1e-6
# Number of nodes that a point's surplus duplicates are hashed into.
NODES_PER_DUPLICATE_GROUP = 128


def spectral_labels(
    points: PointSet,
    k: int = N_CLUSTERS,
    n_neighbours: int = GRAPH_NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Return each point's key and ``cluster``. ``n_neighbours`` includes the point itself."""
    if points.count < 2:
        return points.frame.select(points.key, F.lit(0).alias("cluster"))
    embedding = spectral_embedding(points, k, n_neighbours, seed)
    with PointSet(embedding, embedding.columns[1:], points.key) as embedded_points:
        model = fit_kmeans(embedded_points, k, seed)
    return model.label(embedding, embedded_points.columns).select(points.key, "cluster")


def spectral_embedding(
    points: PointSet,
    k: int = N_CLUSTERS,
    n_neighbours: int = GRAPH_NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Return each point's key and entries in the normalised Laplacian's ``k`` lowest eigenvectors.

    Entries are divided by the square root of the point's degree. Requires at least two points.
    """
    assignments = checkpoint_dataframe(_assign_nodes(points, n_neighbours - 1))
    edges = checkpoint_dataframe(_build_edges(assignments, points.key))
    degrees = edges.groupBy("other").agg(F.sum("weight").alias("degree"))
    transitions = checkpoint_dataframe(edges.join(degrees.hint("merge"), "other"))

    vectors = approximate_eigenvectors(edges, k + EXTRA_EIGENVECTORS, seed)
    for _ in range(MAX_CYCLES):
        ritz, eigenvalues, residuals = _ritz_vectors(
            transitions, checkpoint_dataframe(vectors)
        )
        if (
            residuals < np.maximum(TOLERANCE * (eigenvalues[-1] - eigenvalues), EPSILON)
        )[:k].all():
            break
        vectors = _apply_polynomial_filter(
            transitions, ritz, lowest=np.clip(eigenvalues[-1], EPSILON, 1)
        )
    else:
        log.warning("The eigenvectors have not settled in %d cycles", MAX_CYCLES)
    # Round so that floating-point summation order cannot affect tie-breaking.
    entries = (F.round(name, 5).alias(name) for name in ritz.columns[1 : k + 1])
    return checkpoint_dataframe(
        assignments.join(ritz.hint("merge"), "node").select(points.key, *entries)
    )


def _assign_nodes(points: PointSet, n_neighbours: int) -> DataFrame:
    """Return each point's key, neighbour keys (``chosen``) and graph ``node``.

    In a large group of duplicates, all points have the same first few as neighbours, and the
    surplus points are never selected. These have identical eigenvector entries, so merging them
    into shared nodes bounds the number of edges per node.
    """
    key = F.col(points.key)
    coordinates = points.frame.select(key, *points.columns)
    knn = nearest_neighbours(
        coordinates, points.columns, n_neighbours, key=[points.key]
    )
    is_surplus = F.forall(
        "neighbours", lambda n: (n["distance"] == 0) & (n[points.key] < key)
    )
    neighbour_keys = F.col("neighbours")[points.key]
    shared_node = F.xxhash64(
        F.lit("crowd"),
        neighbour_keys,
        F.pmod(F.hash(key), F.lit(NODES_PER_DUPLICATE_GROUP)),
    )
    node = F.when(is_surplus, shared_node).otherwise(F.xxhash64(key))
    return knn.select(key, neighbour_keys.alias("chosen"), node.alias("node"))


def _build_edges(assignments: DataFrame, key: str) -> DataFrame:
    """Build edges with weight 0.5 each way per neighbour link, plus a self-loop per node."""
    stack_args = "node, other, count / 2, other, node, count / 2, node, node, 0D"
    # Pre-aggregate to avoid join skew when many duplicate points share a neighbour.
    links = (
        assignments.select("node", F.explode("chosen").alias(key))
        .groupBy("node", key)
        .count()
    )
    directed = links.join(
        assignments.select(key, F.col("node").alias("other")).hint("merge"), key
    )
    return merge_parallel_edges(
        directed.selectExpr(f"stack(3, {stack_args}) AS (node, other, weight)")
    )


def _apply_polynomial_filter(
    transitions: DataFrame, vectors: DataFrame, lowest: float
) -> DataFrame:
    """Damp eigenvalues from ``lowest`` to 2 with a Chebyshev filter, using one step per root."""
    n_steps = math.ceil(math.acosh(DAMPING) / math.acosh((2 + lowest) / (2 - lowest)))
    roots = lowest + (2 - lowest) * (1 - np.polynomial.chebyshev.chebpts1(n_steps)) / 2
    for step, root in enumerate(map(double_sql, _leja_order(roots))):
        if step and step % STEPS_PER_CHECKPOINT == 0:
            vectors = checkpoint_dataframe(vectors)
        coefficient = f"(weight / degree + if(node = other, {root} - 1, 0)) / {root}"
        sums = (
            F.expr(f"sum({coefficient} * {name}) AS {name}")
            for name in vectors.columns[1:]
        )
        joined = transitions.join(vectors.hint("merge"), "node")
        vectors = joined.groupBy(F.col("other").alias("node")).agg(*sums)
    return vectors


def _leja_order(roots: np.ndarray) -> Iterator[float]:
    """Yield the roots in Leja order, which keeps successive filter steps numerically stable."""
    log_distances = np.zeros(len(roots))
    while len(roots):
        index = log_distances.round(6).argmax()
        root = roots[index]
        roots = np.delete(roots, index)
        log_distances = np.delete(log_distances, index) + np.log(np.abs(roots - root))
        yield root


def _ritz_vectors(
    transitions: DataFrame, vectors: DataFrame
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return the Ritz vectors, Ritz values and residual norms for the span of ``vectors``."""
    columns = vectors.columns[1:]
    combined = transitions.join(vectors.hint("merge"), "node").groupBy(
        "other", "degree"
    )
    combined = combined.agg(
        *(F.expr(f"sum(if(node = other, {name}, 0)) AS {name}") for name in columns),
        *(F.expr(f"sum(weight / degree * {name}) AS near_{name}") for name in columns),
    )
    products = _inner_products(combined.drop("other"))
    (gram, projected), (_, projected_sq) = (
        np.hsplit(half, 2) for half in np.vsplit(products, 2)
    )

    basis = np.linalg.inv(np.linalg.cholesky(gram)).T
    # Break ties between equal eigenvalues (e.g. in a disconnected graph) by original vector order.
    tie_breaker = np.diag(1e-8 * np.arange(len(columns)))
    rotation = np.linalg.eigh(
        tie_breaker - (basis.T @ projected @ basis).round(11)
    ).eigenvectors
    basis = basis @ (
        rotation
        * np.sign(rotation[np.abs(rotation).argmax(axis=0), range(len(columns))])
    )
    rayleigh, sq_norms = (
        np.diag(basis.T @ matrix @ basis) for matrix in (projected, projected_sq)
    )
    exprs = (
        " + ".join(f"{double_sql(x)} * {v}" for x, v in zip(coeffs, columns))
        for coeffs in basis.T
    )
    ritz = vectors.selectExpr(
        "node", *(f"{expr} AS {name}" for expr, name in zip(exprs, columns))
    )
    return ritz, 1 - rayleigh, np.sqrt(np.maximum(sq_norms - rayleigh**2, 0))


def _inner_products(vectors: DataFrame) -> np.ndarray:
    """Return the weighted mean product of each column pair; the first column holds the weights."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights, *entries = map(np.asarray, batch.columns)
            sums = np.append(entries * weights @ np.transpose(entries), weights.sum())
            yield pa.record_batch({"place": np.arange(len(sums)), "total": sums})

    totals = (
        vectors.mapInArrow(multiply, "place long, total double")
        .groupBy("place")
        .sum("total")
    )
    *sums, total_weight = (total for _, total in sorted(totals.collect()))
    return np.reshape(sums, (len(vectors.columns) - 1, -1)) / total_weight
