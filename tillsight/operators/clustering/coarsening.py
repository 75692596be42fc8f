"""Initial estimates of a graph Laplacian's lowest eigenvectors, using multilevel coarsening.

These vectors vary little along strong edges, so contracting those edges largely preserves them
(as in Dhillon, Guan and Kulis, 2007). At each level, every node gets a random label and takes the
minimum over itself and its strongly connected neighbours; nodes with the same minimum are merged.
Edge weights are summed, which preserves cut weights. Each level is about a third the size of the
previous one, so the total cost is less than twice that of the first level.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.seeded import random_bits
from tillsight.runtime import checkpoint_dataframe

COARSEST_NODES = 1536
# An edge is strong if its normalised weight is at least this fraction of the node's maximum.
STRONG_EDGE_THRESHOLD = 0.3
# Isolated nodes are merged into at most this many buckets.
ISOLATED_NODE_BUCKETS = 128


def approximate_eigenvectors(edges: DataFrame, n_vectors: int, seed: int) -> DataFrame:
    """Return each ``node`` with up to ``n_vectors`` eigenvector components ``v0``, ``v1``, etc.

    ``edges`` needs ``node``, ``other`` and ``weight`` in both directions, and a self-loop per node.
    """
    levels = []
    n_nodes = edges.filter("node = other").count()
    while n_nodes > COARSEST_NODES:
        mapped_df = checkpoint_dataframe(_with_parents(edges, seed, len(levels)))
        levels.append(mapped_df.filter("node = other").select("node", "parent"))
        edges = merge_parallel_edges(
            mapped_df.selectExpr("parent AS node", "other_parent AS other", "weight")
        )
        n_nodes = levels[-1].select("parent").distinct().count()

    vectors_df = edges.sparkSession.createDataFrame(
        _eigenvectors(edges.toArrow(), n_vectors)
    )
    for level_df in reversed(levels):
        parent_vectors_df = vectors_df.withColumnRenamed("node", "parent")
        vectors_df = level_df.join(parent_vectors_df.hint("merge"), "parent").drop(
            "parent"
        )
    return vectors_df


def merge_parallel_edges(edges: DataFrame) -> DataFrame:
    """Merge edges with the same ``node`` and ``other`` by summing their weights."""
    return edges.groupBy("node", "other").agg(F.sum("weight").alias("weight"))


def _with_parents(edges: DataFrame, seed: int, level: int) -> DataFrame:
    """Add ``parent`` and ``other_parent``, the next-level nodes that the endpoints map to."""
    node_window = Window.partitionBy("node")
    other_window = Window.partitionBy("other")
    is_self_loop = F.col("node") == F.col("other")
    # Normalise by the neighbour's weighted degree so large nodes don't absorb all their neighbours.
    normalised_weight = F.when(
        ~is_self_loop, F.col("weight") / F.sum("weight").over(other_window)
    )
    is_candidate = is_self_loop | (
        F.col("pull") >= STRONG_EDGE_THRESHOLD * F.col("strongest")
    )
    random_label = F.when(
        is_candidate, random_bits(seed, f"nodes of level {level}", "other")
    )
    isolated_bucket = F.when(
        F.isnull("strongest"), F.pmod("node", F.lit(ISOLATED_NODE_BUCKETS))
    )
    return (
        edges.withColumn("pull", normalised_weight)
        .withColumn("strongest", F.max("pull").over(node_window))
        .withColumn(
            "parent", isolated_bucket.otherwise(F.min(random_label).over(node_window))
        )
        .withColumn(
            "other_parent",
            F.max(F.when(is_self_loop, F.col("parent"))).over(other_window),
        )
        .drop("pull", "strongest")
    )


def _eigenvectors(edges: pa.Table, n_vectors: int) -> pa.Table:
    nodes, edge_indices = np.unique(
        [edges["node"], edges["other"]], return_inverse=True
    )
    adjacency = np.zeros((len(nodes), len(nodes)))
    adjacency[*edge_indices] = edges["weight"]
    sqrt_degrees = np.sqrt(adjacency.sum(axis=1))
    # The top eigenvectors of the normalised adjacency are the lowest of the normalised Laplacian.
    vectors = (
        np.linalg.eigh(adjacency / np.outer(sqrt_degrees, sqrt_degrees)).eigenvectors.T[
            ::-1
        ][:n_vectors]
        / sqrt_degrees
    )
    return pa.table(
        {"node": nodes, **{f"v{i}": vector for i, vector in enumerate(vectors)}}
    )
