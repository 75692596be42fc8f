"""Compute connected components by recursive graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.runtime import materialize_parquet

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with its ``component``, the minimum node in it.

    Each task contracts a bounded partition of the edges. A node shared by several partitions
    connects their local roots, and these cross-partition edges form the much smaller graph of the
    next level. Edges are range-partitioned by their lower endpoint hash, which co-locates
    neighbours while still spreading a high-degree node across tasks.
    """
    edges = materialize_parquet(edges.select("a", "b"), "links")
    n_partitions = math.ceil(edges.count() / links_per_task)
    if n_partitions <= 1:
        return _contract_edges(edges.repartition(1))

    hashes = [F.xxhash64(F.lit(level), endpoint) for endpoint in ("a", "b")]
    local_roots = _contract_edges(
        edges.repartitionByRange(n_partitions, F.least(*hashes), F.greatest(*hashes))
    )
    parents = local_roots.groupBy("node").agg(F.min("component").alias("parent"))
    root_edges = local_roots.join(parents, "node").filter(
        F.col("component") != F.col("parent")
    )
    root_edges = root_edges.select(
        F.col("component").alias("a"), F.col("parent").alias("b")
    ).distinct()
    parent_components = connected_components(
        root_edges, links_per_task, level + 1
    ).toDF("parent", "component")
    merged = parents.join(parent_components, "parent", "left")
    component = F.coalesce("component", "parent").alias("component")
    return materialize_parquet(merged.select("node", component), "roots")


def find_local_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node reachable via edges ``a``-``b`` for each node below ``n_nodes``."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[a] != roots[b]
        a, b = roots[a[unmerged]], roots[b[unmerged]]
    return roots


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if endpoints := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
            nodes, (a, b) = np.unique(np.hstack(endpoints), return_inverse=True)
            roots = find_local_roots(a, b, len(nodes))
            yield pa.record_batch({"node": nodes, "component": nodes[roots]})

    return materialize_parquet(
        edges.mapInArrow(contract_partition, "node long, component long"), "roots"
    )
