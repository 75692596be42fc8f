"""Near-duplicate detection and deduplication based on word shingles.

Documents with identical shingle sets are collapsed into one node. An LSH forest generates a few
candidate neighbours per node, which connects most of each cluster at linear cost. Regions that still
contain multiple components are then scanned for cross-component edges, so the neighbour limit loses
no candidates. Every edge is verified against the full shingle sets.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrays import to_list_array
from tillsight.llm.batches import (
    computed,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from tillsight.llm.components import connected_components
from tillsight.llm.joins import broadcast_if_small
from tillsight.llm.lsh_forest import Forest
from tillsight.llm.sketches import SKETCH_SCHEMA, compute_shingle_sets, compute_sketches
from tillsight.runtime import materialize_parquet

ROW_KEY = ["id_hash", "text_hash"]


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, forest: Forest = Forest(threshold=0.8)
) -> DataFrame:
    """Cluster rows of ``doc_id`` and ``text`` whose Jaccard similarity meets the forest's threshold.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``kept``, which is true for that representative. A shingle set holds the distinct
    n-grams of ``shingle_words`` words in the full ASCII-lowercased text; a shorter text is a single
    shingle.

    Texts that are null or have no words never match. Duplicate rows get the same result, and a null
    id is the representative only if all ids in its cluster are null. Other columns are ignored, and
    empty input gives an empty result.
    """
    assignments = _assign_components(docs, shingle_words, forest)
    min_ids = assignments.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    min_ids = broadcast_if_small(materialize_parquet(min_ids, "smallest-ids"))
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return assignments.join(min_ids, "component").select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, forest: Forest = Forest(threshold=0.8)
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` cluster, with its columns unchanged.

    The row with the smallest id is kept. Ties are broken by text hash, then arbitrarily. All rows
    without words are kept.
    """
    key_cols = [unique_column_name(docs, name) for name in ROW_KEY]
    representatives = (
        _assign_components(docs, shingle_words, forest)
        .groupBy("component", "doc_id", *ROW_KEY)
        .count()
        .groupBy("component")
        .agg(
            F.min(F.struct(F.isnull("doc_id"), "doc_id", *ROW_KEY, "count")).alias(
                "first"
            )
        )
        .select(*(F.col("first")[field] for field in (*ROW_KEY, "count")))
    )
    representatives = materialize_parquet(
        representatives.toDF(*key_cols, "count"), "representatives"
    )
    keyed_docs = docs.withColumns(dict(zip(key_cols, _row_key())))

    def select_representatives(condition: Column) -> DataFrame:
        keys = broadcast_if_small(representatives.filter(condition).select(*key_cols))
        return keyed_docs.join(keys, key_cols, "left_semi")

    unique_rows = select_representatives(F.col("count") == 1)
    duplicate_rows = select_representatives(F.col("count") > 1)
    return unique_rows.unionByName(duplicate_rows.dropDuplicates(key_cols)).drop(
        *key_cols
    )


def _row_key() -> list[Column]:
    return [
        F.xxhash64(c).alias(name)
        for c, name in zip((F.col("doc_id"), text_or_empty()), ROW_KEY)
    ]


def _assign_components(
    docs: DataFrame, shingle_words: int, forest: Forest
) -> DataFrame:
    """Return each row's id, row key, ``n_shingles`` and the ``component`` id of its cluster."""
    signature_length = forest.trees * forest.depth
    sketch = computed(
        text_or_empty(),
        lambda: lambda texts: compute_sketches(texts, shingle_words, signature_length),
        SKETCH_SCHEMA,
    )
    sketches = with_struct_fields(
        docs.select("doc_id", *_row_key(), text_or_empty()), sketch
    ).drop("text")
    sketches = materialize_parquet(
        sketches.withColumn("node", F.monotonically_increasing_id()), "sketches"
    )
    fingerprint_groups = sketches.filter(F.col("n_shingles") > 0).groupBy("fingerprint")
    fingerprint_groups = materialize_parquet(
        fingerprint_groups.agg(F.min("node").alias("node")), "equal-sets"
    )

    distinct_sketches = sketches.join(
        broadcast_if_small(fingerprint_groups.select("node")), "node", "left_semi"
    )
    node_regions = materialize_parquet(
        forest.shared_regions(distinct_sketches), "forest"
    )
    candidates = materialize_parquet(
        sketches.select("node", *ROW_KEY).join(node_regions, "node", "left_semi"),
        "candidates",
    )
    components = _find_components(
        node_regions,
        _compute_candidate_shingles(docs, candidates, shingle_words),
        forest,
    )

    fingerprint_components = _with_component(fingerprint_groups, components).select(
        "fingerprint", "component"
    )
    assignments = sketches.join(fingerprint_components, "fingerprint", "left").select(
        "doc_id",
        *ROW_KEY,
        "n_shingles",
        F.coalesce("component", "node").alias("component")
    )
    return materialize_parquet(assignments, "groups")


def _compute_candidate_shingles(
    docs: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute candidates' shingle sets, which is cheaper than storing sets for the whole corpus."""

    def compute_shingles(texts):
        hashes, sizes = compute_shingle_sets(texts, shingle_words)
        return to_list_array(hashes.view("int64"), sizes)

    texts = docs.select(*_row_key(), text_or_empty()).join(
        broadcast_if_small(candidates), ROW_KEY
    )
    shingles = computed(F.col("text"), lambda: compute_shingles, "array<long>").alias(
        "members"
    )
    return materialize_parquet(
        texts.dropDuplicates(["node"]).select("node", shingles), "shingles"
    )


def _find_components(
    node_regions: DataFrame, shingle_sets: DataFrame, forest: Forest
) -> DataFrame:
    """Find connected components by verifying candidate edges in up to three passes.

    Verify prefix neighbours first, then the best candidate for each pair of components, and finally
    all remaining candidates between unresolved components.
    """
    threshold = Fraction(str(forest.threshold))
    intersection_size = F.size(F.array_intersect("in_a", "in_b")).cast("decimal(10)")
    union_size = F.size("in_a") + F.size("in_b") - intersection_size
    is_match = (
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        joined = pairs.join(shingle_sets.toDF("a", "in_a"), "a").join(
            shingle_sets.toDF("b", "in_b"), "b"
        )
        return materialize_parquet(
            joined.select(*pairs.columns, is_match.alias("linked")), "checked-pairs"
        )

    edges = (
        verify_pairs(forest.neighbours(node_regions)).filter("linked").select("a", "b")
    )
    best_pairs = verify_pairs(
        forest.bridges(_with_component(node_regions, connected_components(edges)), True)
    )
    edges = edges.union(best_pairs.filter("linked").select("a", "b"))
    components = connected_components(edges)

    unresolved_pairs = best_pairs.filter(F.col("has_others") & ~F.col("linked"))
    if unresolved_pairs.isEmpty():
        return components
    endpoints = unresolved_pairs.select(F.explode(F.array("low", "high")).alias("node"))
    unresolved_components = (
        _with_component(endpoints, components).select("component").distinct()
    )
    unresolved_components = broadcast_if_small(
        materialize_parquet(unresolved_components, "open-components")
    )
    remaining_regions = _with_component(node_regions, components).join(
        unresolved_components, "component", "left_semi"
    )
    remaining_pairs = verify_pairs(
        forest.bridges(materialize_parquet(remaining_regions, "open-forest"), False)
    )
    return connected_components(
        edges.union(remaining_pairs.filter("linked").select("a", "b"))
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))
