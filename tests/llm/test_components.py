"""Tests for connected components and tiling against brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from tillsight.llm.components import connected_components
from tillsight.llm.tiles import replicate_to_tiles


def brute_force_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def test_multilevel_contraction_handles_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(400)] + [(1000, n) for n in range(1001, 1500)]
    edges += [
        (rng.randrange(2000, 3000), rng.randrange(2000, 3000)) for _ in range(500)
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=150
    )
    assert sorted(result_df.collect()) == sorted(
        brute_force_components(sum(edges, ()), edges).items()
    )


def test_each_pair_with_a_resident_row_is_in_exactly_one_bounded_tile(spark):
    rows = [(node % 5 // 3, node, node % 4 == 0) for node in range(200)] + [
        (9, 500, False)
    ]
    df = spark.createDataFrame(rows, "group long, node long, resident boolean")
    tiles = defaultdict(list)
    for row in replicate_to_tiles(df, block_rows=10).collect():
        tiles[row.tile].append(row)
    pairs = (pair for tile in tiles.values() for pair in combinations(tile, 2))
    actual = Counter(
        frozenset((a.node, b.node)) for a, b in pairs if a.left and b.right
    )
    expected = [
        (a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and (a[2] or b[2])
    ]
    assert actual == Counter(map(frozenset, expected))
    assert max(map(len, tiles.values())) < 40
