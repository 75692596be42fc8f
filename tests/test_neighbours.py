"""Test the nearest-neighbour search against a brute-force pairwise comparison."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests import brute_force
from tillsight.operators.neighbours import nearest_neighbours, search
from tillsight.operators.neighbours.kdtree import KdTrees

FEATURES = ["x", "y", "z"]


def generate_point_clouds() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    with_duplicates = rng.normal(size=(1500, 3))
    with_duplicates[::3] = 0.25
    return {
        "heavy tails": rng.standard_cauchy((1500, 3)) * [1, 0.01, 1000],
        "lattice of ties": rng.integers(-4, 5, (1500, 3)).astype(float),
        "a third on one spot": with_duplicates,
        "faint noise": rng.integers(0, 3, (300, 3)) + rng.random((300, 3)) * 1e-12,
        "line": np.arange(900.0).reshape(300, 3) * [1, 0, 0],
        "all equal": np.ones((40, 3)),
        "pair": np.array([[0.0, 0, 0], [-0.0, 0, 0]]),
        "alone": np.zeros((1, 3)),
    }


@pytest.mark.parametrize(
    "count, region_rows, salts", [(9, 65_536, 256), (9, 40, 3), (1, 8, 256)]
)
def test_neighbours_match_brute_force_per_group(
    spark, monkeypatch, count, region_rows, salts
):
    monkeypatch.setattr(search, "MAX_REGION_ROWS", region_rows)
    monkeypatch.setattr(search, "SALTS", salts)
    groups = {
        name: pd.DataFrame(points, columns=FEATURES)
        for name, points in generate_point_clouds().items()
    }
    pdf = pd.concat(groups, names=["cloud", "customer_id"]).reset_index()
    pdf = pdf.sample(frac=1, random_state=0)
    actual = nearest_neighbours(
        spark.createDataFrame(pdf), FEATURES, count, by=["cloud"]
    ).toArrow()
    actual = actual.sort_by("customer_id").to_pandas().groupby("cloud").neighbours

    for name, points in generate_point_clouds().items():
        ids, distances = brute_force.find_nearest_neighbours(points, count)
        neighbours = actual.get_group(name)
        assert [
            [n["customer_id"] for n in row] for row in neighbours
        ] == ids.tolist(), name
        assert np.allclose(
            [[n["distance"] for n in row] for row in neighbours], distances
        ), name


def test_rejects_zero_neighbour_count(spark):
    with pytest.raises(ValueError, match="count"):
        nearest_neighbours(spark.range(3), ["id"], 0, key=["id"])


@settings(deadline=None, derandomize=True, database=None)
@given(
    points=arrays(float, (60, 2), elements=st.integers(-5, 5), fill=st.nothing()),
    radius=st.floats(0, 6),
)
def test_leaves_within_covers_all_points_within_radius(points, radius):
    trees = KdTrees.build(points[:30], [30], leaf_size=3).covering()
    point_leaf_pairs = set(
        zip(*trees.leaves_within(points, np.full(len(points), radius)))
    )
    query_idx, neighbour_idx = np.nonzero(
        brute_force.pairwise_distances(points, points) <= radius
    )
    assert set(zip(query_idx, trees.leaf_of(points)[neighbour_idx])) <= point_leaf_pairs
