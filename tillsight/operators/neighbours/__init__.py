"""Nearest-neighbour search, used by spectral clustering, oversampling and Tomek links."""

from tillsight.operators.neighbours.search import (
    nearest_neighbours,
    neighbour_graph,
    neighbour_list,
)

__all__ = ["nearest_neighbours", "neighbour_graph", "neighbour_list"]
