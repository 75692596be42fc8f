"""Executor-side silhouette functions that sum pairwise distances between blocks."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement, product
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tillsight.functions.distances import distance_factors

ITEM_COLUMNS = ["scheme", "item", "segment_id", "weight"]
BLOCK_SCHEMA = "space bigint, block int, items binary"
SUMS_SCHEMA = "block int, scheme string, other_segment bigint, n double, totals binary"
TOTALS_SCHEMA = """scheme string, item bigint, segment_id bigint, weight bigint,
                   other_segment bigint, total double, n double"""
MEANS_SCHEMA = (
    "scheme string, item bigint, segment_id bigint, weight bigint, a double, b double"
)

# Points per strip, chosen so that the distance matrix between two strips fits in the CPU cache.
STRIP_SIZE = 320

# ((block, scheme, segment), segment weight, per-item distance sums to that segment).
_Sums = tuple[tuple[int, str, int], float, np.ndarray]


def pack_block(items: pa.Table, columns: Sequence[str]) -> pa.Table:
    """Serialise a block's items into a single row as a compressed Arrow IPC stream."""
    sorted_items = _sort_items(items, [*columns, "blur"])
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, sorted_items.schema, options=options) as writer:
        writer.write_table(sorted_items)
    packed = pa.array([sink.getvalue().to_pybytes()])
    return items.select(["space", "block"])[:1].append_column("items", packed)


def tile_sums(
    tiles: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Sum the distances from a block's items to each segment's points in its partner blocks.

    Sums for the task's own block are accumulated and emitted once, at the end. Tiles marked
    ``is_shared`` also emit sums for the partner block.
    """
    weights = defaultdict(float)
    totals = defaultdict(float)
    for tile in (row.as_py() for batch in tiles for row in batch.to_struct_array()):
        for key, weight, sums in _compute_tile_sums(tile, columns):
            if key[0] == tile["block"]:
                weights[key] += weight
                totals[key] += sums
            else:
                yield _pack_sums(key, weight, sums)
    yield from (_pack_sums(key, weights[key], sums) for key, sums in totals.items())


def item_totals(items: pa.Table, sums: pa.Table) -> pa.Table:
    """Return each item's ``total`` distance to the ``n`` points of every ``other_segment``."""
    items = _sort_items(items)
    segments, sizes, totals = _merge_partial_sums(sums, len(items))
    item_idx, segment_idx = np.divmod(np.arange(totals.size), len(segments))
    return (
        items.take(item_idx)
        .append_column("other_segment", [segments[segment_idx]])
        .append_column("total", [totals[segment_idx, item_idx]])
        .append_column("n", [sizes[segment_idx]])
    )


def item_means(items: pa.Table, sums: pa.Table) -> pa.Table:
    """Return each item's mean intra-segment distance ``a`` and nearest-segment distance ``b``."""
    items = _sort_items(items)
    segments, sizes, totals = _merge_partial_sums(sums, len(items))
    own_idx = segments.searchsorted(np.asarray(items["segment_id"]))
    rows = np.arange(len(items))
    a = pa.array(
        totals[own_idx, rows] / np.maximum(sizes[own_idx] - 1, 1),
        mask=sizes[own_idx] == 1,
    )
    totals[own_idx, rows] = np.inf
    b = pa.array(
        (totals / sizes[:, None]).min(axis=0), mask=np.full(len(rows), len(sizes) == 1)
    )
    means = (
        items.append_column("a", a)
        .append_column("b", b)
        .group_by(ITEM_COLUMNS, use_threads=False)
    )
    return means.aggregate([("a", "min"), ("b", "min")]).rename_columns(
        [*ITEM_COLUMNS, "a", "b"]
    )


def _merge_partial_sums(
    sums: pa.Table, n_items: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge partial sums for one block and scheme into segment IDs, weights and distance totals."""
    segments, positions = np.unique(
        np.asarray(sums["other_segment"]), return_inverse=True
    )
    totals = np.zeros((len(segments), n_items))
    for position, packed in zip(positions, sums["totals"]):
        totals[position] += np.frombuffer(packed.as_buffer())
    return segments, np.bincount(positions, sums["n"]), totals


def _sort_items(items: pa.Table, columns: Sequence[str] = ()) -> pa.Table:
    """Sort a block's items. Serialised sums carry no item IDs, so they rely on this order."""
    names = [*ITEM_COLUMNS, *columns]
    return (
        items.select(names)
        .combine_chunks()
        .sort_by([(name, "ascending") for name in names])
    )


def _pack_sums(
    key: tuple[int, str, int], weight: float, sums: np.ndarray
) -> pa.RecordBatch:
    dtypes = pa.int32(), pa.string(), pa.int64(), pa.float64(), pa.binary()
    arrays = [
        pa.array([value], dtype)
        for value, dtype in zip((*key, weight, sums.tobytes()), dtypes)
    ]
    return pa.record_batch(arrays, ["block", "scheme", "other_segment", "n", "totals"])


def _compute_tile_sums(tile: dict, columns: Sequence[str]) -> Iterator[_Sums]:
    tables = [
        pa.ipc.open_stream(tile[field]).read_all()
        for field in ("items", "partner_items")
    ]
    rows = pa.concat_tables(tables)
    split_idx = len(tables[0])
    schemes = rows["scheme"].combine_chunks().dictionary_encode()
    segments, segment_idx = _distinct_rows(
        np.column_stack([schemes.indices, rows["segment_id"]])
    )
    rows = rows.append_column("segment", [segment_idx])
    scheme_names = schemes.dictionary.to_pylist()

    block = partner = _Block(tile["block"], rows[:split_idx], columns, segments)
    if tile["block"] == tile["partner"]:
        for left, right in combinations_with_replacement(block.strips(), 2):
            _accumulate_distances(left, right, both_ways=left is not right)
    else:
        partner = _Block(tile["partner"], rows[split_idx:], columns, segments)
        for left, right in product(block.strips(), partner.strips()):
            _accumulate_distances(left, right, both_ways=tile["is_shared"])
    yield from block.results(partner, scheme_names)
    if tile["is_shared"]:
        yield from partner.results(block, scheme_names)


class _Strip(NamedTuple):
    """A slice of a block's points, with weights for only the ``segments`` they belong to.

    Segments with the same members in this slice share a ``weights`` row, via ``weight_rows``.
    """

    points: np.ndarray
    blur: np.ndarray
    factors: tuple[np.ndarray, np.ndarray]
    segments: np.ndarray
    weights: np.ndarray
    weight_rows: np.ndarray
    sums: np.ndarray


class _Block:
    """One side of a tile: its distinct points, per-segment weights and running distance sums."""

    def __init__(
        self, number: int, rows: pa.Table, columns: Sequence[str], segments: np.ndarray
    ) -> None:
        self.number = number
        self.rows = rows
        self.segments = segments
        points = np.column_stack(
            [np.asarray(rows[name], float) for name in (*columns, "blur")]
        )
        points, point_idx = _distinct_rows(points)
        weights = np.zeros((len(points), len(segments)))
        np.add.at(weights, (point_idx, rows["segment"]), rows["weight"])
        # Sort points by segment membership so that each strip spans only a few segments.
        order = np.lexsort(weights.T > 0)
        self.places = points[order]
        self.weights = weights[order]
        self.place_of_row = order.argsort()[point_idx]
        self.sums = np.zeros((len(segments), len(points)))

    def strips(self) -> list[_Strip]:
        """Split the block into strips whose ``sums`` are views into the block's array."""
        strips = []
        for start in range(0, len(self.places), STRIP_SIZE):
            span = slice(start, start + STRIP_SIZE)
            points = self.places[span, :-1]
            blur = self.places[span, -1]
            segments = np.flatnonzero(self.weights[span].any(axis=0))
            factors = distance_factors(points, blur)
            sums = self.sums[:, span]
            weights, weight_rows = _distinct_rows(self.weights[span, segments].T)
            strips.append(
                _Strip(points, blur, factors, segments, weights, weight_rows, sums)
            )
        return strips

    def results(self, other: Self, scheme_names: Sequence[str]) -> Iterator[_Sums]:
        """Yield distance sums to each segment in ``other`` for this block's rows in that scheme."""
        other_weights = other.weights.sum(axis=0)
        row_schemes = self.segments[self.rows["segment"], 0]
        for segment_idx in np.flatnonzero(other_weights):
            scheme, segment_id = self.segments[segment_idx].tolist()
            sums = self.sums[segment_idx, self.place_of_row[row_schemes == scheme]]
            yield (self.number, scheme_names[scheme], segment_id), other_weights[
                segment_idx
            ], sums


def _accumulate_distances(left: _Strip, right: _Strip, both_ways: bool) -> None:
    sq_distances = left.factors[0] @ right.factors[1]
    # The matrix product loses precision for very small distances, so recompute those directly.
    threshold = 1e-6 * (left.points**2).sum(axis=1)
    rows = np.flatnonzero(sq_distances.min(axis=1) <= threshold)
    if len(rows):
        row, j = np.nonzero(sq_distances[rows] <= threshold[rows, None])
        i = rows[row]
        diffs = left.points[i] - right.points[j]
        sq_distances[i, j] = (diffs**2).sum(axis=1) + left.blur[i] + right.blur[j]
    distances = np.sqrt(sq_distances, out=sq_distances)
    left.sums[right.segments] += (right.weights @ distances.T)[right.weight_rows]
    if both_ways:
        right.sums[left.segments] += (left.weights @ distances)[left.weight_rows]


def _distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a matrix and the inverse indices that reconstruct it."""
    order = np.lexsort(matrix.T)
    is_first = np.ones(len(matrix), bool)
    is_first[1:] = (matrix[order[1:]] != matrix[order[:-1]]).any(axis=1)
    return matrix[order[is_first]], (is_first.cumsum() - 1)[order.argsort()]
