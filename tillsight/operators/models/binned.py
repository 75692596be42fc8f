"""Distributed gradient boosting on binned features.

Trees only see binned values, so rows with identical bins and label are aggregated into one weighted
row, called a *cell*. Each pass sums the cells' statistics by model and selects the splits on the
executors. Only those splits are collected to the driver, regardless of the row and task counts.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.functions.seeded import random_fraction
from tillsight.operators.models.boosting import BoostingTrainer
from tillsight.runtime import checkpoint_dataframe, task_count

PASSES_PER_CACHE = 10
CELLS_PER_BLOCK = 16_384

_PACKED_SCHEMA = StructType().add("growth", "integer").add("values", "binary")

Batches = Iterator[pa.RecordBatch]


class BinnedRows:
    """Context manager that aggregates ``count`` rows into cells and caches them in blocks.

    ``df`` has the segment index, the label and the features, in that order. ``growths`` has
    ``n_models`` trainers per segment, ordered by segment.
    """

    def __init__(
        self, df: DataFrame, growths: Sequence[BoostingTrainer], n_models: int
    ) -> None:
        names = ["growth", "label", *(f"bin_{n}" for n in range(len(df.columns) - 2))]
        schema = ", ".join(f"{name} int" for name in names)
        binned = df.mapInArrow(partial(_bin_rows, growths, n_models, names), schema)
        cells = checkpoint_dataframe(binned.groupBy(names).count())
        sizes = cells.groupBy("growth").agg(F.count("*"), F.sum("count")).collect()
        _, n_cells, n_rows = np.array(sorted(sizes)).T
        self.count = int(n_rows.sum()) // n_models
        self._tasks = task_count(df.sparkSession, int(n_cells.sum()))

        # Give each model a contiguous range of partitions, so each task shuffles few statistics.
        costs = n_cells * [trainer.model.depth for trainer in growths]
        widths = self._tasks * costs / costs.sum()
        start, width = (
            F.lit(x.tolist())[cells.growth] for x in (widths.cumsum() - widths, widths)
        )
        partition_id = (start + width * random_fraction(0, "cells", *names)).cast("int")
        partitioned = cells.withColumn("task", partition_id).repartitionById(
            self._tasks, "task"
        )
        self._blocks = partitioned.groupBy("task", "growth").applyInArrow(
            lambda table: _pack_cells(table, names[2:]), _PACKED_SCHEMA
        )

    def __enter__(self) -> Self:
        self._blocks = checkpoint_dataframe(self._blocks).persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def best_splits(
        self, growths: Sequence[BoostingTrainer], since_pass: int
    ) -> list[np.ndarray]:
        """Return each model's next splits, given margins cached just before ``since_pass``."""
        sums = self._blocks.mapInArrow(
            partial(_compute_split_statistics, growths, since_pass), _PACKED_SCHEMA
        )
        by_model = sums.repartitionById(min(self._tasks, len(growths)), "growth")
        splits = dict(
            by_model.mapInArrow(
                partial(_find_best_splits, growths), _PACKED_SCHEMA
            ).collect()
        )
        return [
            np.frombuffer(splits[i]).reshape(t.shape[1], -1)
            for i, t in enumerate(growths)
        ]

    def add_margins(self, growths: Sequence[BoostingTrainer], since_pass: int) -> None:
        """Update the cached margins with the trees completed in or after ``since_pass``."""
        previous = self._blocks
        updated = previous.mapInArrow(
            partial(_update_margins, growths, since_pass), _PACKED_SCHEMA
        )
        self._blocks = checkpoint_dataframe(updated).persist()
        previous.unpersist()


def grow_across_tasks(growths: Sequence[BoostingTrainer], rows: BinnedRows) -> None:
    """Train all models in shared passes, refreshing the cached margins every few passes."""
    cached_pass = 0
    for pass_idx in range(max(trainer.model.n_passes for trainer in growths)):
        if pass_idx == cached_pass + PASSES_PER_CACHE:
            rows.add_margins(growths, cached_pass)
            cached_pass = pass_idx
        for trainer, splits in zip(growths, rows.best_splits(growths, cached_pass)):
            trainer.advance(splits)


def _bin_rows(
    growths: Sequence[BoostingTrainer], n_models: int, names: list[str], rows: Batches
) -> Batches:
    for batch in rows:
        segments, labels, *values = map(np.asarray, batch.columns)
        for segment in np.unique(segments):
            indices = np.flatnonzero(segments == segment)
            for model_idx in range(segment * n_models, (segment + 1) * n_models):
                bins = growths[model_idx].binned(
                    [feature[indices] for feature in values]
                )
                columns = np.vstack(
                    [np.full(len(indices), model_idx), labels[indices], bins]
                )
                yield pa.record_batch(list(columns.astype(np.int32)), names)


def _pack_cells(cells: pa.Table, bin_cols: Sequence[str]) -> pa.Table:
    """Serialise cells into blocks with one row each for margins, labels, counts and each feature."""
    columns = [
        np.zeros(len(cells)),
        *(np.asarray(cells[c]) for c in ("label", "count", *bin_cols)),
    ]
    slices = (
        slice(i, i + CELLS_PER_BLOCK) for i in range(0, len(cells), CELLS_PER_BLOCK)
    )
    blocks = (
        np.array([column[block_slice] for column in columns]) for block_slice in slices
    )
    return pa.Table.from_batches(
        [_pack(cells["growth"][0].as_py(), block) for block in blocks]
    )


def _iter_updated_blocks(
    growths: Sequence[BoostingTrainer], since_pass: int, blocks: Batches
) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """Yield each block's model index with its bins, labels, up-to-date margins and counts."""
    for model_idx, values in _unpack_batches(blocks):
        trainer = growths[model_idx]
        block = values.reshape(3 + trainer.shape[2], -1)
        (cached_margins, labels, counts), bins = block[:3], block[3:].astype(np.int32)
        yield model_idx, (
            bins,
            labels,
            cached_margins + trainer.margins(bins, since_pass),
            counts,
        )


def _update_margins(
    growths: Sequence[BoostingTrainer], since_pass: int, blocks: Batches
) -> Batches:
    for model_idx, (bins, labels, margins, counts) in _iter_updated_blocks(
        growths, since_pass, blocks
    ):
        yield _pack(model_idx, np.vstack([margins, labels, counts, bins]))


def _compute_split_statistics(
    growths: Sequence[BoostingTrainer], since_pass: int, blocks: Batches
) -> Batches:
    updated = _iter_updated_blocks(growths, since_pass, blocks)
    for model_idx, sums in _sum_by_model(
        (i, growths[i].statistics(*cells)) for i, cells in updated
    ):
        yield _pack(model_idx, sums)


def _find_best_splits(
    growths: Sequence[BoostingTrainer], statistics: Batches
) -> Batches:
    for model_idx, sums in _sum_by_model(_unpack_batches(statistics)):
        yield _pack(
            model_idx,
            growths[model_idx].best_splits(sums.reshape(growths[model_idx].shape)),
        )


def _sum_by_model(
    partial_sums: Iterable[tuple[int, np.ndarray]],
) -> Iterable[tuple[int, np.ndarray]]:
    totals = defaultdict(float)
    for model_idx, values in partial_sums:
        totals[model_idx] += values
    return totals.items()


def _pack(model_idx: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"growth": pa.array([model_idx], pa.int32()), "values": [values.tobytes()]}
    )


def _unpack_batches(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for model_idx, values in zip(*batch.columns):
            yield model_idx.as_py(), np.frombuffer(values.as_buffer())
