"""Distributed, cached point sets for iterative algorithms."""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.functions.distances import squared_distances_to
from tillsight.functions.seeded import random_fraction
from tillsight.runtime import checkpoint_dataframe, task_count

# Maps a matrix of points to an array of sums whose shape does not depend on the points.
Statistic = Callable[[np.ndarray], np.ndarray]

# If the partial sums exceed this total size, an extra stage aggregates them before collection.
MAX_COLLECTED_BYTES = 16 * 2**20

_PACKED_SCHEMA = StructType().add("values", "binary")


class PointSet:
    """The coordinates of a DataFrame, cached across the executors as dense numpy blocks.

    Each iteration ships its small model in the task closure and returns one array of sums, so it
    needs no shuffle and the query plan does not grow. Lost blocks are recomputed from the source
    DataFrame. Use as a context manager to unpersist the cache on exit.
    """

    def __init__(
        self, df: DataFrame, columns: Sequence[str], key: str = "customer_id"
    ) -> None:
        self.frame = df
        self.columns = list(columns)
        self.key = key
        self.count = df.count()
        self._tasks = task_count(df.sparkSession, self.count)
        # Hash-partition and sort so the summation order is independent of the input row order.
        partitioned_df = df.repartition(
            self._tasks, key, *columns
        ).sortWithinPartitions(*columns)
        self._blocks = partitioned_df.select(*columns).mapInArrow(
            _pack_blocks, _PACKED_SCHEMA
        )

    def __enter__(self) -> Self:
        self._blocks.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def total(self, statistic: Statistic) -> np.ndarray:
        """Sum ``statistic`` over all points, in one pass."""
        n_dims = len(self.columns)
        zero = statistic(np.empty((0, n_dims))).astype(float)
        sums_df = _sum_per_partition(
            self._blocks, lambda values: statistic(values.reshape(n_dims, -1).T)
        )
        max_partitions = max(1, MAX_COLLECTED_BYTES // max(1, zero.nbytes))
        if self._tasks > max_partitions:
            sums_df = _sum_per_partition(
                sums_df.repartition(min(max_partitions, math.isqrt(self._tasks))),
                np.asarray,
            )
        return sum(
            (np.frombuffer(row[0]).reshape(zero.shape) for row in sums_df.collect()),
            zero,
        )

    def update(self, transform: Callable[[np.ndarray], np.ndarray]) -> None:
        """Apply ``transform`` to each cached block, leaving ``self.frame`` unchanged."""
        n_dims = len(self.columns)
        old_blocks = self._blocks

        def transform_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _pack(transform(block.reshape(n_dims, -1).T).T)
                for block in _unpack_batches(batches)
            )

        self._blocks = checkpoint_dataframe(
            old_blocks.mapInArrow(transform_batches, _PACKED_SCHEMA)
        ).persist()
        old_blocks.unpersist()

    def sample(self, size: int, seed: int, purpose: str) -> np.ndarray:
        """Return a deterministic uniform sample of ``size`` points, or all if there are fewer."""
        sample_key = random_fraction(seed, purpose, self.key)
        candidates_df = self.frame.filter(sample_key * self.count < 2 * size + 100)
        rows = (
            candidates_df.orderBy(sample_key, self.key)
            .select(*self.columns)
            .limit(size)
            .collect()
        )
        return np.array(list(map(tuple, rows)), float).reshape(-1, len(self.columns))

    def weighted_sample(
        self, size: int, seed: int, purpose: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a coreset of about ``size`` points and their inverse-probability weights.

        Sampling probability increases with squared distance from the mean, capturing rare distant
        points that a uniform sample would miss (Bachem, Lucic and Krause, 2018).
        """
        if self.count <= 2 * size:
            return self.sample(2 * size, seed, purpose), np.ones(self.count)
        moments = [F.array(*map(moment, self.columns)) for moment in (F.avg, F.var_pop)]
        mean, variances = self.frame.agg(*moments).first()
        scaled_sq_distance = squared_distances_to(np.array([mean]), self.columns)[0] / (
            sum(variances) or 1
        )
        probability = F.least(
            (1 + scaled_sq_distance) * (size / self.count / 2), F.lit(1.0)
        )
        sample_key = random_fraction(seed, purpose, self.key) / probability
        sample_df = self.frame.filter(sample_key < 1).orderBy(sample_key, self.key)
        rows = np.array(sample_df.select(1 / probability, *self.columns).take(2 * size))
        return rows[:, 1:], rows[:, 0].round(6)


def _pack(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"values": [values.astype(float).tobytes()]})


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _pack(np.array([np.asarray(column) for column in batch.columns]))


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(cell.as_buffer()) for batch in batches for cell in batch.column(0)
    )


def _sum_per_partition(packed_df: DataFrame, statistic: Statistic) -> DataFrame:
    """Return one packed partial sum of ``statistic`` per non-empty partition."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(statistic, _unpack_batches(batches)))
        if isinstance(total, np.ndarray):
            yield _pack(total)

    return packed_df.mapInArrow(sum_batches, _PACKED_SCHEMA)
