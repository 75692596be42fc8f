"""Utilities for running vectorised Python on a task's rows in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.arrays import run_start_mask

CHUNK_BYTES = 2 * 2**20
# A batch includes the row that exceeds this size, so leave headroom to still fit in two chunks.
BATCH_BYTES = 4_000_000
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], pa.Array]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``; an oversized item gets its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop_within_limit = np.searchsorted(
            ends, ends[start] - sizes[start] + limit, side="right"
        )
        stop = max(start + 1, int(stop_within_limit))
        yield slice(start, stop)
        start = stop


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    By default a batch of documents can reach 64 MB, and the JVM and Python each hold two copies.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most about ``limit`` bytes of ``column``."""
    for batch in batches:
        for row_slice in slice_by_size(_sizes(batch[column]), limit):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(
            np.flatnonzero(run_start_mask(batch[key].to_numpy()))[-1]
        )
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def computed(
    column: Column,
    make_kernel: Callable[[], Kernel],
    return_type: str,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply a kernel, initialised once per task, to chunks of a column that contains no nulls."""

    @F.arrow_udf(return_type)
    def apply_kernel(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for array in arrays:
            for row_slice in slice_by_size(_sizes(array), limit):
                yield kernel(array[row_slice])
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        del kernel
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(SparkSession.active())
    # Prevent filter pushdown below the projection, which would run the kernel twice.
    return apply_kernel.asNondeterministic()(column)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names."""
    temp_name = unique_column_name(df, "fields")
    df = df.withColumn(temp_name, struct)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def _sizes(array: pa.Array) -> np.ndarray:
    if pa.types.is_list(array.type):
        return pc.list_value_length(array).to_numpy() * np.int64(
            array.type.value_type.byte_width
        )
    return pc.binary_length(array).to_numpy()
