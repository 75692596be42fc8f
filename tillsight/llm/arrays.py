"""NumPy helpers for ragged arrays: many short runs stored in one flat array."""

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values using the SplitMix64 finaliser."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits ^= bits >> np.uint64(30)
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> np.uint64(27)
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> np.uint64(31)
    return bits


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_lengths(is_start: np.ndarray) -> np.ndarray:
    """Return the lengths of the runs that begin where ``is_start`` is true."""
    return np.diff(np.append(np.flatnonzero(is_start), len(is_start)))


def lookup_sorted(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    positions = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[positions] == keys, positions, -1)


def pack_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each run into a binary value, far cheaper for Spark to transfer than a numeric array."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize).cast(pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack_binary(
    column: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column without nulls into flat values and run lengths."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths)).cast(pa.int32()), values
    )


def to_python_list(column: pa.Array) -> list:
    """Convert to a list, several times faster than ``to_pylist`` for string and binary values."""
    return column.to_numpy(zero_copy_only=False).tolist()
