"""Flat NumPy views of Arrow text columns for vectorized batch processing."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

MAX_SLICE_BYTES = 4 << 20


def to_flat_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its offsets, from 0 to the total size."""
    is_large_type = pa.types.is_large_binary(values.type) or pa.types.is_large_string(
        values.type
    )
    _, offsets, data = values.buffers()
    if not len(values) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    offsets = np.frombuffer(
        offsets,
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_flat_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array without copying ``data``. This is the inverse of :func:`to_flat_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, for consecutive runs of the given sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def iter_row_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes``. A text that exceeds the limit gets its own slice."""
    _, offsets = to_flat_buffer(texts)
    start = 0
    while start < len(texts):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def split_arrays_by_bytes(
    arrays: Iterable[pa.Array], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split text arrays into chunks by byte size to bound a task's memory usage."""
    return (
        texts[row_slice]
        for texts in arrays
        for row_slice in iter_row_slices(texts, max_bytes)
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = MAX_SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of ``column`` to bound a task's memory usage."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_row_slices(batch[column], max_bytes)
    )
