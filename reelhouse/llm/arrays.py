"""Moving between Arrow and numpy inside a task, without a Python loop over the values."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

# The working arrays of a text are some thirty times its size, so batches are taken in slices of this many bytes.
SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges with these starts and lengths, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def byte_lengths(values: ArrowColumn) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut rows into runs that exceed `limit` by their last row at most. No rows make one empty run."""
    cuts = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(sizes)])
    )


def text_slices(texts: ArrowColumn) -> Iterator[ArrowColumn]:
    return (texts[rows] for rows in slice_by_size(byte_lengths(texts)))


def flatten_bytes(values: ArrowColumn) -> tuple[bytes, np.ndarray]:
    """The bytes of all strings or binaries end to end, and the bounds of each. A null has no bytes."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return b"", np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[int(bounds[0]) : int(bounds[-1])].to_pybytes(), bounds - bounds[0]


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary for each run of values."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(binaries: ArrowColumn, dtype: type) -> np.ndarray:
    """All values of binaries that `packed` made."""
    return np.frombuffer(flatten_bytes(binaries)[0], dtype)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """One list for each run of values."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def as_matrix(lists: ArrowColumn, width: int) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
