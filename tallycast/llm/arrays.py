"""NumPy views of Arrow batches, and the ragged-array arithmetic that tasks do on them.

A ragged array is a flat array and ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# How much text a task works on at once. Its arrays take about thirty times as much memory.
CHUNK_BYTES = 2 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The offsets of rows of the given sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ragged_index(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of rows of the given sizes: its row, and its place in that row."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    return rows, np.arange(len(rows)) - sizes_to_offsets(sizes)[rows]


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which none of the columns changes."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs of true in a ragged mask. No run spans two rows."""
    joined = np.zeros(len(mask) + 1, bool)
    joined[1:-1] = mask[1:] & mask[:-1]
    joined[offsets] = False
    return np.flatnonzero(mask & ~joined[:-1]), np.flatnonzero(mask & ~joined[1:]) + 1


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """A mask of the places below ``size`` that lie in any of the half-open ranges."""
    depth = np.bincount(starts, minlength=size + 1)
    np.subtract.at(depth, ends, 1)
    return np.cumsum(depth, out=depth)[:size] > 0


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers the values in order of appearance; also returns where each number first stands."""
    codes = pd.factorize(values)[0]
    return codes, run_offsets(np.maximum.accumulate(codes))[:-1]


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cuts rows into slices whose sizes, the last row's apart, add up to less than ``limit``."""
    cuts = run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, cuts[:-1], cuts[1:])


def text_chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cuts non-null texts into slices of about ``limit`` bytes. No text is ever cut."""
    return chunk_slices(pc.binary_length(texts).to_numpy(), limit)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array as a ragged array, without copying them."""
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_values(lists: pa.Array) -> np.ndarray:
    """The offsets of a list array's rows in ``lists.flatten()``; a null list is empty."""
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def flat_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a list array as a ragged array."""
    return lists.flatten().to_numpy(zero_copy_only=False), flatten_values(lists)


def binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The rows of a ragged array as binary values that hold their raw bytes."""
    byte_offsets = pa.array(offsets * flat.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(flat).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The rows of a ragged array as lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()
