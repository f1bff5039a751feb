"""NumPy and Arrow helpers for the work inside a task.

Lists of different lengths are held as one flat array of values, with ``offsets`` that mark where each list begins
and where the last one ends.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

_LOW_64_BITS = 2**64 - 1


def mix64(values):
    """Scramble unsigned 64-bit integers, an array of them or a single one, with the finaliser of SplitMix64."""
    values = ((values ^ (values >> 30)) * 0xBF58476D1CE4E5B9) & _LOW_64_BITS
    values = ((values ^ (values >> 27)) * 0x94D049BB133111EB) & _LOW_64_BITS
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of lists with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the columns differs from the position before, and the first position."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def chunks(weights: np.ndarray, budget: int) -> list[slice]:
    """Cut items into consecutive slices, each of which weighs less than ``budget`` without its last item."""
    starts = run_starts(lengths_to_offsets(weights)[:-1] // budget).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(weights)])]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The lists as a column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """A column with one list per row of the matrix."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """A column of structs with these fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column over the bytes of ``data``, which are not copied."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def get_byte_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column without nulls, and their offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
