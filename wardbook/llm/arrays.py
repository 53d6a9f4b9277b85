"""Convert between Arrow and NumPy inside Spark tasks, in batches of bounded size."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text per batch. A longer text is processed on its own.
TEXT_BYTES = 4 << 20

_TABLE_OVERHEAD_BYTES = 4096


class Ragged(NamedTuple):
    """Variable-length rows stored contiguously: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, array: pa.Array) -> "Ragged":
        """Build from the bytes of an Arrow string or binary array, which must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, array: pa.Array) -> "Ragged":
        """Build from a numeric Arrow list array, which must not contain nulls."""
        return cls(
            array.flatten().to_numpy(),
            lengths_to_offsets(pc.list_value_length(array).to_numpy()),
        )

    @classmethod
    def of_rows(
        cls, rows: Sequence[np.ndarray], dtype: np.dtype | type | str | None = None
    ) -> "Ragged":
        """Build from a non-empty sequence of NumPy arrays, one per row."""
        return cls(
            np.concatenate(rows, dtype=dtype), lengths_to_offsets(list(map(len, rows)))
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def prefixed(self, value: int) -> "Ragged":
        return Ragged(
            np.insert(self.values, self.offsets[:-1], value),
            self.offsets + np.arange(len(self.offsets)),
        )

    def suffixed(self, value: int) -> "Ragged":
        return Ragged(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self.offsets)),
        )

    def without(self, sorted_indices: np.ndarray) -> "Ragged":
        """Return a copy without the values at ``sorted_indices``, which must be in ascending order."""
        return Ragged(
            np.delete(self.values, sorted_indices),
            self.offsets - np.searchsorted(sorted_indices, self.offsets),
        )

    def view(self, dtype: np.dtype | type) -> "Ragged":
        """Reinterpret the underlying bytes as ``dtype`` and rescale the offsets to match."""
        values = self.values.view(dtype)
        return Ragged(values, self.offsets * self.values.itemsize // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        data, offsets = self.view(np.uint8)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def runs(sorted_values: np.ndarray) -> list[slice]:
    """Return a slice for each run of equal values."""
    return [
        slice(start, end)
        for start, end in pairwise(
            [*find_run_starts(sorted_values).tolist(), len(sorted_values)]
        )
    ]


def chunk_slices(length: int, chunk_size: int) -> Iterator[slice]:
    return (
        slice(start, min(start + chunk_size, length))
        for start in range(0, length, chunk_size)
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``TEXT_BYTES`` in ``column``, which holds text or lists of 4-byte IDs."""
    for batch in batches:
        array = batch[column]
        is_list = pa.types.is_list(array.type)
        byte_sizes = (
            4 * pc.list_value_length(array).to_numpy()
            if is_list
            else pc.binary_length(array).to_numpy()
        )
        for run in runs(lengths_to_offsets(byte_sizes)[1:] // TEXT_BYTES):
            yield batch[run]
    release_memory()


def coalesce_to_batches(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Coalesce small tables with the same schema into record batches of bounded size."""
    buffered, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffered.append(table)
        buffered_bytes += table.nbytes + _TABLE_OVERHEAD_BYTES
        if buffered_bytes > TEXT_BYTES:
            yield from pa.concat_tables(buffered).combine_chunks().to_batches()
            buffered, buffered_bytes = [], 0
    if buffered:
        yield from pa.concat_tables(buffered).combine_chunks().to_batches()
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Spark keeps idle Python workers, which would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def lists_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_lists()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def all_characters() -> np.ndarray:
    """Return every Unicode character, indexed by code point, for building lookup tables."""
    return np.arange(0x110000, dtype="<u4").view("<U1")
