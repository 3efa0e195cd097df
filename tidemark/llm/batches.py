"""Helpers for running vectorised code over text columns in batches of bounded byte size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.corpus import whole_text

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of very short texts are bounded too.
_ROW_BYTES = 256


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding their first row, is at most ``limit``."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def slice_text_columns(*columns: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices of about ``limit`` bytes across ``columns``. One long text can exceed it."""
    sizes = sum(
        pc.binary_length(texts).to_numpy().astype(np.int64) for texts in columns
    )
    return slice_by_size(sizes + _ROW_BYTES, limit)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``min_rows`` rows. The last may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer = [*buffer, batch]
        num_rows = num_rows + len(batch)
        if num_rows >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffer)


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *text_columns: Column | str,
    limit: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to slices of text columns in an Arrow UDF. Its inputs never contain nulls.

    Task memory depends on ``limit`` and the longest text rather than on the Arrow batch size.
    """

    @F.arrow_udf(return_type)
    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = slice_text_columns(*columns, limit=limit)
        results = [
            func(*(column[row_slice] for column in columns)) for row_slice in slices
        ]
        release_memory()
        return pa.concat_arrays(results)

    return apply_in_slices(*map(whole_text, text_columns))


def release_memory() -> None:
    """Return unused Arrow memory to the OS, so idle workers don't retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its ``len(values) + 1`` offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes of ``values`` between consecutive ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Group ``values`` into ``num_rows`` lists by ``row_indices``, which must be sorted."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given contiguous segment sizes, return each element's segment index and position within it."""
    segment_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - sizes_to_offsets(sizes)[segment_indices],
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the rows that differ from the previous row in any column. The first row is always flagged."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask
