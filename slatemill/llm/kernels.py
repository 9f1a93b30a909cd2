"""Executor-side array helpers shared by the corpus operators."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a kernel processes at a time. Its working arrays are about 10x larger and still fit in the CPU cache.
SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows in sorted columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def hash_isin(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Test each of ``values`` for membership in ``value_set``, using a hash table rather than a sort."""
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into consecutive slices. Each may exceed ``limit`` by less than its last element's size."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold about ``limit`` bytes of ``text`` each. Individual texts are never split."""
    release_memory()
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for chunk in split_by_size(sizes + 1, limit):
            yield batch[chunk]
        release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would retain each allocator's peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_binary_column(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build a binary column from the segments of ``values`` delimited by ``offsets``, without copying the values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_column(
    column: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and flat values of a string or binary column, which must not contain nulls."""
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, dtype)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return (offsets - offsets[0]) // values.itemsize, values


def sliding_uint64_view(data: bytes | np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a sliding-window view whose element ``i`` is the eight bytes at offset ``i`` read as a uint64."""
    return np.ndarray((len(data) - 7,), f"{byte_order}u8", data, strides=(1,))
