"""Conversions between Arrow list columns and NumPy arrays for executor-side kernels."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Array elements a kernel processes per chunk: about 8 MB, regardless of batch size.
CHUNK_CELLS = 1 << 20


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    values = _combine_chunks(column).flatten().to_numpy()
    return values.reshape(len(column), len(values) // max(len(column), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    return from_ragged(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def to_ragged(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and flattened values of a list column."""
    column = _combine_chunks(column)
    offsets = column.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0], column.flatten().to_numpy(zero_copy_only=False)


def from_ragged(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build a list column from ``offsets`` and flattened ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_indices_to_offsets(row_indices: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the row offsets that apply once the values are sorted by ``row_indices``."""
    return np.concatenate([[0], np.cumsum(np.bincount(row_indices, minlength=n_rows))])


def search_sorted_ids(
    sorted_ids: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each ID's position in ``sorted_ids``, which must be non-empty, and a mask of the IDs found."""
    positions = np.minimum(np.searchsorted(sorted_ids, ids), len(sorted_ids) - 1)
    return positions, sorted_ids[positions] == ids


def equal_length_blocks(
    offsets: np.ndarray, width: int | None, selected_rows: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group the non-empty rows of a ragged array into rectangular blocks for vectorized processing.

    Yields each block's row indices and its matrix of positions in the flattened values. ``width`` is the number
    of elements the caller derives from each value, or None to use the row length. If ``selected_rows`` is given
    (duplicates allowed), only those rows are used and the yielded row indices refer to that array.
    """
    starts, lengths = offsets[:-1], np.diff(offsets)
    if selected_rows is not None:
        starts = starts[selected_rows]
        lengths = lengths[selected_rows]
    for length in np.unique(lengths[lengths > 0]):
        row_indices = np.flatnonzero(lengths == length)
        block_size = max(1, CHUNK_CELLS // (length * (width or length)))
        for block_start in range(0, len(row_indices), block_size):
            block_rows = row_indices[block_start : block_start + block_size]
            yield block_rows, starts[block_rows, None] + np.arange(length)


class SparseRows(NamedTuple):
    """A batch of matrix rows in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply this sparse matrix by a dense matrix."""
        product = np.zeros((len(self.offsets) - 1, matrix.shape[1]), matrix.dtype)
        for row_indices, positions in equal_length_blocks(
            self.offsets, matrix.shape[1]
        ):
            product[row_indices] = (
                self.weights[positions][:, None, :] @ matrix[self.columns[positions]]
            )[:, 0]
        return product

    def transposed(self, n_columns: int) -> SparseRows:
        order = np.argsort(self.columns, kind="stable")
        row_indices = offsets_to_row_indices(self.offsets)
        return SparseRows(
            row_indices_to_offsets(self.columns, n_columns),
            row_indices[order],
            self.weights[order],
        )


def to_confidence_matrix(batch: pa.RecordBatch, item_ids: np.ndarray) -> SparseRows:
    """Build a sparse user-item matrix from the ``seen`` and ``confidence`` lists. ``item_ids`` must be sorted."""
    offsets, seen_ids = to_ragged(batch["seen"])
    return SparseRows(
        offsets, np.searchsorted(item_ids, seen_ids), to_ragged(batch["confidence"])[1]
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
