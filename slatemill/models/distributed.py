"""Helpers for broadcasting arrays to tasks and summing the arrays that tasks return.

User data stays on the executors. Broadcast and summed arrays scale with the catalogue, so callers check their size
against ``MATRIX_BYTES`` first and fall back to joins above that limit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from slatemill.functions.arrays import from_matrix, to_matrix
from slatemill.functions.numeric import vector_sum
from slatemill.limits import MATRIX_BYTES, ROWS_PER_TASK
from slatemill.operators.joins import lookup_join

# Partial sums are split into stripes of this many elements, so they can be merged in parallel.
STRIPE_CELLS = 1 << 15
# Maximum input size of an aggregation task, as a multiple of ROWS_PER_TASK.
MAX_TASK_LOAD = 500
_STRIPES_SCHEMA = "start BIGINT, cells BINARY"


def fits_in_memory(spark: SparkSession, n_elements: int) -> bool:
    """Return whether a dense array of ``n_elements`` doubles fits within the per-task limit."""
    return 8 * n_elements <= MATRIX_BYTES.of(spark)


class ManagedBroadcast[T]:
    """A broadcast variable whose size the caller has checked. As a context manager, it is destroyed on exit."""

    def __init__(self, spark: SparkSession, value: T):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def load(self) -> T:
        """Deserialise a private copy of the value for the calling task."""
        return cloudpickle.loads(self._pickled.value)

    def __enter__(self) -> ManagedBroadcast[T]:
        return self

    def __exit__(self, *_: object) -> None:
        self._pickled.destroy()


@dataclass(frozen=True)
class ItemTable:
    """A table with one row per ``item_id``, holding at most ``n_items`` items of ``width`` 8-byte values each."""

    frame: DataFrame
    n_items: int
    width: int

    @classmethod
    def from_arrays(
        cls, spark: SparkSession, item_ids: np.ndarray, factors: np.ndarray
    ) -> ItemTable:
        table = pa.table({"item_id": item_ids, "factors": from_matrix(factors)})
        return cls(
            spark.createDataFrame(table, "item_id BIGINT, factors ARRAY<DOUBLE>"),
            *factors.shape,
        )

    @property
    def n_blocks(self) -> int:
        """The number of blocks needed for each to fit in task memory; 1 means the table can be broadcast."""
        n_bytes = 8 * self.n_items * (self.width + 1)
        return max(1, math.ceil(n_bytes / MATRIX_BYTES.of(self.frame.sparkSession)))

    @cached_property
    def local(self) -> pa.Table:
        """The full table, collected to the driver and sorted by ``item_id``."""
        if self.n_blocks > 1:
            raise ValueError("the item table is too large to be held in one piece")
        return self.frame.toArrow().sort_by("item_id")

    def arrays(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted item ids and the corresponding ``factors`` matrix."""
        return self.local["item_id"].to_numpy(), to_matrix(self.local["factors"])


def task_count(spark: SparkSession, n_entries: int) -> int:
    """Return the number of tasks to use for ``n_entries`` when each task returns a catalogue-sized array.

    One task per core limits the number of those arrays. More are used only to keep task retries cheap.
    """
    target_tasks = n_entries / ROWS_PER_TASK.of(spark)
    return max(
        1,
        math.ceil(min(target_tasks, spark.sparkContext.defaultParallelism)),
        math.ceil(target_tasks / MAX_TASK_LOAD),
    )


def sum_over_tasks(
    df: DataFrame,
    kernel: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    size: int,
    n_tasks: int,
    dtype: np.typing.DTypeLike = np.float64,
    always_shuffle: bool = False,
) -> np.ndarray:
    """Reduce each of at most ``n_tasks`` partitions to ``size`` elements with ``kernel``, and sum the results.

    If the combined partial results exceed the matrix limit, or ``always_shuffle`` is set, they are first shuffled
    and merged by stripe, so the driver receives only one array.
    """

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = kernel(batches).ravel()
        for start in range(0, size, STRIPE_CELLS):
            yield _encode_stripe(
                start, partial_sum[start : start + STRIPE_CELLS].astype(dtype)
            )

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for start, cells in _decode_stripes(batches, dtype):
            sums[start] = sums.get(start, 0.0) + cells.astype(np.float64)
        return (
            _encode_stripe(start, cells.astype(dtype)) for start, cells in sums.items()
        )

    stripes = df.coalesce(n_tasks).mapInArrow(compute_partial_sums, _STRIPES_SCHEMA)
    if always_shuffle or not fits_in_memory(df.sparkSession, n_tasks * size):
        stripes = stripes.repartition("start").mapInArrow(
            merge_partial_sums, _STRIPES_SCHEMA
        )
    total = np.zeros(size, dtype)
    for start, cells in _decode_stripes(stripes.toArrow().to_batches(), dtype):
        total[start : start + len(cells)] += cells
    return total


def weighted_sums(
    entries: DataFrame, vectors: DataFrame, join_key: str, group_key: str, width: int
) -> DataFrame:
    """Compute a sparse-dense product: join on ``join_key`` and sum ``confidence * factors`` per ``group_key``."""
    sum_expr = vector_sum("confidence * factors", width)
    return (
        lookup_join(entries, vectors, [join_key])
        .groupBy(group_key)
        .agg(expr(f"{sum_expr} AS factors"))
    )


def inner_products(
    vectors: DataFrame, left_col: str, right_col: str, width: int, n_tasks: int
) -> np.ndarray:
    """Compute ``L.T @ R``, where the array columns ``left_col`` and ``right_col`` hold the rows of L and R."""

    def compute_partial_product(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        products = (
            to_matrix(batch["l"]).T @ to_matrix(batch["r"]) for batch in batches
        )
        return sum(products, np.zeros((width, width)))

    operands = vectors.selectExpr(f"{left_col} AS l", f"{right_col} AS r")
    return sum_over_tasks(
        operands, compute_partial_product, width * width, n_tasks
    ).reshape(width, width)


def _encode_stripe(start: int, cells: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"start": [start], "cells": [cells.tobytes()]})


def _decode_stripes(
    batches: Iterable[pa.RecordBatch], dtype: np.typing.DTypeLike
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for start, cells in zip(batch["start"].to_pylist(), batch["cells"]):
            yield start, np.frombuffer(cells.as_buffer(), dtype)
