"""Truncated singular value decomposition of the confidence matrix X, by subspace iteration on X'X.

The catalogue size determines how Spark multiplies by X'X:

* If the item-by-item Gram matrix X'X fits in task memory, it is built in one pass and iteration runs on the driver.
* If only the basis fits, each iteration is one shuffle-free pass with the basis broadcast.
* Otherwise the basis is a DataFrame as well, and each multiplication takes two joins.

All three strategies share the same seeded initialisation, update steps and convergence criterion, so they produce
the same model up to floating-point error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slatemill.errors import InsufficientDataError, ConvergenceError
from slatemill.functions.arrays import (
    to_confidence_matrix,
    equal_length_blocks,
    from_matrix,
    to_matrix,
)
from slatemill.functions.numeric import double_literal, uniform_noise, vector_sum
from slatemill.models.distributed import (
    ItemTable,
    ManagedBroadcast,
    fits_in_memory,
    inner_products,
    sum_over_tasks,
    task_count,
    weighted_sums,
)
from slatemill.operators.training_set import TrainingSet
from slatemill.sources.scratch import materialize

# Extra basis columns beyond the target rank, which speed up convergence of the leading components.
OVERSAMPLING = 64
MAX_REFINEMENTS = 60
# Convergence threshold on the relative change in each of the top k eigenvalues of X'X.
TOLERANCE = 1e-3
# Adding this fraction of its trace to the diagonal of X'X keeps the basis at full rank even if X is rank-deficient.
_SHIFT = 1e-6


@dataclass(frozen=True)
class Factorization:
    """Orthonormal item factors V, their singular values, and the number of iterations needed to converge."""

    item_factors: ItemTable
    singular_values: np.ndarray
    n_refinements: int

    def leading(self, k: int) -> Factorization:
        """Truncate the factorisation to at most ``k`` leading components."""
        k = min(k, self.item_factors.width)
        truncated_df = self.item_factors.frame.selectExpr(
            "item_id", f"slice(factors, 1, {k}) AS factors"
        )
        factors = ItemTable(truncated_df, self.item_factors.n_items, k)
        return Factorization(factors, self.singular_values[:k], self.n_refinements)


def factorize(
    training: TrainingSet, n_factors: int, seed: int, start: DataFrame | None = None
) -> Factorization:
    """Compute the leading right singular vectors of the uncentred training matrix.

    The rank is ``n_factors``, capped at the smaller matrix dimension minus 1. Pass a previous model's item
    factors as ``start`` to warm-start; items missing from it are initialised near zero. Raises ConvergenceError
    if the factors do not converge.
    """
    k = min(n_factors, min(training.n_users, training.n_items) - 1)
    if k < 2:
        raise InsufficientDataError(
            "a factorisation needs at least 3 users, 3 items and 2 factors"
        )
    width = min(k + OVERSAMPLING, training.n_items)
    initial_df = training.items.selectExpr(
        "item_id", f"{uniform_noise(seed, 'item_id', width)} AS factors"
    )
    if start is not None:
        warm_start_expr = f"transform(factors, (x, i) -> coalesce(get(earlier, i), 0D) + x / {100 * training.n_items})"
        initial_df = initial_df.join(
            start.toDF("item_id", "earlier"), "item_id", "left"
        )
        initial_df = initial_df.selectExpr("item_id", f"{warm_start_expr} AS factors")
    tracker = _ConvergenceTracker(k, _SHIFT * training.matrix_summary["square_sum"])
    if fits_in_memory(training.spark, training.n_items * width):
        factors = _iterate_on_arrays(training, initial_df, tracker)
    else:
        factors = _iterate_on_tables(training, initial_df, width, tracker)
    return Factorization(factors, np.sqrt(tracker.eigenvalues), tracker.n_refinements)


def project(
    rows: DataFrame, item_factors: ItemTable, keep_columns: Sequence[str]
) -> DataFrame:
    """Compute user factors XV from ``rows`` (user_id, seen, confidence); return ``keep_columns`` and ``factors``."""
    if item_factors.n_blocks > 1:
        entries = rows.selectExpr(
            "user_id", "inline(arrays_zip(seen, confidence)) AS (item_id, confidence)"
        )
        factors = weighted_sums(
            entries, item_factors.frame, "item_id", "user_id", item_factors.width
        )
        return rows.select(*keep_columns).join(factors, "user_id")

    broadcast_factors = ManagedBroadcast(rows.sparkSession, item_factors.arrays())

    def add_factors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, basis = broadcast_factors.load()
        for batch in batches:
            factors = to_confidence_matrix(batch, item_ids).times(basis)
            yield batch.select(keep_columns).append_column(
                "factors", from_matrix(factors)
            )

    input_df = rows.select(*dict.fromkeys([*keep_columns, "seen", "confidence"]))
    return input_df.mapInArrow(
        add_factors, rows.selectExpr(*keep_columns, "confidence AS factors").schema
    )


def cumulative_variance_ratios(
    factorization: Factorization, training: TrainingSet
) -> list[float] | None:
    """Return the cumulative explained variance ratio per component, or None if X has no column variance."""
    means = training.items.selectExpr(
        "item_id", f"confidence_sum / {training.n_users} AS mean"
    )
    projected_means, squared_mean = _mean_projection_and_squared_norm(
        means, factorization.item_factors
    )
    mean_square = training.matrix_summary["square_sum"] / training.n_users
    total_variance = mean_square - squared_mean
    if total_variance <= 1e-12 * mean_square:
        return None
    explained_variance = np.maximum(
        factorization.singular_values**2 / training.n_users - projected_means**2, 0
    )
    return np.minimum(np.cumsum(explained_variance) / total_variance, 1).tolist()


def sorted_item_ids(training: TrainingSet) -> np.ndarray:
    """Collect the sorted item ids of the matrix columns. Callers must check that the catalogue fits in memory."""
    return np.sort(training.items.select("item_id").toArrow()["item_id"].to_numpy())


def compute_item_gram(
    rows: DataFrame, item_ids: np.ndarray, n_entries: int
) -> np.ndarray:
    """Compute X'X in one pass over ``rows`` (seen, confidence). Tasks accumulate and emit only the lower triangle."""
    n_items = len(item_ids)
    size = n_items * (n_items + 1) // 2

    def accumulate_triangle(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size)
        for batch in batches:
            matrix = to_confidence_matrix(batch, item_ids)
            for _, positions in equal_length_blocks(matrix.offsets, None):
                positions = np.take_along_axis(
                    positions, np.argsort(matrix.columns[positions]), axis=1
                )
                columns = matrix.columns[positions]
                weights = matrix.weights[positions]
                tril_rows, tril_columns = np.tril_indices(positions.shape[1])
                packed_indices = (columns * (columns + 1) // 2)[:, tril_rows] + columns[
                    :, tril_columns
                ]
                np.add.at(
                    total,
                    packed_indices.ravel(),
                    (weights[:, tril_rows] * weights[:, tril_columns]).ravel(),
                )
        return total

    n_tasks = task_count(rows.sparkSession, n_entries)
    lower = np.tri(n_items, dtype=bool)
    gram = np.zeros((n_items, n_items))
    gram[lower] = gram.T[lower] = sum_over_tasks(
        rows.select("seen", "confidence"), accumulate_triangle, size, n_tasks
    )
    return gram


def _mean_projection_and_squared_norm(
    means: DataFrame, item_factors: ItemTable
) -> tuple[np.ndarray, float]:
    """Return m'V and m'm, where m is the vector of per-item ``mean`` values."""
    if item_factors.n_blocks == 1:
        mean_vector = means.toArrow().sort_by("item_id")["mean"].to_numpy()
        return mean_vector @ item_factors.arrays()[1], mean_vector @ mean_vector
    agg_exprs = vector_sum("mean * factors", item_factors.width), "sum(mean * mean)"
    projection, squared_norm = (
        means.join(item_factors.frame, "item_id").selectExpr(*agg_exprs).first()
    )
    return np.array(projection), squared_norm


def _iterate_on_arrays(
    training: TrainingSet, start: DataFrame, tracker: _ConvergenceTracker
) -> ItemTable:
    start = start.toArrow().sort_by("item_id")
    item_ids = start["item_id"].to_numpy()
    subspace = to_matrix(start["factors"])
    if fits_in_memory(training.spark, len(item_ids) ** 2):
        apply_gram = compute_item_gram(
            training.matrix_rows, item_ids, training.n_entries
        ).dot
    else:
        apply_gram = _make_gram_operator(training, item_ids)

    while not tracker.has_settled:
        basis = _orthonormalize_array(subspace)
        subspace = apply_gram(basis) + tracker.shift * basis
        tracker.record(basis.T @ subspace)
    return ItemTable.from_arrays(training.spark, item_ids, basis @ tracker.rotation)


def _orthonormalize_array(matrix: np.ndarray) -> np.ndarray:
    """Orthonormalise the columns, falling back to the much slower QR only if they are nearly linearly dependent."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    if eigenvalues[0] <= 1e-5 * eigenvalues[-1]:
        return np.linalg.qr(matrix).Q
    return matrix @ (eigenvectors / np.sqrt(eigenvalues))


def _make_gram_operator(
    training: TrainingSet, item_ids: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    rows = training.matrix_rows.select("seen", "confidence")
    n_tasks = task_count(training.spark, training.n_entries)

    def apply_gram(basis: np.ndarray) -> np.ndarray:
        broadcast_basis = ManagedBroadcast(rows.sparkSession, (item_ids, basis))

        def accumulate_product(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
            ids, vectors = broadcast_basis.load()
            total = np.zeros(vectors.shape)
            for batch in batches:
                matrix = to_confidence_matrix(batch, ids)
                total += matrix.transposed(len(ids)).times(matrix.times(vectors))
            return total

        with broadcast_basis:
            return sum_over_tasks(
                rows, accumulate_product, basis.size, n_tasks
            ).reshape(basis.shape)

    return apply_gram


def _iterate_on_tables(
    training: TrainingSet, start: DataFrame, width: int, tracker: _ConvergenceTracker
) -> ItemTable:
    entries = training.matrix.select("user_id", "item_id", "confidence")
    subspace = materialize(start)
    n_tasks = task_count(training.spark, training.n_items)
    shift_expr = f"zip_with(factors, basis, (p, b) -> p + {double_literal(tracker.shift)} * b) AS factors"
    while not tracker.has_settled:
        basis = _orthonormalize_table(subspace, width, n_tasks)
        user_factors = materialize(
            weighted_sums(entries, basis, "item_id", "user_id", width)
        )
        product = weighted_sums(entries, user_factors, "user_id", "item_id", width)
        product = product.join(basis.withColumnRenamed("factors", "basis"), "item_id")
        subspace = materialize(product.selectExpr("item_id", "basis", shift_expr))
        tracker.record(inner_products(subspace, "basis", "factors", width, n_tasks))
    return ItemTable(
        materialize(_multiply_factors(basis, tracker.rotation)),
        training.n_items,
        tracker.k,
    )


def _orthonormalize_table(vectors: DataFrame, width: int, n_tasks: int) -> DataFrame:
    """Orthonormalise the columns of ``factors`` with Cholesky QR, applied twice for numerical accuracy."""
    for _ in range(2):
        cholesky_factor = np.linalg.cholesky(
            inner_products(vectors, "factors", "factors", width, n_tasks)
        )
        vectors = materialize(
            _multiply_factors(vectors, np.linalg.inv(cholesky_factor).T)
        )
    return vectors


def _multiply_factors(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(
                1, "factors", from_matrix(to_matrix(batch["factors"]) @ matrix)
            )

    return vectors.select("item_id", "factors").mapInArrow(
        multiply, "item_id BIGINT, factors ARRAY<DOUBLE>"
    )


class _ConvergenceTracker:
    """Tracks the leading eigenpairs of X'X projected onto the current basis, and whether they have converged."""

    def __init__(self, k: int, shift: float):
        self.k = k
        self.shift = shift
        self.eigenvalues = np.zeros(k)
        self.rotation = np.eye(k)
        self.n_refinements = 0
        self.has_settled = False

    def record(self, shifted_gram: np.ndarray) -> None:
        eigenvalues, eigenvectors = np.linalg.eigh(shifted_gram)
        top_values = np.maximum(eigenvalues[::-1][: self.k] - self.shift, 0)
        self.has_settled = np.allclose(
            self.eigenvalues, top_values, rtol=TOLERANCE, atol=1e-12 * top_values[0]
        )
        self.eigenvalues, self.rotation = (
            top_values,
            eigenvectors[:, ::-1][:, : self.k].copy(),
        )
        self.n_refinements += 1
        if self.n_refinements == MAX_REFINEMENTS and not self.has_settled:
            raise ConvergenceError(
                f"the factors were still moving after {MAX_REFINEMENTS} refinements"
            )
