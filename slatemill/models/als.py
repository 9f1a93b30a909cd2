"""Alternating least squares (ALS) for implicit feedback (Hu, Koren and Volinsky, 2008).

The loss covers every user-item pair: training interactions have target 1 and weight 1 + strength * confidence, all
others target 0 and weight 1. Item factors are regularised towards 0, and user factors towards (0, ..., 0, 1). The
last item factor therefore acts as an item bias, which dominates the scores of users with little history.

An item's interactions are never collected in one place. Tasks compute partial normal equations, which are shuffled
by id and solved on the executors. Data size only determines whether factors are broadcast or joined.
"""

from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from slatemill.errors import InsufficientDataError
from slatemill.functions.arrays import (
    CHUNK_CELLS,
    SparseRows,
    to_confidence_matrix,
    equal_length_blocks,
    from_matrix,
    to_matrix,
)
from slatemill.functions.numeric import double_literal, uniform_noise
from slatemill.limits import ROWS_PER_TASK
from slatemill.models.distributed import (
    ItemTable,
    ManagedBroadcast,
    fits_in_memory,
    inner_products,
    task_count,
)
from slatemill.models.embeddings import EmbeddingModel
from slatemill.models.factorization import factorize
from slatemill.operators.groups import colocate_groups, rebatch_by_group
from slatemill.operators.joins import lookup_join
from slatemill.operators.training_set import TrainingSet
from slatemill.sources.scratch import materialize

# Partial normal equations for one factor vector: the matrix's lower triangle, followed by the right-hand side.
_EQUATIONS_SCHEMA = "id BIGINT, equations ARRAY<DOUBLE>"


@dataclass(frozen=True)
class AlsParameters:
    rank: int = 64
    strength: float = 8.0
    regularization: float = 0.3
    n_sweeps: int = 2
    seed: int = 42

    def penalty(self, n_entries: int) -> float:
        """Return the ridge penalty. It scales like the singular values, so one setting suits any number of users."""
        return self.regularization * n_entries**0.5


def fit_als(training: TrainingSet, parameters: AlsParameters) -> EmbeddingModel:
    """Fit ``rank`` factors for every user and item in the training set."""
    # Regularise popular programs more strongly, or each would use up a factor just to memorise its own audience.
    mean_demand = training.items.selectExpr("avg(confidence_sum)").scalar()
    penalty_expr = f"{double_literal(parameters.penalty(training.n_entries))} * sqrt(confidence_sum / mean_demand) AS penalty"
    penalties = training.items.withColumn("mean_demand", mean_demand).selectExpr(
        "item_id AS id", penalty_expr
    )

    items = _init_item_factors(training, parameters)
    use_broadcast = fits_in_memory(
        training.spark, training.n_items * _packed_size(parameters.rank)
    )
    build_item_equations = (
        _item_equations_by_broadcast if use_broadcast else _item_equations_by_join
    )
    for _ in range(parameters.n_sweeps):
        partial_equations, gram = build_item_equations(training, items, parameters)
        item_factors = _solve_normal_equations(
            partial_equations, penalties, gram, np.zeros(parameters.rank)
        ).toDF("item_id", "factors")
        items = ItemTable(materialize(item_factors), training.n_items, parameters.rank)
    users = _compute_user_factors(training, items, parameters)
    return EmbeddingModel(
        users.selectExpr("*", "true AS known_user"), items, asdict(parameters)
    )


def solve_users(
    interactions: SparseRows, item_factors: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve for each user's factors given fixed ``item_factors``. Input weights exclude the baseline weight of 1."""
    rank = item_factors.shape[1]
    ridge_gram = item_factors.T @ item_factors + penalty * np.eye(rank)
    preconditioned = np.linalg.solve(ridge_gram, item_factors.T).T.copy()

    # Start from the solution for an empty history, then add the update from each user's interactions.
    cold_start_factors = np.linalg.solve(ridge_gram, penalty * np.eye(rank)[-1])
    user_factors = np.tile(cold_start_factors, (len(interactions.offsets) - 1, 1))
    residuals = 1 - item_factors @ cold_start_factors
    for block, positions in equal_length_blocks(interactions.offsets, rank):
        columns = interactions.columns[positions]
        extra_weights = interactions.weights[positions][:, :, None]
        seen_factors = item_factors[columns]
        rhs = 1 + extra_weights * residuals[columns, None]
        if columns.shape[1] < rank:
            # The Woodbury identity reduces the system size from the rank to the history length.
            seen_preconditioned = preconditioned[columns].mT
            update = seen_preconditioned @ np.linalg.solve(
                np.eye(columns.shape[1])
                + extra_weights * (seen_factors @ seen_preconditioned),
                rhs,
            )
        else:
            update = np.linalg.solve(
                ridge_gram + seen_factors.mT @ (extra_weights * seen_factors),
                seen_factors.mT @ rhs,
            )
        user_factors[block] += update[:, :, 0]
    return user_factors


def _init_item_factors(training: TrainingSet, parameters: AlsParameters) -> ItemTable:
    """Initialise from the unweighted factorisation, pad with noise, and append each item's mean target as its bias."""
    items = training.items
    unweighted_expr = "CAST(array() AS ARRAY<DOUBLE>)"
    with suppress(InsufficientDataError):
        svd = factorize(training, parameters.rank - 1, parameters.seed)
        items = items.join(svd.item_factors.frame, "item_id").withColumn(
            "sizes", lit(svd.singular_values)
        )
        unweighted_expr = (
            "zip_with(factors, sizes, (factor, size) -> factor * sqrt(size))"
        )
    padded_expr = f"concat({unweighted_expr}, {uniform_noise(parameters.seed, 'item_id', parameters.rank, 0.01)})"
    bias_expr = f"1 / (1 + {training.n_users} / ({double_literal(parameters.strength)} * confidence_sum))"
    factors_expr = f"array_append(slice({padded_expr}, 1, {parameters.rank - 1}), {bias_expr}) AS factors"
    return ItemTable(
        materialize(items.selectExpr("item_id", factors_expr)),
        training.n_items,
        parameters.rank,
    )


def _compute_user_factors(
    training: TrainingSet, items: ItemTable, parameters: AlsParameters
) -> DataFrame:
    """Return each user's ``seen`` items and least-squares ``factors`` for the given item factors."""
    penalty = parameters.penalty(training.n_entries)
    rank = parameters.rank
    if items.n_blocks > 1:
        entries = lookup_join(training.matrix, items.frame, ["item_id"]).selectExpr(
            "*", "user_id AS id", "0 AS part"
        )
        gram = inner_products(
            items.frame,
            "factors",
            "factors",
            rank,
            task_count(training.spark, items.n_items),
        )
        penalties = training.histories.selectExpr(
            "user_id AS id", f"{double_literal(penalty)} AS penalty"
        )
        user_factors = _solve_normal_equations(
            _build_partial_equations(entries, parameters),
            penalties,
            gram,
            np.eye(rank)[-1],
        ).toDF("user_id", "factors")
        return training.histories.select("user_id", "seen").join(
            user_factors, "user_id"
        )

    items_broadcast = ManagedBroadcast(training.spark, items.arrays())

    def add_factors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, item_factors = items_broadcast.load()
        for batch in batches:
            user_factors = solve_users(
                _to_weighted_matrix(batch, item_ids, parameters.strength),
                item_factors,
                penalty,
            )
            yield batch.set_column(2, "factors", from_matrix(user_factors))

    user_rows = training.matrix_rows.select("user_id", "seen", "confidence")
    return user_rows.mapInArrow(
        add_factors, "user_id BIGINT, seen ARRAY<BIGINT>, factors ARRAY<DOUBLE>"
    )


def _item_equations_by_broadcast(
    training: TrainingSet, items: ItemTable, parameters: AlsParameters
) -> tuple[DataFrame, np.ndarray]:
    """Solve users and pre-aggregate every item's equations within each task, so interactions are not shuffled."""
    rank = parameters.rank
    penalty = parameters.penalty(training.n_entries)
    items_broadcast = ManagedBroadcast(training.spark, items.arrays())

    def accumulate_equations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        item_ids, item_factors = items_broadcast.load()
        equations = np.zeros((len(item_ids), _packed_size(rank)))
        for batch in batches:
            interactions = _to_weighted_matrix(batch, item_ids, parameters.strength)
            user_factors = solve_users(interactions, item_factors, penalty)
            by_item = interactions.transposed(len(item_ids))
            equations[:, :-rank] += (user_factors.T @ user_factors)[
                np.tri(rank, dtype=bool)
            ]
            for block, positions in equal_length_blocks(by_item.offsets, 4 * rank):
                equations[block] += _pack_normal_equations(
                    user_factors[by_item.columns[positions]], by_item.weights[positions]
                )
        yield pa.record_batch({"id": item_ids, "equations": from_matrix(equations)})

    user_rows = training.matrix_rows.select("seen", "confidence").coalesce(
        task_count(training.spark, training.n_entries)
    )
    return user_rows.mapInArrow(accumulate_equations, _EQUATIONS_SCHEMA), np.zeros(
        (rank, rank)
    )


def _item_equations_by_join(
    training: TrainingSet, items: ItemTable, parameters: AlsParameters
) -> tuple[DataFrame, np.ndarray]:
    """Return partial item equations and the shared Gram matrix. Popular items are salted by user to limit skew."""
    users = materialize(_compute_user_factors(training, items, parameters).drop("seen"))
    n_parts_expr = (
        f"ceil(confidence_sum / {ROWS_PER_TASK.of(training.spark)}) AS n_parts"
    )
    entries = training.matrix_rows.join(users, "user_id").selectExpr(
        "user_id", "factors", "inline(arrays_zip(seen, confidence)) AS (id, confidence)"
    )
    entries = lookup_join(
        entries, training.items.selectExpr("item_id AS id", n_parts_expr), ["id"]
    )
    gram = inner_products(
        users,
        "factors",
        "factors",
        parameters.rank,
        task_count(training.spark, training.n_users),
    )
    return (
        _build_partial_equations(
            entries.withColumn("part", expr("pmod(hash(user_id), n_parts)")), parameters
        ),
        gram,
    )


def _build_partial_equations(
    entries: DataFrame, parameters: AlsParameters
) -> DataFrame:
    """Build the normal equations per ``id`` and ``part`` from ``confidence`` and the fixed side's ``factors``."""

    def pack_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(1, CHUNK_CELLS // _packed_size(parameters.rank))
        for batch, groups in rebatch_by_group(batches):
            factors, extra_weights = (
                to_matrix(batch["factors"]),
                parameters.strength * batch["confidence"].to_numpy(),
            )
            for chunk in (
                groups[start : start + chunk_size]
                for start in range(0, len(groups), chunk_size)
            ):
                equations = from_matrix(
                    np.array(
                        [
                            _pack_normal_equations(factors[rows], extra_weights[rows])
                            for rows in chunk
                        ]
                    )
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"].take([rows.start for rows in chunk]),
                        "equations": equations,
                    }
                )

    return colocate_groups(
        entries.select("id", "part", "confidence", "factors"), ["id", "part"]
    ).mapInArrow(pack_groups, _EQUATIONS_SCHEMA)


def _solve_normal_equations(
    partial_equations: DataFrame,
    penalties: DataFrame,
    gram: np.ndarray,
    prior: np.ndarray,
) -> DataFrame:
    """Sum the partial equations per ``id``, add ``gram``, and solve with a ridge penalty centred on ``prior``."""
    rank = len(prior)
    tril_mask = np.tri(rank, dtype=bool)
    packed_indices = np.zeros((rank, rank), int)
    packed_indices[tril_mask] = packed_indices.T[tril_mask] = np.arange(tril_mask.sum())

    def solve_group(group: pa.RecordBatch) -> np.ndarray:
        equations = to_matrix(group["equations"].drop_null()).sum(axis=0)
        penalty = group["penalty"].sum().as_py()
        return np.linalg.solve(
            equations[packed_indices] + gram + penalty * np.eye(rank),
            equations[-rank:] + penalty * prior,
        )

    def solve_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, groups in rebatch_by_group(batches):
            factors = from_matrix(
                np.array([solve_group(batch[rows]) for rows in groups])
            )
            yield pa.record_batch(
                {
                    "id": batch["id"].take([rows.start for rows in groups]),
                    "factors": factors,
                }
            )

    terms = partial_equations.unionByName(penalties, allowMissingColumns=True)
    return colocate_groups(terms, ["id"]).mapInArrow(
        solve_partition, "id BIGINT, factors ARRAY<DOUBLE>"
    )


def _packed_size(rank: int) -> int:
    return rank * (rank + 1) // 2 + rank


def _pack_normal_equations(
    vectors: np.ndarray, extra_weights: np.ndarray
) -> np.ndarray:
    """Pack the normal-equation terms for one system or a batch. ``extra_weights`` excludes the baseline weight of 1."""
    weighted = extra_weights[..., None] * vectors
    lower_triangle = (vectors.mT @ weighted)[..., np.tri(vectors.shape[-1], dtype=bool)]
    return np.concatenate([lower_triangle, (vectors + weighted).sum(axis=-2)], axis=-1)


def _to_weighted_matrix(
    batch: pa.RecordBatch, item_ids: np.ndarray, strength: float
) -> SparseRows:
    matrix = to_confidence_matrix(batch, item_ids)
    return matrix._replace(weights=strength * matrix.weights)
