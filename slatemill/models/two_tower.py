"""Two-tower retrieval: neural encoders for users and programs whose dot product ranks the catalogue.

The program tower encodes a program's id and attributes. The user tower encodes the user's attributes and the mean
embedding of the programs in their history, so it needs no user embedding table and supports cold-start users.

Training predicts each train row from the rest of its user's history, using in-batch negatives (Yi et al., 2019).
The weights are a table keyed by feature (``trait``), so every trained program has its own embedding.
Histories are hash-partitioned into averaging rounds (``portions``) and shards, and each shard (``lesson``) is encoded
once. A shard runs Adam on the weights it references, and the shards' weights are averaged after each round. Weights
are broadcast if they fit in task memory and joined to the shards otherwise. Results do not depend on the task count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.errors import InsufficientDataError
from slatemill.functions.arrays import (
    from_matrix,
    offsets_to_row_indices,
    to_matrix,
    to_ragged,
)
from slatemill.functions.numeric import uniform_noise, vector_sum
from slatemill.models.distributed import (
    ItemTable,
    ManagedBroadcast,
    fits_in_memory,
    sum_over_tasks,
)
from slatemill.models.embeddings import EmbeddingModel
from slatemill.models.factorization import project
from slatemill.models.traits import (
    PROGRAM_ATTRIBUTES,
    USER_ATTRIBUTES,
    features_sql,
    with_profiles,
    with_feature_vector_sum,
)
from slatemill.operators.joins import lookup_join
from slatemill.operators.training_set import TrainingSet
from slatemill.sources.scratch import materialize, materialize_with_metrics
from slatemill.sources.zones import Zone

_PROGRAM_FEATURES = {"id": "item_id", **PROGRAM_ATTRIBUTES}
_USER_FEATURES = {f"user_{name}": sql for name, sql in USER_ATTRIBUTES.items()}
_USER, _PROGRAM = range(2)
# The rows of each tower's two dense layers are also stored in the weights table, under numbered feature keys.
_LAYER_FEATURE_PREFIX = "layer="
_N_LAYERS = 4
# A shard stores its sorted feature vocabulary in ``traits``. The other columns are packed int32 arrays: history chunk
# ``offsets``, each row's index into the shard's programs, and the feature codes of each program and each chunk's user.
_ENCODED_COLUMNS = ("offsets", "places", "program_codes", "user_codes")
_TRAINING_SHARD_SCHEMA = f"lesson INT, traits ARRAY<STRING>, {', '.join(f'{name} BINARY' for name in _ENCODED_COLUMNS)}"
_WEIGHTS_SCHEMA = "trait STRING, factors ARRAY<FLOAT>"


@dataclass(frozen=True)
class TowerParameters:
    width: int = 48
    learning_rate: float = 0.02
    rows_per_step: int = 256
    # Long histories are split into consecutive chunks of this many rows; no rows are dropped.
    stretch_length: int = 64
    n_passes: int = 3
    # Number of model replicas trained in parallel. Increase it for large logs to keep the cluster utilized.
    n_shards: int = 4
    # Limits how far the replicas can diverge before their weights are averaged.
    steps_between_averages: int = 500
    seed: int = 42


def fit_two_towers(
    training: TrainingSet, profiles: DataFrame, parameters: TowerParameters, zone: Zone
) -> EmbeddingModel:
    """Train the encoders, embed all trained or registered users and all programs, and save the model."""
    if not training.n_entries:
        raise InsufficientDataError("there are no train rows to fit")
    programs = training.programs.join(
        training.items.select("item_id", "confidence_sum"), "item_id", "left"
    )
    programs = materialize(
        programs.selectExpr(
            "item_id", features_sql(_PROGRAM_FEATURES), "confidence_sum AS demand"
        )
    )
    weights = _train(training, programs, profiles, parameters)
    width = parameters.width
    n_programs = programs.count()
    network = TwoTowerNetwork(
        weights.filter(weights.trait.startswith(_LAYER_FEATURE_PREFIX)).toArrow()
    )

    def with_tower_inputs(rows: DataFrame, attributes: dict[str, str]) -> DataFrame:
        return with_feature_vector_sum(
            rows, dict.fromkeys(range(len(attributes)), weights), width
        )

    # In-batch negatives are sampled in proportion to popularity, so the towers learn scores relative to popularity.
    # The last factor adds log popularity back as a bias term; the matching user factor is always 1.
    programs = with_tower_inputs(programs, _PROGRAM_FEATURES)
    programs = materialize(
        programs.selectExpr(
            "item_id", "trait_sum AS factors", "log1p(coalesce(demand, 0)) AS last"
        )
    )
    histories = training.histories.selectExpr(
        "*", "array_repeat(1 / n_history, size(seen)) AS confidence"
    )
    history_means = project(
        histories,
        ItemTable(programs.drop("last"), n_programs, width),
        ["user_id", "seen"],
    )
    users = with_tower_inputs(
        with_profiles(history_means, profiles, _USER_FEATURES), _USER_FEATURES
    ).selectExpr(
        "user_id",
        "known_user",
        "seen",
        "coalesce(zip_with(factors, trait_sum, (a, b) -> a + b), trait_sum) AS factors",
    )
    items = ItemTable(
        _encode_with_tower(programs, network, _PROGRAM), n_programs, width + 1
    )
    model = EmbeddingModel(
        _encode_with_tower(users.withColumn("last", expr("1D")), network, _USER),
        items,
        asdict(parameters),
    )
    return model.save(zone, weights=weights)


class TwoTowerNetwork:
    """Network over a subset of the weights. Each tower sums feature embeddings and applies one residual tanh layer."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("trait")
        self.traits = rows["trait"].combine_chunks()
        self.weights = to_matrix(rows["factors"]).copy()
        self._layer_rows = np.flatnonzero(
            pc.starts_with(self.traits, _LAYER_FEATURE_PREFIX)
        )

    def encode(self, tower: int, inputs: np.ndarray) -> tuple[np.ndarray, Callable]:
        """Return a tower's outputs and a function that backpropagates their gradient to the inputs and layers."""
        w_hidden, w_output = self.weights[self._layer_rows.reshape(2, 2, -1)[tower]]
        hidden = np.tanh(inputs @ w_hidden)

        def backward(d_outputs: np.ndarray) -> tuple[np.ndarray, ...]:
            d_hidden = (d_outputs @ w_output.T) * (1 - hidden**2)
            return (
                d_outputs + d_hidden @ w_hidden.T,
                inputs.T @ d_hidden,
                hidden.T @ d_outputs,
            )

        return inputs + hidden @ w_output, backward

    def loss_and_gradient(
        self, offsets: np.ndarray, program_codes: np.ndarray, user_codes: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the summed softmax loss of predicting each row's program from the rest of its history chunk,
        the indices of the weight rows involved, and the gradient with respect to those rows.
        """
        chunk_idx = offsets_to_row_indices(offsets)
        lengths = np.diff(offsets)
        dtype = self.weights.dtype
        chunk_mask = np.arange(len(lengths))[:, None] == chunk_idx
        pooling_matrix = (
            chunk_mask / np.maximum(lengths - 1, 1).astype(dtype)[:, None]
        )[chunk_idx]
        np.fill_diagonal(pooling_matrix, 0)
        # Mask false negatives: programs in the row's own chunk, even when another chunk adds them to the minibatch.
        unique_programs, program_idx = np.unique(
            program_codes[:, 0], return_inverse=True
        )
        logit_mask = np.zeros((len(lengths), len(unique_programs)), dtype)
        logit_mask[chunk_idx, program_idx] = -np.inf
        logits = logit_mask.take(program_idx, axis=1)[chunk_idx]
        np.fill_diagonal(logits, 0)

        program_emb, user_emb = (
            self.weights.take(codes.T, axis=0).sum(axis=0)
            for codes in (program_codes, user_codes)
        )
        users, user_backward = self.encode(
            _USER, pooling_matrix @ program_emb + user_emb[chunk_idx]
        )
        targets, program_backward = self.encode(_PROGRAM, program_emb)
        logits += users @ targets.T
        logits -= logits.max(axis=1, keepdims=True)
        probs = np.exp(logits, out=logits)
        probs /= probs.sum(axis=1, keepdims=True)
        loss = -np.log(probs.diagonal() + 1e-30).sum()

        d_logits = probs
        np.fill_diagonal(d_logits, probs.diagonal() - 1)
        d_users, *d_user_layers = user_backward(d_logits @ targets)
        d_programs, *d_program_layers = program_backward(d_logits.T @ users)
        rows, gradient = _sum_by_row(
            (user_codes, np.add.reduceat(d_users, offsets[:-1])),
            (program_codes, d_programs + pooling_matrix.T @ d_users),
        )
        gradient = np.concatenate([gradient, *d_user_layers, *d_program_layers])
        return float(loss), np.concatenate([rows, self._layer_rows]), gradient

    def train(self, lesson: dict, parameters: TowerParameters) -> np.ndarray:
        """Run one pass of Adam over a training shard and return each feature's usage count.

        The shard's features must match this network's exactly. Each step updates only the rows its minibatch uses.
        """
        offsets, program_idx, program_codes, user_codes = (
            np.frombuffer(lesson[name], "<i4") for name in _ENCODED_COLUMNS
        )
        program_codes = program_codes.reshape(-1, len(_PROGRAM_FEATURES))[program_idx]
        user_codes = user_codes.reshape(-1, len(_USER_FEATURES))
        bounds = np.unique(
            [
                *np.searchsorted(
                    offsets, range(0, offsets[-1], parameters.rows_per_step)
                ),
                len(user_codes),
            ]
        )

        first_moments = np.zeros_like(self.weights)
        second_moments = np.zeros_like(self.weights)
        for step, (start, end) in enumerate(pairwise(bounds), start=1):
            indptr = offsets[start : end + 1]
            minibatch = (
                indptr - indptr[0],
                program_codes[indptr[0] : indptr[-1]],
                user_codes[start:end],
            )
            _, rows, gradient = self.loss_and_gradient(*minibatch)
            first_moment = first_moments.take(rows, axis=0)
            second_moment = second_moments.take(rows, axis=0)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            first_moments[rows], second_moments[rows] = first_moment, second_moment
            step_size = (
                parameters.learning_rate * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            )
            self.weights[rows] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
            )
        return np.bincount(
            np.concatenate(
                [program_codes.ravel(), user_codes.ravel(), self._layer_rows]
            )
        )


def _sum_by_row(*terms: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Scatter-add ``(codes, vectors)`` pairs, returning the unique row indices and the vector sum for each."""
    unique_rows = np.flatnonzero(
        np.bincount(np.concatenate([codes.ravel() for codes, _ in terms]))
    )
    positions = np.empty(unique_rows[-1] + 1, int)
    positions[unique_rows] = np.arange(len(unique_rows))
    sums = 0
    for codes, vectors in terms:
        counts = np.zeros((len(unique_rows), len(codes)), vectors.dtype)
        vector_idx = np.arange(len(codes))[:, None]
        np.add.at(
            counts.reshape(-1),
            (positions[codes] * len(codes) + vector_idx).ravel(),
            vectors.dtype.type(1),
        )
        sums = sums + counts @ vectors
    return unique_rows, sums


def _train(
    training: TrainingSet,
    programs: DataFrame,
    profiles: DataFrame,
    parameters: TowerParameters,
) -> DataFrame:
    """Run all training passes and return the learned ``factors`` of every ``trait``."""
    rows_per_round = (
        parameters.n_shards
        * parameters.steps_between_averages
        * parameters.rows_per_step
    )
    n_rounds = math.ceil(training.n_entries / rows_per_round)
    shards = materialize(
        _build_training_batches(training, programs, profiles, n_rounds, parameters),
        partition_by="lesson",
    )
    round_ids = [*range(n_rounds)] * parameters.n_passes
    rounds = (
        shards.filter(f"lesson div {parameters.n_shards} = {round_id}")
        for round_id in round_ids
    )

    init_sql = f"CAST({uniform_noise(parameters.seed, 'trait', parameters.width, 0.08)} AS ARRAY<FLOAT>) AS factors"
    features = shards.selectExpr("explode(traits) AS trait").distinct()
    weights, metrics = materialize_with_metrics(
        features.selectExpr("trait", init_sql), "count(*) AS n_traits"
    )
    can_broadcast = fits_in_memory(
        training.spark, metrics["n_traits"] * (parameters.width + 1)
    )
    return (_train_by_broadcast if can_broadcast else _train_with_joins)(
        weights, rounds, parameters
    )


def _train_by_broadcast(
    start: DataFrame, portions: Iterable[DataFrame], parameters: TowerParameters
) -> DataFrame:
    """Train with broadcast weights. Each round runs as a single job with one task per shard and no join."""

    def train_partition(
        broadcast: ManagedBroadcast[pa.Table], batches: Iterable[pa.RecordBatch]
    ) -> np.ndarray:
        current_weights = broadcast.load()
        totals = np.zeros((len(current_weights), parameters.width + 1))
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            rows = pc.index_in(
                pa.array(shard["traits"]), current_weights["trait"].combine_chunks()
            ).to_numpy()
            network = TwoTowerNetwork(current_weights.take(rows))
            n_uses = network.train(shard, parameters)
            totals[rows] += np.column_stack([n_uses[:, None] * network.weights, n_uses])
        return totals

    weights = start.toArrow().sort_by("trait")
    factors = to_matrix(weights["factors"])
    size = len(weights) * (parameters.width + 1)
    for round_shards in portions:
        with ManagedBroadcast(start.sparkSession, weights) as broadcast:
            totals = sum_over_tasks(
                round_shards,
                partial(train_partition, broadcast),
                size,
                parameters.n_shards,
            )
        sums, n_uses = np.hsplit(totals.reshape(len(weights), -1), [parameters.width])
        factors = np.where(n_uses > 0, sums / np.maximum(n_uses, 1), factors).astype(
            np.float32
        )
        weights = weights.set_column(1, "factors", from_matrix(factors))
    return materialize(start.sparkSession.createDataFrame(weights, _WEIGHTS_SCHEMA))


def _train_with_joins(
    weights: DataFrame, portions: Iterable[DataFrame], parameters: TowerParameters
) -> DataFrame:
    def train_shard(shard: pa.Table, shard_weights: pa.Table) -> pa.Table:
        network = TwoTowerNetwork(shard_weights)
        n_uses = network.train(shard.to_pylist()[0], parameters)
        return pa.table(
            {
                "trait": network.traits,
                "n_uses": n_uses,
                "factors": from_matrix(network.weights),
            }
        )

    mean = f"transform({vector_sum('n_uses * factors', parameters.width)}, total -> float(total / sum(n_uses)))"
    for round_shards in portions:
        shard_weights = round_shards.selectExpr(
            "lesson AS asker", "explode(traits) AS trait"
        ).join(weights, "trait")
        cogrouped = round_shards.groupBy("lesson").cogroup(
            shard_weights.groupBy("asker")
        )
        trained = cogrouped.applyInArrow(
            train_shard, "trait STRING, n_uses BIGINT, factors ARRAY<FLOAT>"
        )
        averaged = (
            trained.withColumn("n_uses", expr("double(n_uses)"))
            .groupBy("trait")
            .agg(expr(f"{mean} AS mean"))
        )
        weights = weights.join(averaged, "trait", "left").selectExpr(
            "trait", "coalesce(mean, factors) AS factors"
        )
        weights = materialize(weights)
    return weights


def _build_training_batches(
    training: TrainingSet,
    programs: DataFrame,
    profiles: DataFrame,
    n_rounds: int,
    parameters: TowerParameters,
) -> DataFrame:
    """Build one row per round and shard, with its history chunks in seeded random order and features index-encoded."""
    chunk_size = parameters.stretch_length
    n_shards = parameters.n_shards
    chunks = (
        training.histories.join(profiles, "user_id", "left")
        .selectExpr(
            "*", f"explode(sequence(0, (size(seen) - 1) div {chunk_size})) AS number"
        )
        .selectExpr(
            f"xxhash64({parameters.seed}L, user_id, number) AS draw",
            features_sql(_USER_FEATURES),
            f"slice(seen, int(number * {chunk_size} + 1), {chunk_size}) AS items",
        )
        .selectExpr(
            "*",
            f"int(pmod(draw, {n_rounds}) * {n_shards} + pmod(hash(draw), {n_shards})) AS lesson",
        )
    )
    chunks = materialize(chunks.hint("rebalance", "lesson"))
    shard_items = chunks.selectExpr(
        "lesson AS asker", "explode(items) AS item_id"
    ).distinct()
    item_features = lookup_join(
        shard_items, programs.selectExpr("item_id", "traits AS program"), ["item_id"]
    )
    layer_keys = pa.array(
        [
            f"{_LAYER_FEATURE_PREFIX}{i + 1:06d}"
            for i in range(_N_LAYERS * parameters.width)
        ]
    )

    def encode_shard(shard: pa.Table, catalogue: pa.Table) -> pa.Table:
        shard, catalogue = shard.sort_by("draw"), catalogue.sort_by("item_id")
        feature_arrays = [
            column.combine_chunks().flatten()
            for column in (catalogue["program"], shard["traits"])
        ]
        vocabulary = pa.concat_arrays([*feature_arrays, layer_keys]).unique().sort()
        offsets, items = to_ragged(shard["items"])
        program_idx = np.searchsorted(catalogue["item_id"].to_numpy(), items)
        codes = (
            offsets,
            program_idx,
            *(pc.index_in(names, vocabulary).to_numpy() for names in feature_arrays),
        )
        packed = {
            name: [values.astype("<i4").tobytes()]
            for name, values in zip(_ENCODED_COLUMNS, codes)
        }
        return pa.table(
            {
                "lesson": shard["lesson"][:1],
                "traits": [vocabulary.to_pylist()],
                **packed,
            }
        )

    return (
        chunks.groupBy("lesson")
        .cogroup(item_features.groupBy("asker"))
        .applyInArrow(encode_shard, _TRAINING_SHARD_SCHEMA)
    )


def _encode_with_tower(
    rows: DataFrame, network: TwoTowerNetwork, tower: int
) -> DataFrame:
    """Replace the inputs in ``factors`` with the tower's outputs, appending ``last`` as the final factor."""
    result = rows.drop("last")
    columns = result.columns

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            factors = np.column_stack(
                [network.encode(tower, to_matrix(batch["factors"]))[0], batch["last"]]
            )
            yield batch.select(columns).set_column(
                columns.index("factors"), "factors", from_matrix(factors)
            )

    return rows.mapInArrow(encode, result.schema.toNullable())
