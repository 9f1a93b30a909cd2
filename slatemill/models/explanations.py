"""Explanations of the form "because you engaged with X", where X is the most similar program in the user's history."""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.functions.arrays import (
    equal_length_blocks,
    search_sorted_ids,
    row_indices_to_offsets,
    offsets_to_row_indices,
    to_ragged,
    normalize_rows,
)
from slatemill.functions.clock import MICROS_PER_SECOND, seconds_to_micros
from slatemill.functions.numeric import dot_product
from slatemill.limits import MATRIX_BYTES
from slatemill.models.distributed import ManagedBroadcast, fits_in_memory, task_count
from slatemill.models.factorization import compute_item_gram, sorted_item_ids
from slatemill.models.hybrid import HybridModel
from slatemill.models.retrieval import retrieve_top_items
from slatemill.operators.joins import lookup_join
from slatemill.operators.popularity import get_top_item_ids, explode_slates
from slatemill.operators.running import with_row_index
from slatemill.operators.served import (
    ENTRY_KEYS,
    SLATE_KEYS,
    deduplicate_served_entries,
)
from slatemill.operators.training_set import TrainingSet
from slatemill.sources.scratch import materialize
from slatemill.sources.tables import records_to_dataframe

# Memory used per queried item pair, and the minimum block size that justifies a pass over the data.
_BYTES_PER_PAIR = 32
_MIN_QUERY_PAIRS = 512

_PAIR_COUNTS_SCHEMA = "low BIGINT, high BIGINT, n_shared BIGINT"
_FACTOR_REASONS_SCHEMA = "user_id BIGINT, slate_rank INT, item_id BIGINT, because_item_id BIGINT, similarity DOUBLE"
_AUDIENCE_REASONS_SCHEMA = (
    "batch_id STRING, user_id BIGINT, item_id BIGINT, because_item_id BIGINT, n_shared BIGINT, "
    "similarity DOUBLE"
)


def explain_slates(model: HybridModel, n: int) -> DataFrame:
    """Return every entry of the model's slates with its ``reason``.

    Collaborative entries reference the history item whose factors have the highest cosine similarity to theirs.
    Cold-start entries are attributed to either the user's preferred category or popularity.
    """
    warm_slates = retrieve_top_items(
        model.warm_users, model.item_factors, n, keep=("user_id", "seen")
    )
    find_most_similar = (
        _most_similar_by_broadcast
        if model.item_factors.n_blocks == 1
        else _most_similar_by_join
    )
    warm_entries = find_most_similar(warm_slates, model).selectExpr(
        "*", "'similar_program' AS reason"
    )

    has_affinity = (
        "category = preferred_category AND preferred_score > 0.5D * popularity"
    )
    cold_entries = lookup_join(
        explode_slates(model.cold_slates(n)), model.items.drop("factors"), ["item_id"]
    )
    cold_entries = cold_entries.selectExpr(
        "user_id",
        "slate_rank",
        "item_id",
        f"IF({has_affinity}, 'preferred_category', 'popular') AS reason",
    )
    return cold_entries.unionByName(warm_entries, allowMissingColumns=True)


def build_review_report(
    selected_users: DataFrame, model: HybridModel, programs: DataFrame, n: int
) -> DataFrame:
    """Join ``selected_users`` to their top ``n`` items, with reasons and item names, for manual review."""
    filtered_model = replace(
        model, users=model.users.join(selected_users, "user_id", "left_semi")
    )
    fallback_slates = selected_users.join(
        model.users, "user_id", "left_anti"
    ).withColumn("slate", get_top_item_ids(model.items, n))
    entries = selected_users.join(
        explain_slates(filtered_model, n), "user_id"
    ).unionByName(
        explode_slates(fallback_slates).selectExpr("*", "'popular' AS reason"),
        allowMissingColumns=True,
    )
    item_names = programs.select("item_id", "item_name")
    reason_item_names = item_names.toDF("because_item_id", "because_item_name")
    entries = lookup_join(
        lookup_join(entries, item_names, ["item_id"]),
        reason_item_names,
        ["because_item_id"],
        "left",
    )
    return entries.select(
        *selected_users.columns,
        "slate_rank",
        *item_names.columns,
        "reason",
        *reason_item_names.columns,
    )


def explain_by_audience_overlap(served: DataFrame, training: TrainingSet) -> DataFrame:
    """For each served entry, find the program in the user's prior history with the highest audience overlap.

    Overlap is the cosine similarity of the two audiences, rounded to 6 decimals; ties go to the lower id. No model is
    needed, so this works for batches whose factors are no longer stored. Entries with no overlap get null reasons.
    """
    entries = deduplicate_served_entries(served).selectExpr(
        *ENTRY_KEYS, "unix_micros(first_generated_at) AS served_at"
    )
    if training.n_items and fits_in_memory(training.spark, training.n_items**2):
        return _overlap_by_broadcast(entries, training)
    return _overlap_in_blocks(entries, training)


def _most_similar_by_broadcast(slates: DataFrame, model: HybridModel) -> DataFrame:
    item_ids, factors = model.item_factors.arrays()
    items_broadcast = ManagedBroadcast(
        slates.sparkSession, (item_ids, normalize_rows(factors))
    )

    def explain_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids, unit_vectors = items_broadcast.load()
        for batch in batches:
            slate_offsets, recommended = to_ragged(batch["slate"])
            seen_offsets, seen = to_ragged(batch["seen"])
            seen = np.searchsorted(ids, seen)
            user_indices = offsets_to_row_indices(slate_offsets)
            slate_positions = np.arange(len(user_indices)) - slate_offsets[user_indices]
            padded_slates = np.zeros(
                (len(batch), slate_positions.max(initial=0) + 1), int
            )
            padded_slates[user_indices, slate_positions] = np.searchsorted(
                ids, recommended
            )

            most_similar = np.zeros_like(padded_slates)
            similarities = np.zeros(padded_slates.shape)
            for rows, positions in equal_length_blocks(
                seen_offsets, 8 * unit_vectors.shape[1]
            ):
                slate_vectors = unit_vectors[padded_slates[rows]]
                history = seen[positions]
                most_similar[rows] = np.take_along_axis(
                    history,
                    (slate_vectors @ unit_vectors[history].mT).argmax(axis=2),
                    axis=1,
                )
                # Recompute pairwise, so a given item pair gets exactly the same similarity in every block.
                similarities[rows] = (
                    slate_vectors * unit_vectors[most_similar[rows]]
                ).sum(axis=2)
            yield pa.record_batch(
                {
                    "user_id": batch["user_id"].take(user_indices),
                    "slate_rank": pa.array(slate_positions + 1, pa.int32()),
                    "item_id": recommended,
                    "because_item_id": ids[most_similar[user_indices, slate_positions]],
                    "similarity": np.clip(
                        similarities[user_indices, slate_positions], -1, 1
                    ),
                }
            )

    return slates.drop("scores").mapInArrow(explain_partition, _FACTOR_REASONS_SCHEMA)


def _most_similar_by_join(slates: DataFrame, model: HybridModel) -> DataFrame:
    norm_expr = f"sqrt({dot_product('factors', 'factors')}) AS length"
    vectors = model.item_factors.frame.selectExpr("item_id", "factors", norm_expr)
    pairs = explode_slates(materialize(slates)).selectExpr(
        "user_id", "slate_rank", "item_id", "explode(seen) AS because_item_id"
    )
    pairs = lookup_join(pairs, vectors, ["item_id"])
    pairs = lookup_join(
        pairs,
        vectors.toDF("because_item_id", "other", "other_length"),
        ["because_item_id"],
    )
    cosine_expr = f"coalesce(try_divide({dot_product('factors', 'other')}, length * other_length), 0D)"
    best_match_expr = f"max(struct(greatest(least({cosine_expr}, 1D), -1D) AS similarity, because_item_id)) AS best"
    group_keys = ["user_id", "slate_rank", "item_id"]
    return (
        pairs.groupBy(*group_keys)
        .agg(expr(best_match_expr))
        .selectExpr(*group_keys, "best.because_item_id", "best.similarity")
    )


def _overlap_by_broadcast(entries: DataFrame, training: TrainingSet) -> DataFrame:
    """Explain entries using a broadcast co-occurrence matrix: ``X.T @ X`` of binary interactions, built in one pass."""
    item_ids = sorted_item_ids(training)
    binary_interactions = training.histories.selectExpr(
        "seen", "array_repeat(1D, size(seen)) AS confidence"
    )
    gram = compute_item_gram(binary_interactions, item_ids, training.n_entries)
    gram_broadcast = ManagedBroadcast(
        training.spark, (item_ids, gram.astype(np.min_scalar_type(training.n_users)))
    )

    def explain_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids, cooccurrences = gram_broadcast.load()
        audience_sizes = cooccurrences.diagonal().astype(float)
        for batch in batches:
            served_offsets, served = to_ragged(batch["served"])
            served_at = to_ragged(batch["served_at"])[1]
            seen_offsets, seen = to_ragged(batch["seen"])
            seen = np.searchsorted(ids, seen)
            seen_at = to_ragged(batch["times"])[1] * MICROS_PER_SECOND
            slate_indices = offsets_to_row_indices(served_offsets)
            columns, is_trained = search_sorted_ids(ids, served)

            most_similar = np.zeros(len(served), int)
            scaled_similarities = np.full(len(served), -1.0)
            for rows, positions in equal_length_blocks(seen_offsets, 4, slate_indices):
                served_indices = columns[rows, None]
                history_indices = seen[positions]
                n_shared = cooccurrences[served_indices, history_indices].astype(float)
                overlap = np.floor(
                    n_shared
                    * 1e6
                    / np.sqrt(
                        audience_sizes[served_indices] * audience_sizes[history_indices]
                    )
                    + 0.5
                )
                overlap[
                    (n_shared == 0)
                    | (history_indices == served_indices)
                    | (seen_at[positions] >= served_at[rows, None])
                ] = -1
                scaled_similarities[rows] = overlap.max(axis=1)
                most_similar[rows] = np.where(
                    overlap == scaled_similarities[rows, None],
                    history_indices,
                    len(ids),
                ).min(axis=1)
            no_reason = (scaled_similarities < 0) | ~is_trained
            yield pa.record_batch(
                {
                    "batch_id": batch["batch_id"].take(slate_indices),
                    "user_id": batch["user_id"].take(slate_indices),
                    "item_id": served,
                    "because_item_id": pa.array(ids[most_similar], mask=no_reason),
                    "n_shared": pa.array(
                        cooccurrences[columns, most_similar].astype(np.int64),
                        mask=no_reason,
                    ),
                    "similarity": pa.array(scaled_similarities / 1e6, mask=no_reason),
                }
            )

    per_slate = entries.groupBy(*SLATE_KEYS).agg(
        expr("collect_list(struct(item_id, served_at)) AS entries")
    )
    with_history = per_slate.join(training.histories, "user_id", "left").selectExpr(
        *SLATE_KEYS,
        "entries.item_id AS served",
        "entries.served_at AS served_at",
        "coalesce(seen, array()) AS seen",
        "coalesce(times, array()) AS times",
    )
    return with_history.mapInArrow(explain_partition, _AUDIENCE_REASONS_SCHEMA)


def count_cooccurrences(query_pairs: DataFrame, training: TrainingSet) -> DataFrame:
    """Count shared users (``n_shared``) for distinct item pairs with ``low`` < ``high``, omitting zero counts.

    Work is partitioned by user rather than by item, so popular programs do not cause skew.
    Pairs are broadcast one bounded block at a time, and each task computes partial counts for its users.
    """
    spark = training.spark
    query_pairs = with_row_index(query_pairs, ["low", "high"], "number")
    block_size = max(MATRIX_BYTES.of(spark) // _BYTES_PER_PAIR, _MIN_QUERY_PAIRS)
    histories = training.histories.select("seen").coalesce(
        task_count(spark, training.n_entries)
    )

    def count_block(start: int) -> DataFrame:
        block = (
            query_pairs.filter(f"number >= {start} AND number < {start + block_size}")
            .drop("number")
            .toArrow()
        )
        with ManagedBroadcast(
            spark,
            _CooccurrenceCounter(block["low"].to_numpy(), block["high"].to_numpy()),
        ) as counter_broadcast:
            counts = histories.mapInArrow(
                lambda batches: counter_broadcast.load().count(batches),
                _PAIR_COUNTS_SCHEMA,
            )
            return materialize(
                counts.groupBy("low", "high").agg(expr("sum(n_shared) AS n_shared"))
            )

    block_counts = map(count_block, range(0, query_pairs.count(), block_size))
    return reduce(
        DataFrame.union,
        block_counts,
        records_to_dataframe(spark, [], _PAIR_COUNTS_SCHEMA),
    )


class _CooccurrenceCounter:
    """Counts the histories containing both items of each pair. Only pairs with a first item in ``lows`` are checked."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray):
        self.item_ids = np.unique(np.append(lows, highs))
        lows = np.searchsorted(self.item_ids, lows)
        highs = np.searchsorted(self.item_ids, highs)
        self.pairs = np.sort(lows * len(self.item_ids) + highs)
        self.is_low = np.bincount(lows, minlength=len(self.item_ids)) > 0

    def count(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_items = len(self.item_ids)
        counts = np.zeros(len(self.pairs), np.int64)
        for batch in batches:
            offsets, seen = to_ragged(batch["seen"])
            columns, is_queried = search_sorted_ids(self.item_ids, seen)
            rows, columns = np.divmod(
                np.sort(
                    (offsets_to_row_indices(offsets) * n_items + columns)[is_queried]
                ),
                n_items,
            )
            row_ends = row_indices_to_offsets(rows, len(batch))[rows + 1]
            # Pair entries at distance 1, 2, ... in turn, to avoid holding all O(n^2) pairs of a history in memory.
            lows = np.flatnonzero(self.is_low[columns])
            distance = 1
            while len(lows := lows[lows + distance < row_ends[lows]]):
                pair_indices, found = search_sorted_ids(
                    self.pairs,
                    np.sort(columns[lows] * n_items + columns[lows + distance]),
                )
                np.add.at(counts, pair_indices[found], 1)
                distance += 1
        lows, highs = self.item_ids[
            np.array(np.divmod(self.pairs[counts > 0], n_items))
        ]
        yield pa.record_batch(
            {"low": lows, "high": highs, "n_shared": counts[counts > 0]}
        )


def _overlap_in_blocks(entries: DataFrame, training: TrainingSet) -> DataFrame:
    """Explain entries by counting co-occurrences for the candidate item pairs only."""
    entries = materialize(entries)
    train = training.train
    history = train.selectExpr(
        "user_id", "item_id AS other", f"{seconds_to_micros('event_ts')} AS seen_at"
    )
    candidates = entries.join(history, "user_id").filter(
        "other <> item_id AND seen_at < served_at"
    )
    candidates = candidates.selectExpr(
        *ENTRY_KEYS,
        "other",
        "least(item_id, other) low",
        "greatest(item_id, other) high",
    )

    pair_counts = count_cooccurrences(
        materialize(candidates.select("low", "high").distinct()), training
    )
    audience_sizes = materialize(train.groupBy("item_id").count())
    pair_counts = lookup_join(
        pair_counts, audience_sizes.toDF("low", "audience"), ["low"]
    )
    pair_counts = materialize(
        lookup_join(
            pair_counts, audience_sizes.toDF("high", "other_audience"), ["high"]
        )
    )

    similarity_expr = "floor(n_shared * 1e6 / sqrt(CAST(audience AS DOUBLE) * other_audience) + 0.5D) / 1e6"
    reason_expr = (
        f"struct(other AS because_item_id, n_shared, {similarity_expr} AS similarity)"
    )
    best_matches = (
        lookup_join(candidates, pair_counts, ["low", "high"])
        .groupBy(*ENTRY_KEYS)
        .agg(
            expr(f"min_by({reason_expr}, struct(-({similarity_expr}), other)) AS best")
        )
    )
    return entries.join(best_matches, ENTRY_KEYS, "left").selectExpr(
        *ENTRY_KEYS, "best.*"
    )
