"""Top-N item retrieval using personalised scores.

Scores are materialised only in small chunks within a task: Spark sees one input row and one output row per user.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.functions.arrays import (
    CHUNK_CELLS,
    from_ragged,
    search_sorted_ids,
    row_indices_to_offsets,
    offsets_to_row_indices,
    to_matrix,
    to_ragged,
)
from slatemill.limits import MATRIX_BYTES, ROWS_PER_TASK
from slatemill.models.distributed import ItemTable, ManagedBroadcast
from slatemill.operators.popularity import explode_slates

# SQL expression for an entry's score in slates produced by retrieve_top_items.
RETRIEVED_SCORE = "scores[slate_rank - 1]"
EXCLUDED_SCORE = -np.inf
# Scores equal to this many decimal places are ties, so floating-point error never determines slate order.
SCORE_DECIMALS = 12
# Number of column groups per slate entry. The group maxima determine each row's candidate threshold.
_GROUPS_PER_ENTRY = 12


class Candidates(NamedTuple):
    """Unordered score matrix entries in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    scores: np.ndarray


class Ranker:
    """Ranks a block of items for batches of users. Items must be sorted by id."""

    def __init__(self, items: pa.Table):
        self.item_ids = items["item_id"].to_numpy()
        self.users_per_chunk = max(1, CHUNK_CELLS // max(len(items), 1))

    def scores(self, users: pa.RecordBatch) -> np.ndarray:
        """Return a users-by-items score matrix; ``EXCLUDED_SCORE`` excludes an item from a user's slate."""
        raise NotImplementedError

    def candidates(self, users: pa.RecordBatch, n: int) -> Candidates:
        """Return unseen candidate items that include each user's top ``n``."""
        scores = self.scores(users)
        scores[seen_item_indices(users, self.item_ids)] = EXCLUDED_SCORE
        return select_candidates(scores, top_n_threshold(scores, n))

    def slates(
        self, users: pa.RecordBatch, n: int
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each user's top ``n`` item ids and their scores, breaking ties by item id."""
        rows = np.empty(0, int)
        columns = np.empty(0, int)
        scores = np.empty(0)
        if len(users) and len(self.item_ids):
            rows, columns, scores = self.candidates(users, n)
        scores = scores.round(SCORE_DECIMALS)
        order = np.lexsort((columns, -scores, rows))
        order = order[
            np.arange(len(order))
            - row_indices_to_offsets(rows, len(users))[rows[order]]
            < n
        ]
        offsets = row_indices_to_offsets(rows[order], len(users))
        return from_ragged(offsets, self.item_ids[columns[order]]), from_ragged(
            offsets, scores[order]
        )


class DotProductRanker(Ranker):
    """Scores by the dot product of the user's and the item's ``factors``."""

    def __init__(self, items: pa.Table):
        super().__init__(items)
        self.factors = to_matrix(items["factors"])

    def scores(self, users: pa.RecordBatch) -> np.ndarray:
        return to_matrix(users["factors"]) @ self.factors.T


def seen_item_indices(
    users: pa.RecordBatch, item_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each user's seen items in a score matrix over ``item_ids``."""
    offsets, seen = to_ragged(users["seen"])
    columns, found = search_sorted_ids(item_ids, seen)
    return offsets_to_row_indices(offsets)[found], columns[found]


def nth_highest_score(scores: np.ndarray, n: int) -> np.ndarray:
    """Return each row's ``n``-th highest score, or ``EXCLUDED_SCORE`` if there are fewer than ``n`` columns."""
    if scores.shape[1] < n:
        return np.full(len(scores), EXCLUDED_SCORE)
    return np.partition(scores, -n, axis=1)[:, -n]


def top_n_threshold(scores: np.ndarray, n: int) -> np.ndarray:
    """Return a close lower bound on each row's top ``n`` scores: the ``n``-th highest column-group maximum.

    Computing group maxima takes one scan of the matrix, whereas partitioning full rows would copy and reorder it.
    """
    n_groups = _GROUPS_PER_ENTRY * max(n, 1)
    group_size = scores.shape[1] // n_groups
    if group_size < 2:
        return nth_highest_score(scores, n)
    return nth_highest_score(
        scores[:, : group_size * n_groups]
        .reshape(len(scores), group_size, n_groups)
        .max(axis=1),
        n,
    )


def select_candidates(scores: np.ndarray, thresholds: np.ndarray) -> Candidates:
    """Return the non-excluded entries that meet their row's threshold, including all ties."""
    indices = np.flatnonzero(
        scores
        >= np.maximum(thresholds - 10.0**-SCORE_DECIMALS, np.finfo(float).min)[:, None]
    )
    return Candidates(*np.divmod(indices, scores.shape[1]), scores.ravel()[indices])


def retrieve_top_items(
    users: DataFrame,
    items: ItemTable,
    n: int,
    keep: Sequence[str] = ("user_id",),
    make_ranker: Callable[[pa.Table], Ranker] = DotProductRanker,
) -> DataFrame:
    """Return each user's ``keep`` columns, ``slate`` (the top ``n`` items not in ``seen``) and ``scores``.

    Items that fit in task memory are broadcast to avoid a shuffle. A larger catalogue is partitioned into blocks;
    each (user shard, item block) pair is ranked separately, and the per-block top items are merged.
    """
    spark = users.sparkSession
    schema = users.selectExpr(
        *keep, "seen AS slate", "CAST(seen AS ARRAY<DOUBLE>) AS scores"
    ).schema

    def rank_in_chunks(
        ranker: Ranker, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        for offset in range(0, max(len(batch), 1), ranker.users_per_chunk):
            chunk = batch.slice(offset, ranker.users_per_chunk)
            slate, scores = ranker.slates(chunk, n)
            yield chunk.select(keep).append_column("slate", slate).append_column(
                "scores", scores
            )

    if items.n_blocks == 1:
        broadcast_ranker = ManagedBroadcast(spark, make_ranker(items.local))

        def rank_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ranker = broadcast_ranker.load()
            for batch in batches:
                yield from rank_in_chunks(ranker, batch)

        return users.mapInArrow(rank_batches, schema)

    def rank_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        batch = pa.record_batch(
            [column.combine_chunks() for column in shard.columns], schema=shard.schema
        )
        return pa.Table.from_batches(
            list(rank_in_chunks(make_ranker(block.sort_by("item_id")), batch))
        )

    # The catalogue is replicated for each shard, so make shards as large as an item block.
    users_per_shard = max(
        ROWS_PER_TASK.of(spark), MATRIX_BYTES.of(spark) // (8 * items.width)
    )
    n_shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(users.count() / users_per_shard),
    )
    user_shards = users.selectExpr(
        "*",
        f"pmod(hash(user_id), {n_shards}) AS shard",
        f"explode(sequence(0, {items.n_blocks - 1})) AS block",
    )
    item_blocks = items.frame.selectExpr(
        "*",
        f"explode(sequence(0, {n_shards - 1})) AS shard",
        f"pmod(hash(item_id), {items.n_blocks}) AS block",
    )
    tiles = user_shards.groupBy("shard", "block").cogroup(
        item_blocks.groupBy("shard", "block")
    )
    entries_expr = "zip_with(scores, slate, (score, item_id) -> struct(-score AS negated, item_id, score))"
    return (
        tiles.applyInArrow(rank_tile, schema)
        .groupBy(*keep)
        .agg(
            expr(
                f"slice(sort_array(flatten(collect_list({entries_expr}))), 1, {n}) AS best"
            )
        )
        .selectExpr(*keep, "best.item_id AS slate", "best.score AS scores")
    )


def explode_retrieved_slates(slates: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode :func:`retrieve_top_items` output into user_id, slate_rank, item_id, score and ``extra_columns``."""
    return explode_slates(slates).selectExpr(
        "user_id",
        "slate_rank",
        "item_id",
        f"{RETRIEVED_SCORE} AS score",
        *extra_columns,
    )
