"""Approximate retrieval using an inverted file (IVF) index over item factors.

The highest-norm items (the head) appear in most slates, so they are scored for every user. The n-th best head score
is the threshold that other items must reach. The rest of the catalogue is clustered, and a cluster is probed only if
its score bound, estimated from its mean and variance, reaches that threshold. Scores are exact; only candidate
selection is approximate. Pruning is per user, and the index does not depend on the number of catalogue blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.functions.arrays import CHUNK_CELLS, to_matrix
from slatemill.functions.numeric import dot_product, round_half_up
from slatemill.models.distributed import ItemTable, sum_over_tasks, task_count
from slatemill.models.retrieval import (
    EXCLUDED_SCORE,
    SCORE_DECIMALS,
    Candidates,
    DotProductRanker,
    select_candidates,
    retrieve_top_items,
    nth_highest_score,
    seen_item_indices,
)

CLUSTERING_STEPS = 4
# A cluster is probed if the threshold is at most this many standard deviations above the cluster's mean score.
PROBE_FACTOR = 2.5


def approximate_slates(
    users: DataFrame,
    items: ItemTable,
    n: int,
    seed: int,
    keep: tuple[str, ...] = ("user_id",),
    reach: float = PROBE_FACTOR,
) -> DataFrame:
    """Approximate :func:`retrieve_top_items` using the index. A higher ``reach`` trades compute for recall."""
    make_ranker = partial(
        ClusteredRanker, index=build_index(items, n, seed), reach=reach
    )
    return retrieve_top_items(users, items, n, keep, make_ranker)


@dataclass(frozen=True)
class ClusterIndex:
    """The ``head`` items, plus the centroid, mean and variance of each cluster of the remaining items.

    The head size and the cluster count both grow with the square root of the catalogue size.
    """

    head: pa.Table
    centres: np.ndarray
    means: np.ndarray
    variances: np.ndarray


def build_index(items: ItemTable, n: int, seed: int) -> ClusterIndex:
    """Build an index for slates of length ``n`` using distributed k-means, which scales to any catalogue size."""
    sqrt_n_items = math.isqrt(items.n_items)
    spark = items.frame.sparkSession
    by_norm_desc = (
        expr(round_half_up(dot_product("factors", "factors"), 9)).desc(),
        "item_id",
    )
    head = (
        items.frame.orderBy(*by_norm_desc)
        .limit(4 * max(n, sqrt_n_items))
        .toArrow()
        .sort_by("item_id")
    )
    tail = items.frame.filter(~items.frame.item_id.isin(head["item_id"].to_pylist()))
    seed_items = (
        tail.orderBy(expr(f"xxhash64({seed}L, item_id)"))
        .limit(2 * sqrt_n_items)
        .toArrow()
    )
    means = to_matrix(seed_items["factors"]).reshape(len(seed_items), items.width)
    index = ClusterIndex(head, means, means, means)
    for _ in range(CLUSTERING_STEPS if len(seed_items) else 0):
        kernel = partial(_compute_cluster_moments, centres=index.means)
        moments = sum_over_tasks(
            tail, kernel, 3 * means.size, task_count(spark, items.n_items)
        )
        counts, sums, sum_squares = moments.reshape(3, *means.shape)
        means = sums / np.maximum(counts, 1)
        index = ClusterIndex(
            head,
            index.means,
            means,
            np.maximum(sum_squares / np.maximum(counts, 1) - means**2, 0),
        )
    return index


class ClusteredRanker(DotProductRanker):
    """Ranks only the items in the head or in a cluster probed for the user."""

    def __init__(self, items: pa.Table, index: ClusterIndex, reach: float):
        super().__init__(items)
        self.index = index
        self.reach = reach
        self.head = DotProductRanker(index.head)
        # Group 0 is the head; cluster i is group i + 1.
        self.group_of = np.zeros(len(items), int)
        if len(tail := np.flatnonzero(~np.isin(self.item_ids, self.head.item_ids))):
            self.group_of[tail] = 1 + _nearest_centroids(
                self.factors[tail], index.centres
            )
        self.groups = _group_member_indices(self.group_of, 1 + len(index.centres))
        self.users_per_chunk = max(
            1, CHUNK_CELLS // max(len(index.head), *map(len, self.groups), 1)
        )

    def visits(self, users: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-user thresholds and probe masks. Users with under ``n`` unseen head items probe every group."""
        user_factors = to_matrix(users["factors"])
        scores = self.head.scores(users)
        scores[seen_item_indices(users, self.head.item_ids)] = EXCLUDED_SCORE
        thresholds = nth_highest_score(scores, n)
        bounds = user_factors @ self.index.means.T + self.reach * np.sqrt(
            user_factors**2 @ self.index.variances.T
        )
        return thresholds, np.column_stack(
            [
                np.ones(len(users), bool),
                bounds + 10.0**-SCORE_DECIMALS >= thresholds[:, None],
            ]
        )

    def candidates(self, users: pa.RecordBatch, n: int) -> Candidates:
        user_factors, (thresholds, probe_mask), group_candidates = (
            to_matrix(users["factors"]),
            self.visits(users, n),
            [],
        )
        seen_rows, seen_columns = seen_item_indices(users, self.item_ids)
        for group, seen in enumerate(
            _group_member_indices(self.group_of[seen_columns], len(self.groups))
        ):
            user_indices = np.flatnonzero(probe_mask[:, group])
            item_indices = self.groups[group]
            scores = user_factors[user_indices] @ self.factors[item_indices].T
            seen = seen[probe_mask[seen_rows[seen], group]]
            scores[
                np.searchsorted(user_indices, seen_rows[seen]),
                np.searchsorted(item_indices, seen_columns[seen]),
            ] = EXCLUDED_SCORE
            rows, columns, values = select_candidates(
                scores,
                np.maximum(thresholds[user_indices], nth_highest_score(scores, n)),
            )
            group_candidates.append((user_indices[rows], item_indices[columns], values))
        return Candidates(*map(np.concatenate, zip(*group_candidates)))


def _group_member_indices(labels: np.ndarray, n_groups: int) -> list[np.ndarray]:
    """Return the indices of each group's members in ascending order."""
    return np.split(
        np.argsort(labels, kind="stable"),
        np.cumsum(np.bincount(labels, minlength=n_groups))[:-1],
    )


def _nearest_centroids(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    chunks = np.array_split(
        vectors, math.ceil(len(vectors) * len(centres) / CHUNK_CELLS)
    )
    return np.concatenate(
        [
            (chunk @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
            for chunk in chunks
        ]
    )


def _compute_cluster_moments(
    batches: Iterable[pa.RecordBatch], centres: np.ndarray
) -> np.ndarray:
    """Compute the count, sum and sum of squares, per factor, of the vectors assigned to each centroid."""
    moments = np.zeros((3, *centres.shape))
    for batch in filter(len, batches):
        vectors = to_matrix(batch["factors"])
        labels = _nearest_centroids(vectors, centres)
        for power, moment in enumerate(moments):
            np.add.at(moment, labels, vectors**power)
    return moments
