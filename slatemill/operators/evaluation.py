"""Offline ranking evaluation of one or more models.

Slates have one row per ``model`` label and user, so any number of models can be evaluated in a single pass.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.functions import ranking
from slatemill.functions.arrays import (
    from_ragged,
    row_indices_to_offsets,
    offsets_to_row_indices,
    to_ragged,
)
from slatemill.functions.numeric import double_literal, round_half_up
from slatemill.models.distributed import ManagedBroadcast
from slatemill.operators.joins import can_broadcast, lookup_join
from slatemill.operators.training_set import TrainingSet
from slatemill.settings import Settings
from slatemill.sources.scratch import materialize

# Users whose history length is at or below this quantile of all evaluated users form the cold slice.
COLD_QUANTILE = 0.25
OVERALL_COLUMNS = ["n_eval_users", "precision", "recall", "map", "ndcg"]
COLD_COLUMNS = [
    "cold_threshold",
    "n_cold_users",
    "cold_precision",
    "cold_recall",
    "cold_ndcg",
]


def judge(slates: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Evaluate each slate against its ground truth: the user's ``held_out`` items that are in ``items``.

    Returns ``n_history``, ``n_truth``, ``hit_ranks``, the top ``k`` items (``shown``) and their ``diversity``,
    the share of item pairs that differ in category. Users without ground truth are dropped.

    If the catalogue can be broadcast, slates are evaluated without a shuffle; otherwise they are exploded,
    joined to it and regrouped.
    """
    eval_slates = slates.filter("size(held_out) > 0")
    catalogue = items.select("item_id", "category")
    evaluated = (
        _evaluate_with_arrow if can_broadcast(catalogue) else _evaluate_with_join
    )(eval_slates, catalogue, k)
    return evaluated.filter("n_truth > 0")


def _evaluate_with_arrow(slates: DataFrame, catalogue: DataFrame, k: int) -> DataFrame:
    items = catalogue.toArrow()
    keys = ["user_id", "model", "n_history"]
    # Category codes start at 1. Items missing from the catalogue get index -1, which selects the appended 0.
    encoded = (
        pc.index_in(items["category"], items["category"].unique().drop_null())
        .fill_null(-1)
        .to_numpy()
        + 1
    )
    catalogue_bc = ManagedBroadcast(
        slates.sparkSession, (items["item_id"].combine_chunks(), np.append(encoded, 0))
    )

    def evaluate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, category_codes = catalogue_bc.load()

        def get_rows_and_category_codes(
            item_lists: pa.ListArray,
        ) -> tuple[np.ndarray, np.ndarray]:
            item_indices = (
                pc.index_in(item_lists.flatten(), item_ids).fill_null(-1).to_numpy()
            )
            return (
                offsets_to_row_indices(item_lists.offsets.to_numpy()),
                category_codes[item_indices],
            )

        for batch in batches:
            batch = batch.filter(batch["shown"].is_valid())
            rows, codes = get_rows_and_category_codes(batch["held_out"])
            n_truth = np.bincount(rows[codes > 0], minlength=len(batch))
            rows, codes = get_rows_and_category_codes(batch["hits"])
            hit_ranks = from_ragged(
                row_indices_to_offsets(rows[codes > 0], len(batch)),
                to_ragged(batch["ranks"])[1][codes > 0],
            )
            rows, codes = get_rows_and_category_codes(batch["shown"])
            n_shown = np.bincount(rows, minlength=len(batch))
            group_ids, sizes = np.unique(
                rows * len(category_codes) + codes, return_counts=True
            )
            n_dissimilar_pairs = n_shown**2 - np.bincount(
                group_ids // len(category_codes), sizes**2, len(batch)
            )
            diversity = n_dissimilar_pairs / np.maximum(n_shown * (n_shown - 1), 1)
            results = {
                "n_truth": n_truth,
                "hit_ranks": hit_ranks,
                "shown": batch["shown"],
                "diversity": diversity,
            }
            yield pa.record_batch({**{key: batch[key] for key in keys}, **results})

    inputs = slates.selectExpr(
        *keys,
        "array_distinct(held_out) AS held_out",
        "array_intersect(slate, held_out) AS hits",
        f"{ranking.hit_ranks('slate', 'held_out')} AS ranks",
        f"array_distinct(slice(slate, 1, {k})) AS shown",
    )
    output_template = inputs.selectExpr(
        *keys, "0L AS n_truth", "ranks AS hit_ranks", "shown", "0D AS diversity"
    )
    return inputs.mapInArrow(evaluate_batches, output_template.schema)


def _evaluate_with_join(slates: DataFrame, catalogue: DataFrame, k: int) -> DataFrame:
    item_struct = "struct(i AS item_id, array_contains(held_out, i) AS is_held_out, array_position(slate, i) AS place)"
    explode_expr = f"inline_outer(transform(array_union(held_out, slice(slate, 1, {k})), i -> {item_struct}))"
    exploded = slates.selectExpr("model", "user_id", "n_history", explode_expr)
    is_relevant = "is_held_out AND category IS NOT NULL"
    is_shown = f"place BETWEEN 1 AND {k}"
    evaluated = (
        lookup_join(exploded, catalogue, ["item_id"], "left")
        .groupBy("user_id", "model", "n_history")
        .agg(
            expr(f"count_if({is_relevant}) AS n_truth"),
            expr(
                f"sort_array(collect_list(IF({is_relevant} AND place > 0, place, NULL))) AS hit_ranks"
            ),
            expr(f"collect_list(IF({is_shown}, item_id, NULL)) AS shown"),
            expr(f"collect_list(IF({is_shown}, xxhash64(category), NULL)) AS kinds"),
        )
    )
    n_dissimilar_pairs = (
        "aggregate(kinds, 0, (total, kind) -> total + size(array_remove(kinds, kind)))"
    )
    diversity_expr = f"coalesce(try_divide({n_dissimilar_pairs}, size(kinds) * (size(kinds) - 1)), 0D)"
    return evaluated.withColumn("diversity", expr(diversity_expr)).drop("kinds")


def compute_user_metrics(evaluated: DataFrame, k: int) -> DataFrame:
    """Compute hits, precision, recall, average precision and NDCG at ``k`` for each evaluated slate."""
    return evaluated.selectExpr(
        "user_id",
        "n_truth",
        f"{ranking.n_hits(k)} AS n_hits",
        f"{ranking.precision(k)} AS precision",
        f"{ranking.recall(k)} AS recall",
        f"{ranking.average_precision(k)} AS average_precision",
        f"{ranking.ndcg(k)} AS ndcg",
    )


def compute_ranking_metrics(evaluated: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Compute mean metrics per model and k, for all evaluated users and for the cold slice.

    Users are first aggregated by history length. The slice's threshold is then an exact quantile of that
    small histogram, and both sets of means are computed from it.
    """
    metrics = ranking.per_user_metrics("k")
    histogram = (
        evaluated.selectExpr("*", f"explode(array({', '.join(map(str, ks))})) AS k")
        .groupBy("model", "k", "n_history")
        .agg(
            expr("count(*) AS n_users"),
            *[expr(f"sum({sql}) AS {name}") for name, sql in metrics.items()],
        )
    )
    threshold_expr = f"percentile(n_history, {double_literal(COLD_QUANTILE)}, n_users) OVER (PARTITION BY model, k)"
    cold_filter = "FILTER (WHERE n_history <= threshold)"
    means = [
        f"{round_half_up(f'sum({name}) / sum(n_users)')} AS {name}" for name in metrics
    ]
    cold_means = [
        f"{round_half_up(f'sum({name}) {cold_filter} / sum(n_users) {cold_filter}')} AS cold_{name}"
        for name in ("precision", "recall", "ndcg")
    ]
    return (
        histogram.selectExpr("*", f"{threshold_expr} AS threshold")
        .groupBy("model", "k")
        .agg(
            expr("sum(n_users) AS n_eval_users"),
            *map(expr, means),
            expr("max(threshold) AS cold_threshold"),
            expr(f"sum(n_users) {cold_filter} AS n_cold_users"),
            *map(expr, cold_means),
        )
    )


def variety(evaluated: DataFrame, n_items: int) -> DataFrame:
    """Compute each model's distinct recommended item count, coverage of all ``n_items``, and mean diversity."""
    exploded = evaluated.selectExpr(
        "model", "diversity", "posexplode_outer(shown) AS (place, item_id)"
    )
    return exploded.groupBy("model").agg(
        expr("count(DISTINCT item_id) AS n_recommended"),
        expr(
            f"{round_half_up(f'count(DISTINCT item_id) / {max(n_items, 1)}')} AS coverage"
        ),
        expr(f"{round_half_up('avg(IF(place > 0, NULL, diversity))')} AS diversity"),
    )


def compute_all_metrics(
    slates: DataFrame, training: TrainingSet, settings: Settings
) -> DataFrame:
    """Compute all metrics per model and k. Coverage, diversity and cold slice metrics are for ``settings.k`` only."""
    evaluated = materialize(
        judge(training.with_holdout(slates), training.items, settings.k)
    )
    metrics = compute_ranking_metrics(evaluated, settings.evaluated_ks).join(
        variety(evaluated, training.n_items), "model"
    )
    primary_k_cols = ["coverage", "diversity", *COLD_COLUMNS]
    return metrics.selectExpr(
        "model",
        "k",
        *OVERALL_COLUMNS,
        *[f"IF(k = {settings.k}, {name}, NULL) AS {name}" for name in primary_k_cols],
    )


def compute_metrics_by_slice(
    user_metrics: DataFrame, profiles: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute mean metrics per value of each profile column in ``dimensions``, and the ratio to overall NDCG."""
    stack_args = ", ".join(
        f"'{name}', coalesce({name}, 'unknown')" for name in dimensions
    )
    slices = (
        user_metrics.join(profiles, "user_id", "left")
        .selectExpr(
            "*", f"stack({len(dimensions)}, {stack_args}) AS (dimension, slice_value)"
        )
        .groupBy("dimension", "slice_value")
        .agg(
            expr("count(*) AS n_users"),
            *[
                expr(f"avg({name}) AS {name}")
                for name in ("precision", "recall", "ndcg")
            ],
        )
    )
    dimension_window = "OVER (PARTITION BY dimension)"
    overall_ndcg = (
        f"sum(ndcg * n_users) {dimension_window} / sum(n_users) {dimension_window}"
    )
    return slices.selectExpr("*", f"try_divide(ndcg, {overall_ndcg}) AS ndcg_ratio")
