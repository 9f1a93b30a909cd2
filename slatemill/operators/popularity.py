"""Recency-weighted item popularity, and slate generation from rankings shared by many users.

Users are never cross joined with the catalogue. For a user who has seen h programs, the top n unseen programs
are within the first n + h of a ranking, so only the top of each ranking is built and then sliced per user.
The depth of this shared ranking is capped; the few users with longer histories are joined to per-user rankings.

Slates are stored as one row per user, with ``slate`` holding item ids in rank order, until
:func:`build_slate_rows` explodes them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from slatemill.functions.numeric import double_literal, round_half_up, stable_sum
from slatemill.limits import HEAD_HISTORY
from slatemill.operators.features import with_category
from slatemill.operators.joins import lookup_join
from slatemill.operators.running import with_row_index
from slatemill.sources.files import Document
from slatemill.sources.scratch import materialize, materialize_with_metrics

# The blend score weights popularity and affinity equally. Affinity is 1 for the user's preferred category.
BLEND_SCORE_EXPR = (
    "IF(category = preferred_category, preferred_score, 0.5D * popularity)"
)
EMPTY_ITEMS_EXPR = "CAST(array() AS ARRAY<BIGINT>)"
_SCALING_EXPRS = (
    "coalesce(max(confidence_sum), 1D) AS top_sum",
    "IF(min(category) < max(category), 1D, 0D) AS affinity",
)


def compute_item_popularity(
    matrix: DataFrame, programs: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return each item's ``category``, ``confidence_sum``, ``popularity`` (max-normalized) and ``preferred_score``.

    ``preferred_score`` is the item's blend score for users who prefer its category. If all items share one
    category, affinity carries no signal and is set to 0. Each ``within`` group is treated as a separate matrix.
    """
    if not within:
        return compute_popularity_with_totals(matrix, programs)[0]
    item_sums = materialize(_sum_confidence_by_item(matrix, programs, within))
    scaling_factors = item_sums.groupBy(*within).agg(*map(expr, _SCALING_EXPRS))
    return _normalize_popularity(
        lookup_join(item_sums, scaling_factors, within), "top_sum", "affinity", within
    )


def compute_popularity_with_totals(
    matrix: DataFrame,
    programs: DataFrame,
    item_aggs: Sequence[str] = (),
    total_aggs: Sequence[str] = (),
) -> tuple[DataFrame, Document]:
    """Compute item popularity for one matrix and, in the same pass, ``total_aggs`` over the ``item_aggs`` results."""
    item_sums, metrics = materialize_with_metrics(
        _sum_confidence_by_item(matrix, programs, (), *item_aggs),
        *_SCALING_EXPRS,
        *total_aggs,
    )
    return (
        _normalize_popularity(
            item_sums,
            double_literal(metrics.pop("top_sum")),
            double_literal(metrics.pop("affinity")),
        ),
        metrics,
    )


def _sum_confidence_by_item(
    matrix: DataFrame, programs: DataFrame, within: Sequence[str], *extra_aggs: str
) -> DataFrame:
    agg_exprs = map(
        expr, (f"{stable_sum('confidence')} AS confidence_sum", *extra_aggs)
    )
    return with_category(matrix.groupBy(*within, "item_id").agg(*agg_exprs), programs)


def _normalize_popularity(
    item_sums: DataFrame,
    max_sum_expr: str,
    affinity_expr: str,
    within: Sequence[str] = (),
) -> DataFrame:
    return item_sums.selectExpr(
        *within,
        "item_id",
        "category",
        "confidence_sum",
        f"confidence_sum / {max_sum_expr} AS popularity",
        f"0.5D * (confidence_sum / {max_sum_expr}) + 0.5D * {affinity_expr} AS preferred_score",
    )


def with_popularity_rank(items: DataFrame) -> DataFrame:
    """Add a 1-based ``popularity_rank``, ordered by descending popularity with ties broken by item id."""
    indexed = with_row_index(items, [desc("popularity"), "item_id"], "position")
    return indexed.selectExpr(
        *items.columns, "CAST(position + 1 AS INT) AS popularity_rank"
    )


def get_top_item_ids(items: DataFrame, depth: int) -> Column:
    """Return a scalar subquery with the ids of the ``depth`` most popular items, in rank order."""
    top_items = items.orderBy(desc("popularity"), "item_id").limit(depth)
    return top_items.selectExpr(f"{_sorted_items_expr('popularity')}.item_id").scalar()


def collect_top_items(
    items: DataFrame, score_col: str, depth: int, within: Sequence[str]
) -> DataFrame:
    """Collect the top ``depth`` items of each ``within`` group into ``head``, as structs of negated score and id."""
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(within)} ORDER BY {score_col} DESC, item_id)"
    top_items = items.selectExpr("*", f"{rank_expr} AS position").filter(
        f"position <= {depth}"
    )
    return top_items.groupBy(*within).agg(
        expr(f"{_sorted_items_expr(score_col)} AS head")
    )


def with_popular_slate(
    users: DataFrame,
    items: DataFrame,
    n: int,
    longest_history: int,
    name: str = "slate",
) -> DataFrame:
    """Add each user's ``n`` most popular items not in ``seen``, which holds at most ``longest_history`` items."""
    ranked = _with_ranking(
        users, items, "popularity", (), n, longest_history, "overall"
    )
    return ranked.selectExpr(
        *users.columns, f"{_first_unseen_expr(n, 'overall')} AS {name}"
    )


def with_blend_slate(
    users: DataFrame,
    items: DataFrame,
    n: int,
    longest_history: int,
    name: str = "slate",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each user's top ``n`` items by blend score, excluding those in ``seen``.

    Affinity always outweighs popularity, so items in the preferred category rank ahead of all others.
    """
    category_items = items.withColumnRenamed("category", "preferred_category")
    category_keys = [*within, "preferred_category"]
    ranked = _with_ranking(
        users,
        category_items,
        "preferred_score",
        category_keys,
        n,
        longest_history,
        "preferred",
    )
    ranked = _with_ranking(
        ranked, items, "popularity", within, n, longest_history, "overall"
    )
    slate_expr = _first_unseen_expr(
        n, f"coalesce(preferred, {EMPTY_ITEMS_EXPR})", "overall"
    )
    return ranked.selectExpr(*users.columns, f"{slate_expr} AS {name}")


def explode_slates(slates: DataFrame) -> DataFrame:
    """Explode ``slate`` into one row per item, adding ``item_id`` and a 1-based ``slate_rank``."""
    # An inner explode would make the optimizer recompute every slate just to filter out empty ones.
    exploded = slates.selectExpr("*", "posexplode_outer(slate) AS (position, item_id)")
    return (
        exploded.filter("item_id IS NOT NULL")
        .selectExpr("*", "position + 1 AS slate_rank")
        .drop("position")
    )


def build_slate_rows(
    slates: DataFrame, items: DataFrame, score_expr: str, *extra_exprs: str
) -> DataFrame:
    """Explode slates into rows of user, rank, item, rounded score, category and ``extra_exprs``.

    ``score_expr`` and ``extra_exprs`` may reference columns of both ``slates`` and ``items``.
    """
    return lookup_join(explode_slates(slates), items, ["item_id"]).selectExpr(
        "user_id",
        "slate_rank",
        "item_id",
        f"{round_half_up(score_expr)} AS score",
        "category",
        *extra_exprs,
    )


def _with_ranking(
    users: DataFrame,
    items: DataFrame,
    score_col: str,
    within: Sequence[str],
    n: int,
    longest_history: int,
    name: str,
) -> DataFrame:
    """Add array column ``name`` with the top ``n + size(seen)`` items by ``score_col`` in the user's ``within`` group."""
    history_limit = min(longest_history, HEAD_HISTORY.of(users.sparkSession))
    # Join the per-user rankings before adding the shared ranking, to avoid shuffling a copy of it for every user.
    ranked = users
    ranking_expr = f"slice({name}, 1, {n} + size(seen))"
    if history_limit < longest_history:
        ranked = users.join(
            _build_per_user_rankings(users, items, score_col, within, n, history_limit),
            ["user_id", *within],
            "left",
        )
        ranking_expr = f"coalesce(own, {ranking_expr})"
    if within:
        group_rankings = collect_top_items(
            items, score_col, n + history_limit, within
        ).selectExpr(*within, f"head.item_id AS {name}")
        ranked = lookup_join(ranked, group_rankings, within, "left")
    else:
        ranked = ranked.withColumn(name, get_top_item_ids(items, n + history_limit))
    return ranked.selectExpr(*users.columns, f"{ranking_expr} AS {name}")


def _build_per_user_rankings(
    users: DataFrame,
    items: DataFrame,
    score_col: str,
    within: Sequence[str],
    n: int,
    history_limit: int,
) -> DataFrame:
    """Collect the top ``n + size(seen)`` items into ``own`` for each user whose history exceeds ``history_limit``."""
    indexed_items = with_row_index(
        items.select(*within, score_col, "item_id"),
        [*within, desc(score_col), "item_id"],
        "place",
    )
    heavy_users = users.filter(f"size(seen) > {history_limit}").selectExpr(
        "user_id", *within, f"{n} + size(seen) AS depth"
    )
    if within:
        heavy_users = lookup_join(
            heavy_users,
            materialize(
                indexed_items.groupBy(*within).agg(expr("min(place) AS first"))
            ),
            within,
        )
    offset_expr = "first" if within else "0L"
    user_positions = heavy_users.selectExpr(
        "user_id",
        *within,
        f"explode(sequence({offset_expr}, {offset_expr} + depth - 1)) AS place",
    )
    items_by_user = lookup_join(
        user_positions, indexed_items, [*within, "place"]
    ).groupBy("user_id", *within)
    return materialize(
        items_by_user.agg(expr(f"{_sorted_items_expr(score_col)}.item_id AS own"))
    )


def _sorted_items_expr(score_col: str) -> str:
    return f"sort_array(collect_list(struct(-{score_col} AS negated_score, item_id)))"


def _first_unseen_expr(n: int, *ranking_exprs: str) -> str:
    """Return SQL for the first ``n`` distinct items of the concatenated rankings that are not in ``seen``."""
    return f"slice(array_except(concat({', '.join(ranking_exprs)}), seen), 1, {n})"
