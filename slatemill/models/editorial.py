"""Fallback slate for cold-start users that ranks editorial picks above popular items."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from slatemill.functions.clock import timestamp_literal, utc_day
from slatemill.functions.numeric import round_half_up
from slatemill.operators.audience import COLD_START_POPULARITY
from slatemill.operators.rules import is_active_expr, is_available_expr
from slatemill.settings import Settings


def curated_slates(
    users: DataFrame,
    picks: DataFrame,
    items: DataFrame,
    programs: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build one slate for all ``users``: active picks, even if absent from training, then the most popular ``items``.

    Only programs available at run time are eligible. The slate is computed once to avoid a user-catalogue join.
    """
    run_time_expr = timestamp_literal(settings.run_time)
    active_picks = (
        picks.filter(is_active_expr(run_time_expr))
        .groupBy("item_id")
        .agg(expr("min(pick_rank) AS pick_rank"))
    )
    candidates = (
        programs.filter(is_available_expr(utc_day(run_time_expr)))
        .join(active_picks, "item_id", "left")
        .join(items.select("item_id", "popularity"), "item_id", "left")
        .filter("pick_rank IS NOT NULL OR popularity IS NOT NULL")
        .withColumn("behind", expr("IF(pick_rank IS NULL, -popularity, 0D)"))
    )
    strategy_expr = (
        f"IF(pick_rank IS NULL, '{COLD_START_POPULARITY}', 'editorial') AS strategy"
    )
    entry_expr = f"struct(item_id, {round_half_up('coalesce(popularity, 0D)')} AS score, category, {strategy_expr}) AS entry"
    top_items = candidates.orderBy(
        asc_nulls_last("pick_rank"), "behind", "item_id"
    ).limit(settings.top_n)
    slate = top_items.selectExpr(
        f"sort_array(collect_list(struct(pick_rank IS NULL, pick_rank, behind, {entry_expr}))).entry"
    )
    entries = users.withColumn("slate", slate.scalar()).selectExpr(
        "user_id", "posexplode(slate) AS (place, entry)"
    )
    return entries.selectExpr("user_id", "place + 1 AS slate_rank", "entry.*")
