"""User segmentation: scoring strategy routing, and personas for manual slate review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.functions.clock import timestamp_literal
from slatemill.operators.features import with_category
from slatemill.operators.rules import get_suppressed_users
from slatemill.settings import Settings

COLLABORATIVE = "collaborative"
COLD_START_BLEND = "cold_start_blend"
COLD_START_POPULARITY = "cold_start_popularity"

# SQL predicate for each persona; a user may match several or none.
PERSONAS = {
    "cold_start": "n_pairs = 0",
    "power": "n_pairs >= 50 AND n_categories >= 5",
    "niche": "n_pairs >= 5 AND 10 * largest_category >= 9 * n_pairs",
    "shift": "largest_new_category >= 3 AND n_older > 0",
}


def route_users(
    histories: DataFrame,
    profiles: DataFrame,
    suppressions: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Assign a scoring ``strategy`` and an ``eligible`` flag to every user with training history or a profile."""
    suppressed = get_suppressed_users(
        suppressions, timestamp_literal(settings.run_time)
    ).selectExpr("*", "true AS barred")
    strategy_expr = (
        f"CASE WHEN n_history IS NULL THEN '{COLD_START_POPULARITY}' "
        f"WHEN n_history < {settings.cold_start_min} THEN '{COLD_START_BLEND}' ELSE '{COLLABORATIVE}' END"
    )
    return (
        histories.join(profiles.select("user_id"), "user_id", "full")
        .join(suppressed, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(n_history, 0) AS n_history",
            "n_history IS NOT NULL AS known_user",
            f"{strategy_expr} AS strategy",
            "preferred_category",
            "barred IS NULL AS eligible",
        )
    )


def assign_personas(
    pairs: DataFrame, programs: DataFrame, profiles: DataFrame, cutoff_ts: int
) -> DataFrame:
    """Return one row per user and persona. A category is new to a user if none of its pairs predate ``cutoff_ts``."""
    per_user = (
        with_category(pairs, programs)
        .repartition("user_id")
        .groupBy("user_id", "category")
        .agg(expr("count(*) AS n"), expr(f"count_if(event_ts < {cutoff_ts}) AS older"))
        .groupBy("user_id")
        .agg(
            expr("sum(n) AS n_pairs"),
            expr("count(*) AS n_categories"),
            expr("max(n) AS largest_category"),
            expr("max(IF(older = 0, n, 0)) AS largest_new_category"),
            expr("sum(older) AS n_older"),
        )
    )
    persona_exprs = ", ".join(
        f"IF({predicate}, '{name}', NULL)" for name, predicate in PERSONAS.items()
    )
    return (
        per_user.join(profiles.select("user_id"), "user_id", "full")
        .fillna(0, ["n_pairs", "n_categories"])
        .selectExpr(
            "user_id",
            f"explode(array({persona_exprs})) AS persona",
            "n_pairs",
            "n_categories",
        )
        .filter("persona IS NOT NULL")
    )
