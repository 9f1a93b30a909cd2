"""Profiling of the raw interaction log: size, sparsity and long tail. Only rows with a null user id are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.functions.numeric import round_half_up
from slatemill.sources.tables import records_to_dataframe

COLD_USER_MAX_ROWS = 2
# The relative rank error of the quantile sketch is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000

_USER_ROW_COUNT_EXPR = "IF(is_user, n_with_item, NULL)"
_ITEM_ROW_COUNT_EXPR = "IF(is_user, NULL, n_with_item)"
_SIZE_EXPRS = (
    "count_if(is_user) AS n_users",
    "count_if(NOT is_user) AS n_items",
    "coalesce(sum(IF(is_user, n_rows, 0)), 0) AS n_interactions",
)


def compute_exact_profile(interactions: DataFrame, programs: DataFrame) -> DataFrame:
    """Return a single-row profile with exact counts and quantiles.

    An exact percentile keeps one counter per distinct value, and n rows yield at most sqrt(2n)
    distinct row counts, so the aggregation state stays small for any log.
    """
    summary = _count_rows_per_id(interactions).agg(
        *map(expr, _SIZE_EXPRS),
        expr(f"percentile({_USER_ROW_COUNT_EXPR}, 0.5D) AS median_per_user"),
        expr(f"percentile({_ITEM_ROW_COUNT_EXPR}, array(0.5D, 0.95D)) AS per_item"),
        expr(
            f"count_if({_USER_ROW_COUNT_EXPR} <= {COLD_USER_MAX_ROWS}) AS cold_start_users"
        ),
    )
    n_categories = programs.selectExpr("count(DISTINCT category)").scalar()
    density_expr = (
        "coalesce(try_divide(n_interactions, CAST(n_users AS DOUBLE) * n_items), 0D)"
    )
    return summary.withColumn("catalogue_categories", n_categories).selectExpr(
        "n_users",
        "n_items",
        "n_interactions",
        f"{round_half_up(density_expr)} AS matrix_density",
        "median_per_user",
        "per_item[0] AS median_per_item",
        "per_item[1] AS p95_per_item",
        "catalogue_categories",
        "cold_start_users",
    )


def compute_approx_profile(interactions: DataFrame) -> DataFrame:
    """Return one profile row per source system and one overall, using a single scan and approximate quantiles.

    The overall row is rolled up from the per-source counts rather than from the log. Quantiles already require
    a count per id, so user and item counts are exact at no extra cost.
    """
    per_source = _count_rows_per_id(interactions, ["source_system"])
    overall = per_source.groupBy("is_user", "id").agg(
        expr("'all' AS scope"),
        expr("sum(n_rows) AS n_rows"),
        expr("sum(n_with_item) AS n_with_item"),
    )
    per_source = per_source.selectExpr("*", "concat('source:', source_system) AS scope")
    per_scope = overall.unionByName(per_source.drop("source_system"))
    placeholder_row = records_to_dataframe(
        interactions.sparkSession, [{"scope": "all"}], "scope STRING"
    )
    summary = (
        per_scope.unionByName(placeholder_row, allowMissingColumns=True)
        .groupBy("scope")
        .agg(
            *map(expr, _SIZE_EXPRS),
            expr(
                f"approx_percentile({_USER_ROW_COUNT_EXPR}, 0.5D, {SKETCH_ACCURACY}) AS median_per_user"
            ),
            expr(
                f"approx_percentile({_ITEM_ROW_COUNT_EXPR}, array(0.5D, 0.95D), {SKETCH_ACCURACY}) AS per_item"
            ),
        )
    )
    return summary.selectExpr(
        "scope",
        "n_interactions",
        "n_users",
        "n_items",
        "median_per_user",
        "per_item[0] AS median_per_item",
        "per_item[1] AS p95_per_item",
    )


def _count_rows_per_id(
    interactions: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Count rows per user and per item in a single pass over the log."""
    unpivoted = interactions.filter("user_id IS NOT NULL").selectExpr(
        *within, "item_id", "stack(2, true, user_id, false, item_id) AS (is_user, id)"
    )
    return (
        unpivoted.filter("id IS NOT NULL")
        .groupBy(*within, "is_user", "id")
        .agg(expr("count(*) AS n_rows"), expr("count(item_id) AS n_with_item"))
    )
