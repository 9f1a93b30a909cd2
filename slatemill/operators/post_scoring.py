"""Quality checks that a scored batch must pass before it is published."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.functions.numeric import double_literal
from slatemill.functions.text import last_path_segment
from slatemill.operators.joins import lookup_join
from slatemill.operators.quality import BLOCK, WARN
from slatemill.settings import Settings
from slatemill.sources.tables import records_to_dataframe


def build_batch_reports(
    slates: DataFrame,
    programs: DataFrame,
    n_eligible_users: int,
    settings: Settings,
    expected_batches: Sequence[str] = (),
) -> DataFrame:
    """Return one row per batch with its counts, five ``checks``, blocking ``failed_checks`` and ``batch_passed``.

    Row counts include duplicates. Batches in ``expected_batches`` are validated even if they have no rows.
    """
    joined = lookup_join(
        slates, programs.selectExpr("item_id", "true AS is_listed"), ["item_id"], "left"
    )
    per_user = joined.groupBy("user_id", "batch_id").agg(
        expr("count(*) AS n"),
        expr("count_if(is_listed IS NULL) AS unlisted"),
        expr("collect_set(item_id) AS items"),
        expr("max(model_path) AS model_path"),
    )
    placeholder_rows = records_to_dataframe(
        slates.sparkSession,
        [{"batch_id": batch_id} for batch_id in expected_batches],
        "batch_id STRING",
    )
    # Compute slate and item metrics in one pass: explode each slate and count its metrics only on the first item.
    slate_metrics = {
        "n_users": "1",
        "n_rows": "n",
        "n_unlisted": "unlisted",
        "n_repeats": "n - n_distinct",
        "n_short": f"int(n < {settings.top_n})",
    }
    batch_totals = (
        per_user.selectExpr("*", "size(items) AS n_distinct")
        .selectExpr("*", "posexplode_outer(items) AS (place, item_id)")
        .groupBy("batch_id", "model_path", "item_id")
        .agg(
            *[
                expr(f"sum(IF(place > 0, 0, {metric_expr})) AS {name}")
                for name, metric_expr in slate_metrics.items()
            ]
        )
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            expr(f"{last_path_segment('max(model_path)')} AS model_version"),
            expr("count(DISTINCT item_id) AS n_items"),
            *[expr(f"coalesce(sum({name}), 0) AS {name}") for name in slate_metrics],
        )
    )

    coverage_condition = f"n_items / greatest(n_programs, 1) >= {double_literal(settings.min_catalogue_coverage)}"
    checks = [
        _check_result_expr("slate_completeness", WARN, "n_short", "true"),
        _check_result_expr(
            "scoring_completeness", BLOCK, "n_users", f"n_users >= {n_eligible_users}"
        ),
        _check_result_expr(
            "recommendation_reference_integrity", BLOCK, "n_unlisted", "n_unlisted = 0"
        ),
        _check_result_expr(
            "no_duplicate_items_in_slate", BLOCK, "n_repeats", "n_repeats = 0"
        ),
        _check_result_expr(
            "catalogue_coverage_floor", WARN, "n_items", coverage_condition
        ),
    ]
    return (
        batch_totals.withColumn("n_programs", programs.selectExpr("count(*)").scalar())
        .selectExpr(
            "batch_id",
            "model_version",
            "n_users",
            "n_rows",
            f"array({', '.join(checks)}) AS checks",
        )
        .selectExpr(
            "*",
            f"filter(checks, c -> c.severity = '{BLOCK}' AND NOT c.passed).check_name failed_checks",
        )
        .selectExpr("*", "size(failed_checks) = 0 AS batch_passed")
    )


def _check_result_expr(
    name: str, severity: str, observed_expr: str, passed_expr: str
) -> str:
    return f"struct('{name}' AS check_name, '{severity}' AS severity, {observed_expr} n_observed, {passed_expr} passed)"
