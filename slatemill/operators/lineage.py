"""Model promotion decisions, and lineage from served batches to the model registry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.functions.numeric import double_literal
from slatemill.functions.text import last_path_segment
from slatemill.settings import Settings
from slatemill.sources.files import Document


def get_latest_entries(registry: DataFrame) -> DataFrame:
    """Return the latest entry for each model version; a version gets a new entry when its approval changes."""
    return (
        registry.groupBy("model_version")
        .agg(expr("max_by(struct(*), entry_no) AS e"))
        .select("e.*")
    )


def replay_promotion_decisions(registry: DataFrame, settings: Settings) -> DataFrame:
    """Replay the promotion gate over each environment's versions, ordered by their latest registry entry.

    A version is promoted if it is approved, meets the metric floor and is no worse than the incumbent. Promoted
    values therefore never decrease, so the incumbent can be computed as a running maximum without recursion.
    """
    metric = settings.promote_metric
    versions = get_latest_entries(registry).selectExpr(
        "*", f"{_metric_expr(metric)} AS value"
    )
    versions = versions.selectExpr(
        "*",
        f"(value >= {double_literal(settings.promote_floor)}) IS TRUE AS meets_floor",
    )
    candidate_expr = "IF(meets_floor AND approval = 'approved', struct(value, entry_no, model_version), NULL)"
    preceding_window = "PARTITION BY env ORDER BY entry_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    decision_expr = """
        CASE WHEN value IS NULL THEN 'no_metric'
             WHEN NOT meets_floor THEN 'below_floor'
             WHEN value < incumbent.value THEN 'below_incumbent'
             WHEN approval IS DISTINCT FROM 'approved' THEN 'not_approved'
             ELSE 'promoted' END
    """
    return (
        versions.selectExpr(
            "*", f"max({candidate_expr}) OVER ({preceding_window}) AS incumbent"
        )
        .withColumn("last_entry_no", registry.selectExpr("max(entry_no)").scalar())
        .selectExpr(
            "entry_no",
            "model_version",
            "env",
            f"value AS {metric}",
            "meets_floor",
            "incumbent.model_version AS incumbent_version",
            f"incumbent.value AS incumbent_{metric}",
            f"{decision_expr} AS decision",
            "entry_no = last_entry_no AS is_latest",
        )
    )


def evaluate_promotion(
    metrics: Document,
    settings: Settings,
    incumbent_value: float | None = None,
    is_approved: bool = True,
) -> Document:
    """Return the promotion decision and its reason for one evaluated model. A rejection does not raise."""
    value = metrics.get(f"{settings.promote_metric}_at_k")
    floor = settings.promote_floor
    if value is None:
        decision = "no_metric"
        reason = "the metric is missing"
    elif value < floor:
        decision = "below_floor"
        reason = f"{value} is below the floor of {floor}"
    elif incumbent_value is not None and value < incumbent_value:
        decision = "below_incumbent"
        reason = f"{value} is below the incumbent's {incumbent_value}"
    elif not is_approved:
        decision = "not_approved"
        reason = "nobody has approved it"
    else:
        decision = "promoted"
        reason = f"{value} clears the floor of {floor} and no incumbent is better"
    metric_details = {"metric": settings.promote_metric, "value": value, "floor": floor}
    return {
        "promote": decision == "promoted",
        "decision": decision,
        **metric_details,
        "reason": reason,
    }


def trace_batch_lineage(served: DataFrame, registry: DataFrame) -> DataFrame:
    """Return user and row counts per batch and model path, with the model's latest registry entry, if any."""
    per_user = served.groupBy("batch_id", "model_path", "user_id").agg(
        expr("count(DISTINCT slate_rank) AS n_rows"),
        expr("min(generated_at) AS generated_at"),
    )
    batches = per_user.groupBy("batch_id", "model_path").agg(
        expr(f"{last_path_segment('model_path')} AS model_version"),
        expr("count(*) AS n_users"),
        expr("sum(n_rows) AS n_rows"),
        expr("min(generated_at) AS first_generated_at"),
    )
    return batches.join(
        get_latest_entries(registry), "model_version", "left"
    ).selectExpr(
        *batches.columns,
        "entry_no IS NOT NULL AS registered",
        "git_sha",
        "data_fingerprint",
        "approval",
        "model_config.n_factors",
        f"{_metric_expr('ndcg')} AS ndcg",
    )


def _metric_expr(metric: str) -> str:
    return f"nanvl(metrics.{metric}_at_k, NULL)"
