"""Retraining triggers based on schedule, catalogue changes, data drift and online quality."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.functions.clock import SECONDS_PER_DAY, seconds_to_utc_day
from slatemill.monitoring.drift import DRIFT_THRESHOLD, compute_psi
from slatemill.monitoring.outcomes import HORIZON_DAYS, compute_online_metrics
from slatemill.operators.catalogue import (
    ATTRIBUTES,
    apply_changes,
    extract_to_change_records,
    get_listed_programs,
)
from slatemill.operators.features import with_category
from slatemill.settings import Settings
from slatemill.sources.tables import records_to_dataframe

# The value at which each trigger fires, as days, a share of the catalogue, a PSI or a relative NDCG drop.
THRESHOLDS = {
    "schedule": 7.0,
    "catalogue_update": 0.1,
    "season_launch": 0.1,
    "rating_drift": DRIFT_THRESHOLD,
    "category_drift": DRIFT_THRESHOLD,
    "quality_drop": 0.2,
}
# A quality drop must persist for this many batches to trigger retraining.
SUSTAINED_BATCHES = 2


def get_last_training_ts(registry: DataFrame, settings: Settings) -> int:
    """Return when the latest model version in the run's environment was first registered, or 0 if there is none."""
    versions = registry.filter(registry.env == settings.env).groupBy("model_version")
    first_registered = versions.agg(expr("unix_seconds(min(created_at)) AS ts"))
    return first_registered.selectExpr("coalesce(max(ts), 0)").first()[0]


def compute_catalogue_turnover(
    programs: DataFrame, changes: DataFrame, since_ts: int, now_ts: int
) -> DataFrame:
    """Compare the catalogue as of ``now_ts`` with the snapshot just before ``since_ts``, ignoring later changes.

    ``catalogue_update`` is the share of programs in either snapshot that were added, removed or updated.
    ``season_launch`` is the share of current programs that have opened since ``since_ts``.
    """

    def build_snapshot(condition: str, alias: str) -> DataFrame:
        records = apply_changes(
            extract_to_change_records(programs), changes.filter(condition)
        )
        return get_listed_programs(records).selectExpr(
            "item_id", f"struct({', '.join(ATTRIBUTES)}) AS {alias}"
        )

    previous = build_snapshot(f"changed_at < timestamp_seconds({since_ts})", "before")
    current = build_snapshot(f"changed_at <= timestamp_seconds({now_ts})", "today")
    start_day = seconds_to_utc_day(f"{since_ts}L")
    end_day = seconds_to_utc_day(f"{now_ts}L")
    n_opened = (
        f"count_if(today.valid_from > {start_day} AND today.valid_from <= {end_day})"
    )
    return previous.join(current, "item_id", "full").selectExpr(
        "avg(IF(before <=> today, 0, 1)) AS catalogue_update",
        f"try_divide({n_opened}, count(today)) AS season_launch",
    )


def quality_drop(
    served: DataFrame, interactions: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the relative drop in online NDCG from the mean of earlier batches to the best of the latest batches.

    Only batches whose full feedback horizon has elapsed are evaluated. The result is null if there are too few.
    """
    batch_times = served.groupBy("batch_id").agg(
        expr("max(generated_at) AS generated_at")
    )
    mature = batch_times.filter(
        f"generated_at <= timestamp_seconds({settings.run_ts - HORIZON_DAYS * SECONDS_PER_DAY})"
    )
    metrics = (
        compute_online_metrics(served, interactions, settings.k)
        .filter("ndcg IS NOT NULL")
        .join(mature, "batch_id")
    )
    ndcg_newest_first = (
        "sort_array(collect_list(struct(generated_at, batch_id, ndcg)), false).ndcg"
    )
    ndcg_split = metrics.selectExpr(
        f"array_max(slice({ndcg_newest_first}, 1, {SUSTAINED_BATCHES})) AS latest",
        f"slice({ndcg_newest_first}, {SUSTAINED_BATCHES + 1}, int(count(*))) AS earlier",
    )
    baseline_ndcg = "try_divide(aggregate(earlier, 0D, (total, ndcg) -> total + ndcg), size(earlier))"
    return ndcg_split.selectExpr(
        f"1 - try_divide(latest, {baseline_ndcg}) AS quality_drop"
    )


def evaluate_retraining_triggers(
    trained_ts: int,
    interactions: DataFrame,
    programs: DataFrame,
    changes: DataFrame,
    served: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return one row per trigger with the value ``observed`` since the last training and whether it ``fired``."""
    schedule = f"{settings.run_ts - trained_ts} / {SECONDS_PER_DAY} AS schedule"
    turnover = compute_catalogue_turnover(
        programs, changes, trained_ts, settings.run_ts
    ).selectExpr("*", schedule)
    events = with_category(interactions, programs).selectExpr(
        "*", f"nullif(event_ts >= {trained_ts}, false) AS is_recent"
    )
    drift = compute_psi(events, ["rating", "category"], "is_recent").selectExpr(
        "feature || '_drift'", "psi"
    )
    ndcg_drop = quality_drop(served, interactions, settings).selectExpr(
        "'quality_drop'", "quality_drop"
    )
    observed = (
        turnover.unpivot([], None, "trigger_name", "observed")
        .union(drift)
        .union(ndcg_drop)
    )

    thresholds = [
        {"trigger_name": name, "threshold": value} for name, value in THRESHOLDS.items()
    ]
    return (
        records_to_dataframe(
            interactions.sparkSession,
            thresholds,
            "trigger_name STRING, threshold DOUBLE",
        )
        .join(observed, "trigger_name", "left")
        .selectExpr("*", "(observed >= threshold) IS TRUE AS fired")
    )
