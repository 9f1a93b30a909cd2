"""Daily on-call alerts derived from quality gate and monitoring results."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    SECONDS_PER_DAY,
    epoch_seconds,
    utc_day,
)
from slatemill.functions.numeric import double_literal
from slatemill.monitoring.drift import DRIFT_THRESHOLD
from slatemill.operators.running import totals_as_of
from slatemill.operators.sizing import repartition_by_keys
from slatemill.sources.scratch import materialize
from slatemill.sources.zones import Lake, Upsert

# 1 is the most urgent.
SEVERITIES = {
    "freshness_breach": 1,
    "input_blocked": 2,
    "scoring_blocked": 2,
    "service_degraded": 2,
    "data_drift": 2,
    "quality_warning": 3,
}


@dataclass(frozen=True)
class AlertConfig:
    """The monitored UTC date range (inclusive, in ISO format) and the alert thresholds."""

    first_day: str
    last_day: str
    max_age_hours: float = 24
    max_error_share: float = 0.05
    drift_threshold: float = DRIFT_THRESHOLD


def detect_alerts(
    deliveries: DataFrame,
    reports: DataFrame,
    served: DataFrame,
    requests: DataFrame,
    drift: DataFrame,
    config: AlertConfig,
) -> DataFrame:
    """Return one row per monitored day and triggered alert, with the ``observed`` value and the end-of-day live batch.

    ``deliveries``, ``reports`` and ``drift`` hold the check results per daily extract, ``served`` batch and week,
    respectively. A batch's timestamp is the latest ``generated_at`` of its rows.
    """
    batch_times = served.groupBy("batch_id").agg(
        expr("max(generated_at) AS generated_at")
    )
    batches = materialize(reports.join(batch_times, "batch_id"))
    live_batches = materialize(_get_daily_live_batches(batches, config))

    def agg_daily(
        df: DataFrame, day_sql: str, metric_sql: str = "count(*)"
    ) -> DataFrame:
        return df.groupBy(expr(f"{day_sql} AS alarm_day")).agg(
            expr(f"double({metric_sql}) AS observed")
        )

    has_warning = "exists(checks, c -> NOT c.passed OR c.check_name = 'slate_completeness' AND c.n_observed > 0)"
    error_rates = agg_daily(
        get_request_outcomes(requests),
        utc_day("requested_at"),
        "count_if(server_error) / count(*)",
    )
    batch_ages = live_batches.selectExpr("alarm_day", "age_hours AS observed")
    alerts_by_name = {
        "freshness_breach": batch_ages.filter(
            f"observed IS NULL OR observed > {double_literal(config.max_age_hours)}"
        ),
        "input_blocked": agg_daily(deliveries.filter("blocked"), "dt"),
        "scoring_blocked": agg_daily(
            batches.filter("NOT batch_passed"), utc_day("generated_at")
        ),
        "service_degraded": error_rates.filter(
            f"observed > {double_literal(config.max_error_share)}"
        ),
        "data_drift": agg_daily(drift, "week_start", "max(psi)").filter(
            f"observed >= {double_literal(config.drift_threshold)}"
        ),
        "quality_warning": agg_daily(
            batches.filter(f"batch_passed AND {has_warning}"), utc_day("generated_at")
        ),
    }
    alert_dfs = [
        df.selectExpr(
            "alarm_day",
            f"'{name}' AS alarm",
            f"{SEVERITIES[name]} AS severity",
            "observed",
        )
        for name, df in alerts_by_name.items()
    ]
    return reduce(DataFrame.union, alert_dfs).join(
        live_batches.drop("age_hours"), "alarm_day"
    )


def get_request_outcomes(requests: DataFrame) -> DataFrame:
    """Return each request's timestamp and ``server_error`` flag, deduplicating redelivered records."""
    outcomes = requests.select("request_id", "requested_at", "server_error")
    return repartition_by_keys(outcomes, *outcomes.columns).distinct()


def record_alerts(alerts: DataFrame, lake: Lake) -> DataFrame:
    """Upsert alerts into the lake's incident log and return the full log. Reprocessing a day adds no duplicates."""
    return (
        lake.zone("incidents")
        .commit({"alarms": Upsert(alerts, ["alarm_day", "alarm"])})
        .read("alarms")
    )


def _get_daily_live_batches(batches: DataFrame, config: AlertConfig) -> DataFrame:
    """Return the highest passing batch id and that batch's age as of the end of each monitored day."""
    first_day, last_day = (
        epoch_seconds(day) // SECONDS_PER_DAY
        for day in (config.first_day, config.last_day)
    )
    # ``batch_passed`` is the as-of join key, so only passing batches match.
    day_ends = batches.sparkSession.range(first_day, last_day + 1).selectExpr(
        "date_from_unix_date(int(id)) AS alarm_day",
        f"(id + 1) * {MICROS_PER_DAY}L - 1 AS at",
        "true AS batch_passed",
    )
    events = batches.selectExpr("*", "unix_micros(generated_at) AS at").selectExpr(
        "*", "struct(batch_id, at) AS live"
    )
    return totals_as_of(
        day_ends, events, ["batch_passed"], {"live": "max"}, MICROS_PER_DAY
    ).selectExpr(
        "alarm_day",
        "live.batch_id AS live_batch_id",
        f"(at + 1 - live.at) / {MICROS_PER_HOUR}L AS age_hours",
    )
