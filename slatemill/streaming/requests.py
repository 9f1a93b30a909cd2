"""Streaming jobs over the request log, deduplicated by request id using Spark's state store.

There is no watermark, so late-arriving requests are never dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window

from slatemill.operators.audience import COLD_START_POPULARITY
from slatemill.operators.popularity import get_top_item_ids, explode_slates
from slatemill.operators.requests import rejection_reason_expr, validate_requests
from slatemill.operators.running import totals_as_of
from slatemill.settings import Settings
from slatemill.sources.zones import Append, Changes, Snapshot, Upsert, Zone
from slatemill.streaming.runner import process_available_batches


def answer_from_published(
    stream: DataFrame,
    slates: DataFrame,
    items: DataFrame,
    zone: Zone,
    settings: Settings,
) -> None:
    """Append recommendations for valid requests to ``answers`` and invalid requests to ``rejected``.

    Each request gets the top k items of the user's latest slate in ``slates`` (batch_id, user_id, slate, at)
    as of the request time, falling back to the most popular ``items`` if there is none.
    """

    def compute_changes(batch: DataFrame, _: Snapshot) -> Changes:
        valid, rejected = validate_requests(batch, settings)
        user_slates = slates.join(
            valid.select("user_id").distinct(), "user_id", "left_semi"
        )
        joined = totals_as_of(
            valid.selectExpr("*", "unix_micros(requested_at) AS at"),
            user_slates.selectExpr(
                "user_id", "at", "struct(batch_id, slate) AS published"
            ),
            ["user_id"],
            {"published": "max"},
        )
        response_slates = joined.withColumn(
            "fallback", get_top_item_ids(items, settings.max_request_k)
        ).selectExpr(
            "request_id",
            "user_id",
            f"IF(published IS NULL, '{COLD_START_POPULARITY}', 'published') AS strategy",
            "published.batch_id",
            "slice(coalesce(published.slate, fallback), 1, k) AS slate",
        )
        answers = explode_slates(response_slates).select(
            "request_id", "slate_rank", "user_id", "item_id", "strategy", "batch_id"
        )
        return {
            "answers": Append(answers),
            "rejected": Append(rejected, "requested_at"),
        }

    process_available_batches(
        stream.dropDuplicates(["request_id"]),
        zone,
        compute_changes,
        stateful_mode="append",
    )


def track_service_health(stream: DataFrame, zone: Zone, settings: Settings) -> None:
    """Upsert request volume, errors, invalid requests and latency per UTC hour into ``hours``."""
    hourly = (
        stream.dropDuplicates(["request_id"])
        .groupBy(window("requested_at", "1 hour"))
        .agg(
            expr("count(*) AS n_requests"),
            expr("count_if(server_error) AS n_errors"),
            expr(f"count({rejection_reason_expr(settings)}) AS n_invalid"),
            expr("count_if(server_error) / count(*) AS error_rate"),
            expr("avg(latency_ms) AS mean_latency_ms"),
            expr("max(latency_ms) AS max_latency_ms"),
        )
    )
    hourly = hourly.selectExpr("window.start AS hour_start", *hourly.columns[1:])
    process_available_batches(
        hourly,
        zone,
        lambda batch, _: {"hours": Upsert(batch, ["hour_start"])},
        stateful_mode="update",
    )
