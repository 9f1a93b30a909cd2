"""Validation of slate requests and defaulting of the requested slate size."""

from pyspark.sql import DataFrame

from slatemill.settings import Settings


def rejection_reason_expr(settings: Settings) -> str:
    """Return SQL for a request's rejection reason, which is null for a valid request."""
    return (
        "CASE WHEN user_id IS NULL THEN 'missing_user' "
        f"WHEN k NOT BETWEEN 1 AND {settings.max_request_k} THEN 'k_out_of_range' END"
    )


def validate_requests(
    requests: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the valid requests, with the default ``k`` filled in, and the rejected requests with their ``reason``."""
    validated = requests.selectExpr("*", f"{rejection_reason_expr(settings)} AS reason")
    valid = validated.filter("reason IS NULL").selectExpr(
        "request_id",
        "user_id",
        f"coalesce(k, {settings.default_request_k}) AS k",
        "requested_at",
    )
    return valid, validated.filter("reason IS NOT NULL")
