"""Inference with a registered model: nightly batch scoring and bulk request serving."""

import time
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from slatemill.functions.clock import timestamp_literal, utc_day
from slatemill.models.registry import ModelRegistry
from slatemill.operators.audience import (
    COLD_START_BLEND,
    COLD_START_POPULARITY,
    COLLABORATIVE,
)
from slatemill.operators.joins import can_broadcast, lookup_join
from slatemill.operators.popularity import get_top_item_ids
from slatemill.operators.requests import validate_requests
from slatemill.operators.rules import is_available_expr, get_suppressed_users
from slatemill.plans.publishing import (
    PublishedSlates,
    build_audit_manifest,
    stage_and_validate_batch,
)
from slatemill.session import run_concurrently
from slatemill.settings import Settings
from slatemill.sources.files import Document
from slatemill.sources.scratch import materialize
from slatemill.sources.zones import Lake


def score_nightly(
    programs: DataFrame,
    suppressions: DataFrame,
    lake: Lake,
    settings: Settings,
    version: str | None = None,
) -> Document:
    """Score, validate and publish slates with the serving model (or ``version``) and return the manifest.

    Suppressed users are excluded. Unavailable programs are filtered out before top-N selection, so slates stay
    full. Raises GateBlocked, leaving the previous batch live, if the new batch fails validation.
    """
    start_time = time.monotonic()
    registry = ModelRegistry(lake)
    published = PublishedSlates(lake, settings.env)
    model = registry.load_for(settings.env, version)

    now = timestamp_literal(settings.run_time)
    # Materialize the suppressed users so their size is known and a small set does not shuffle all user factors.
    suppressed = materialize(get_suppressed_users(suppressions, now))
    model = replace(
        model,
        users=model.users.join(
            broadcast(suppressed) if can_broadcast(suppressed) else suppressed,
            "user_id",
            "left_anti",
        ),
        items=materialize(
            model.items.join(
                programs.filter(is_available_expr(utc_day(now))), "item_id", "left_semi"
            )
        ),
    )
    staging, previews, report = stage_and_validate_batch(
        model.recommend(settings), programs, model.users.count(), lake, settings
    )
    # A saved but unregistered model has no registry metadata, so fall back to its own facts for lineage.
    lineage = (
        registry.metadata(model.version)
        if registry.is_stored(model.version)
        else model.facts
    )
    metadata = {**lineage, "model_version": model.version}
    elapsed_seconds = time.monotonic() - start_time
    manifest = build_audit_manifest(
        report, model.path, metadata, settings, generate_recommendations=elapsed_seconds
    )
    published.publish(staging, [manifest], previews)
    return published.manifest(settings.batch_id)


def answer_requests(
    requests: DataFrame,
    lake: Lake,
    settings: Settings,
    version: str | None = None,
    exclude_seen: bool = False,
) -> DataFrame:
    """Return recommendations for each distinct request from the environment's serving model (or ``version``).

    Each user is scored once regardless of request count, and unknown users fall back to the most popular programs.
    Rejected requests are written to the lake with their rejection reason.
    """
    model = ModelRegistry(lake).load_for(settings.env, version)
    valid, rejected = validate_requests(materialize(requests.distinct()), settings)
    model = replace(
        model,
        users=model.users.join(
            valid.select("user_id").distinct(), "user_id", "left_semi"
        ),
    )
    model = model if exclude_seen else model.including_seen()
    max_k_slates, _ = run_concurrently(
        lake.spark,
        lambda: materialize(model.slates(settings.max_request_k)),
        lambda: lake.zone("lookups").commit({"rejected": rejected}),
    )

    strategy_expr = (
        f"CASE WHEN slate IS NULL THEN '{COLD_START_POPULARITY}' "
        f"WHEN scores IS NULL THEN '{COLD_START_BLEND}' ELSE '{COLLABORATIVE}' END"
    )
    responses = (
        lookup_join(valid, max_k_slates, ["user_id"], "left")
        .withColumn("fallback", get_top_item_ids(model.items, settings.max_request_k))
        .selectExpr(
            "request_id",
            "user_id",
            "scores",
            "preferred_category",
            "slate IS NOT NULL AS known_user",
            f"{strategy_expr} AS strategy",
            "slice(coalesce(slate, fallback), 1, k) AS slate",
        )
    )
    recommendations = model.rows_of(responses, "request_id", "known_user", "strategy")
    return recommendations.withColumn("model_version", lit(model.version)).select(
        "request_id",
        "slate_rank",
        "user_id",
        "known_user",
        "strategy",
        "item_id",
        "score",
        "category",
        "model_version",
    )
