"""Streaming jobs over landing interactions.

An interaction may be redelivered, or a program revisited, arbitrarily late, so no watermark could bound
the state. State is stored in the zone's tables, where batch jobs can read it too, and each micro-batch
reads only the affected buckets and writes only the changed rows.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.functions.numeric import stable_sum
from slatemill.operators import quality
from slatemill.operators.features import (
    ConfidenceScale,
    compute_user_activity,
    build_user_histories,
)
from slatemill.operators.increments import find_existing_rows
from slatemill.operators.joins import lookup_join
from slatemill.operators.pairs import PAIR_KEYS, aggregate_to_pairs
from slatemill.operators.quality import EVENT_COLUMNS
from slatemill.settings import Settings
from slatemill.sources.scratch import materialize
from slatemill.sources.zones import Append, Changes, Snapshot, Upsert, Zone
from slatemill.streaming.runner import process_available_batches

_ARRIVAL_COLUMNS = ["landed_at", "source_system"]


def validate_landing(
    stream: DataFrame, programs: DataFrame, zone: Zone, settings: Settings
) -> None:
    """Append the first occurrence of each valid row to ``clean``, and duplicate or invalid rows to ``quarantine``."""
    arrival_expr = f"struct({', '.join(_ARRIVAL_COLUMNS)})"

    def compute_changes(batch: DataFrame, snapshot: Snapshot) -> Changes:
        flagged = quality.with_validation_flags(batch, programs, settings)
        valid = flagged.filter("is_valid")
        # ``kept`` is the earliest arrival in each duplicate group, or null if an earlier batch wrote the event.
        groups = valid.groupBy(*EVENT_COLUMNS).agg(
            expr(f"min({arrival_expr}) AS kept"), expr("count(*) AS n_copies")
        )
        groups = materialize(groups, zone.spark)
        if "clean" in snapshot:
            existing = snapshot.read("clean").selectExpr(
                *PAIR_KEYS, "raw_rating AS rating", "event_ts"
            )
            redelivered = materialize(
                find_existing_rows(groups, existing, EVENT_COLUMNS, "event_ts")
            ).selectExpr("*", "true AS is_repeat")
            groups = groups.join(redelivered, EVENT_COLUMNS, "left").withColumn(
                "kept", expr("IF(is_repeat, NULL, kept)")
            )

        clean = groups.filter("kept IS NOT NULL").selectExpr(
            *EVENT_COLUMNS, "kept.*", "rating AS raw_rating"
        )
        duplicates = lookup_join(
            valid,
            materialize(groups.filter("kept IS NULL OR n_copies > 1")),
            EVENT_COLUMNS,
        )
        quarantined = (
            duplicates.unionByName(
                flagged.filter("NOT is_valid"), allowMissingColumns=True
            )
            .groupBy(
                *EVENT_COLUMNS,
                *_ARRIVAL_COLUMNS,
                expr(f"{quality.drop_reasons_expr('is_valid')} AS reasons"),
            )
            .agg(expr(f"count(*) - max(IF(kept = {arrival_expr}, 1, 0)) AS n_dropped"))
            .filter("n_dropped > 0")
        )
        clean = quality.truncate_ratings(clean)
        return {
            "clean": Append(clean, "event_ts"),
            "quarantine": Append(quarantined, "landed_at"),
        }

    process_available_batches(stream, zone, compute_changes)


def summarize_landing(snapshot: Snapshot) -> DataFrame:
    """Count rows by :func:`validate_landing` outcome for each source and UTC landing date."""
    is_duplicate = f"array_contains(reasons, '{quality.DUPLICATE_CHECK}')"
    clean = snapshot.read("clean").selectExpr(
        *_ARRIVAL_COLUMNS, "'clean' AS outcome", "1L AS n"
    )
    quarantined = snapshot.read("quarantine").selectExpr(
        *_ARRIVAL_COLUMNS, f"IF({is_duplicate}, 'duplicate', 'invalid')", "n_dropped"
    )
    count_exprs = [
        f"sum(IF(outcome = '{name}', n, 0)) AS n_{name}"
        for name in ("invalid", "duplicate", "clean")
    ]
    per_delivery = quality.with_delivery_day(clean.union(quarantined)).groupBy(
        "source_system", "dt"
    )
    return per_delivery.agg(expr("sum(n) AS n_rows"), *map(expr, count_exprs))


def track_popularity(
    stream: DataFrame, programs: DataFrame, zone: Zone, settings: Settings
) -> None:
    """Incrementally update ``popularity``. A repeat interaction replaces its user-item pair's contribution.

    Confidence is scaled to the run time and the maximum of the rating scale, so new rows never change the
    contribution of existing ones and each batch only adds its deltas.
    """
    scale = ConfidenceScale(
        settings.run_ts,
        settings.highest_rating,
        settings.alpha,
        settings.half_life_days,
    )
    old_confidence = (
        f"IF(old_rating IS NULL, 0D, {scale.confidence('old_rating', 'old_event_ts')})"
    )

    def compute_changes(batch: DataFrame, snapshot: Snapshot) -> Changes:
        changed_pairs = _get_changed_pairs(batch, snapshot, programs, settings)
        contributions = changed_pairs.selectExpr(
            "item_id",
            "IF(old_rating IS NULL, 1L, 0L) AS n_users",
            f"{scale.confidence()} - {old_confidence} AS gain",
        )
        if "popularity" in snapshot:
            contributions = contributions.union(
                snapshot.read("popularity").select(
                    "item_id", "n_users", "confidence_sum"
                )
            )
        agg_exprs = expr("sum(n_users) AS n_users"), expr(
            f"{stable_sum('gain')} AS confidence_sum"
        )
        totals = materialize(contributions.groupBy("item_id").agg(*agg_exprs))
        popularity = totals.withColumn(
            "top_sum", totals.selectExpr("max(confidence_sum)").scalar()
        ).selectExpr(*totals.columns, "confidence_sum / top_sum AS popularity")
        return {"pairs": _as_upsert(changed_pairs), "popularity": popularity}

    process_available_batches(stream, zone, compute_changes)


def track_user_features(
    stream: DataFrame, programs: DataFrame, zone: Zone, settings: Settings
) -> None:
    """Upsert features into ``users``, recomputing only the users whose pairs changed in the batch."""

    def compute_changes(batch: DataFrame, snapshot: Snapshot) -> Changes:
        pairs_upsert = _as_upsert(
            _get_changed_pairs(batch, snapshot, programs, settings)
        )
        pairs = pairs_upsert.rows
        if "pairs" in snapshot:
            # A pair's rating and timestamp never decrease, so its superseded rows cannot affect the maxima.
            existing = snapshot.scan("pairs", matching=pairs.select("user_id"))
            pairs = aggregate_to_pairs(
                pairs.union(existing.select(pairs.columns)).repartition("user_id")
            )
        users = compute_user_activity(
            build_user_histories(pairs, programs, replace(settings, test_fraction=0.0))
        )
        return {"pairs": pairs_upsert, "users": Upsert(users, ["user_id"])}

    process_available_batches(stream, zone, compute_changes)


def _get_changed_pairs(
    batch: DataFrame, snapshot: Snapshot, programs: DataFrame, settings: Settings
) -> DataFrame:
    """Return pairs that are new or whose rating or timestamp increased, with previous values in ``old_`` columns."""
    incoming = aggregate_to_pairs(quality.clean_rows(batch, programs, settings)).select(
        *PAIR_KEYS, "rating", "event_ts"
    )
    if "pairs" in snapshot:
        incoming = materialize(incoming, snapshot.zone.spark)
        existing = snapshot.read("pairs", matching=incoming.select(*PAIR_KEYS))
    else:
        existing = incoming.limit(0)
    joined = incoming.join(
        existing.toDF(*PAIR_KEYS, "old_rating", "old_event_ts"), PAIR_KEYS, "left"
    )
    changed_pairs = joined.filter(
        "old_rating IS NULL OR rating > old_rating OR event_ts > old_event_ts"
    ).selectExpr(
        *PAIR_KEYS,
        "greatest(rating, old_rating) AS rating",
        "greatest(event_ts, old_event_ts) AS event_ts",
        "old_rating",
        "old_event_ts",
    )
    return materialize(changed_pairs, snapshot.zone.spark)


def _as_upsert(changed_pairs: DataFrame) -> Upsert:
    return Upsert(changed_pairs.select(*PAIR_KEYS, "rating", "event_ts"), PAIR_KEYS)
