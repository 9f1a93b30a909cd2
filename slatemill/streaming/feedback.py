"""Streaming last-touch attribution of clicks to impressions."""

from pyspark.sql import DataFrame

from slatemill.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
)
from slatemill.operators.increments import get_time_range
from slatemill.operators.joins import lookup_join
from slatemill.operators.running import totals_as_of
from slatemill.sources.scratch import materialize
from slatemill.sources.zones import Append, Changes, Snapshot, Upsert, Zone
from slatemill.streaming.runner import process_available_batches

_IMPRESSION_JOIN_KEYS = ["user_id", "item_id", "batch_id"]


def attribute_clicks(
    stream: DataFrame, zone: Zone, window_minutes: int = 30, max_delay_hours: int = 24
) -> None:
    """Upsert attributed clicks into the ``clicks`` table and quarantine invalid events in ``set_aside``.

    A click is attributed to the latest impression with the same user, item and batch in the preceding
    ``window_minutes``. It is written on arrival and updated if a better match arrives later, whereas a
    stream-stream join would delay every click by ``max_delay_hours``. Each micro-batch rereads only the stored
    events that share a join key with it and fall within the attribution window of its event-time range.
    """
    window_micros = window_minutes * MICROS_PER_MINUTE
    reject_reason_sql = f"""
        CASE WHEN user_id IS NULL THEN 'signed_out'
             WHEN received_at < occurred_at THEN 'received_before_it_occurred'
             WHEN unix_micros(received_at) - unix_micros(occurred_at) > {max_delay_hours * MICROS_PER_HOUR}L
             THEN 'received_too_late' END
    """

    def build_changes(batch_df: DataFrame, snapshot: Snapshot) -> Changes:
        incoming = materialize(
            batch_df.distinct().selectExpr("*", f"{reject_reason_sql} AS reason"),
            zone.spark,
        )
        events = incoming.filter(
            "reason IS NULL AND event_kind IN ('click', 'impression')"
        ).selectExpr(
            "event_id",
            *_IMPRESSION_JOIN_KEYS,
            "event_kind = 'click' AS is_click",
            "unix_micros(occurred_at) AS at",
        )
        candidates = events
        clicks = events.filter("is_click")
        if "events" in snapshot:
            min_ts, max_ts = get_time_range(events, "at")
            history = snapshot.read("events").filter(
                f"at >= {min_ts - window_micros}L AND at <= {max_ts + window_micros}L"
            )
            candidates = events.unionByName(
                lookup_join(
                    history,
                    events.select(*_IMPRESSION_JOIN_KEYS).distinct(),
                    _IMPRESSION_JOIN_KEYS,
                    "left_semi",
                )
            )
            clicks = candidates.filter(f"is_click AND at >= {min_ts}L").distinct()
        return {
            "events": Append(events, "at"),
            "clicks": Upsert(
                _attribute_clicks(
                    clicks, candidates.filter("NOT is_click"), window_micros
                ),
                ["event_id"],
            ),
            "set_aside": Upsert(incoming.filter("reason IS NOT NULL"), ["event_id"]),
        }

    process_available_batches(stream, zone, build_changes)


def _attribute_clicks(
    clicks: DataFrame, impressions: DataFrame, reach: int
) -> DataFrame:
    impression_structs = impressions.selectExpr("*", "struct(at, event_id) AS shown")
    within_window = f"at - shown.at <= {reach}L"
    return totals_as_of(
        clicks,
        impression_structs,
        _IMPRESSION_JOIN_KEYS,
        {"shown": "max"},
        MICROS_PER_MINUTE,
    ).selectExpr(
        "event_id",
        *_IMPRESSION_JOIN_KEYS,
        f"IF({within_window}, shown.event_id, NULL) AS impression_id",
        f"IF({within_window}, (at - shown.at) / {MICROS_PER_SECOND}, NULL) AS delay_seconds",
    )
