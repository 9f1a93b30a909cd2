"""Point-in-time user features, for leakage-free training and training-serving skew checks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.functions.clock import seconds_to_micros
from slatemill.operators.features import with_category
from slatemill.operators.increments import get_time_range
from slatemill.operators.quality import EVENT_COLUMNS
from slatemill.operators.running import totals_as_of
from slatemill.sources.scratch import materialize

# An event is known from the later of its event time and its ingestion time, in microseconds.
KNOWN_AT_EXPR = f"greatest({seconds_to_micros('event_ts')}, unix_micros(landed_at))"

_AGGREGATIONS = {
    "n_events": "sum",
    "rating_sum": "sum",
    "last_ts": "max",
    "n_unique_items": "sum",
    "category_breadth": "sum",
}


def user_features_as_of(
    spine: DataFrame, events: DataFrame, programs: DataFrame
) -> DataFrame:
    """Add activity features to each ``spine`` row (user_id, at) from the clean ``events`` known at that time.

    Distinct counts are computed as running sums: an item or a category is counted when it first became known.
    Events known before the earliest ``at`` are clamped to it, which collapses old history into one row per user.
    """
    earliest, latest = get_time_range(spine, "at")
    clamped = events.selectExpr(
        *EVENT_COLUMNS, f"greatest({KNOWN_AT_EXPR}, {earliest}L) AS at"
    ).filter(f"at <= {latest}L")
    known_events = materialize(clamped)
    activity = known_events.groupBy("user_id", "at").agg(
        expr("count(*) AS n_events"),
        expr("sum(rating) AS rating_sum"),
        expr("max(event_ts) AS last_ts"),
    )
    first_interactions = known_events.groupBy("user_id", "item_id").agg(
        expr("min(at) AS at")
    )
    distinct_count_deltas = with_category(first_interactions, programs).selectExpr(
        "user_id",
        "at",
        "1L AS n_unique_items",
        "IF(row_number() OVER (PARTITION BY user_id, category ORDER BY at) = 1, 1L, 0L) AS category_breadth",
    )
    feature_updates = activity.unionByName(
        distinct_count_deltas, allowMissingColumns=True
    )
    return totals_as_of(spine, feature_updates, ["user_id"], _AGGREGATIONS).selectExpr(
        *spine.columns,
        "coalesce(n_events, 0) AS n_events",
        "coalesce(n_unique_items, 0) AS n_unique_items",
        "coalesce(category_breadth, 0) AS category_breadth",
        "rating_sum / n_events AS avg_rating",
        "last_ts",
    )
