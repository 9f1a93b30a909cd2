"""Aggregation of events into pairs (one row per user and program), and their train/test split.

Aggregating to pairs limits skew from very active users. However many events a user has, there is at most one
pair per program, so every downstream per-user window or array is bounded by the size of the catalogue.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.functions.clock import SECONDS_PER_DAY
from slatemill.functions.numeric import double_literal
from slatemill.settings import Settings

PAIR_KEYS = ["user_id", "item_id"]


def filter_to_history_window(clean_events: DataFrame, settings: Settings) -> DataFrame:
    """Drop events from more than ``history_days`` before the run; keep all events if no window is set."""
    if not settings.history_days:
        return clean_events
    return clean_events.filter(
        f"event_ts >= {settings.run_ts - settings.history_days * SECONDS_PER_DAY}"
    )


def aggregate_to_pairs(clean_events: DataFrame) -> DataFrame:
    """Compute each pair's highest rating, latest time (also as the timestamp ``event_date``) and event count."""
    return clean_events.groupBy(*PAIR_KEYS).agg(
        expr("max(rating) AS rating"),
        expr("max(event_ts) AS event_ts"),
        expr("timestamp_seconds(max(event_ts)) AS event_date"),
        expr("count(*) AS interaction_count"),
    )


def holdout_order_expr(settings: Settings) -> str:
    """Return SQL for the sort key of a user's pairs. Callers break ties by item id and hold out the last pairs.

    The temporal strategy holds out the latest pairs, so that a user's future events cannot leak into training.
    The random strategy uses a seeded hash, which makes it independent of row order and storage.
    """
    return (
        "event_ts"
        if settings.split_strategy == "temporal"
        else f"xxhash64({settings.seed}L, user_id, item_id)"
    )


def train_size_expr(n_pairs: str, settings: Settings) -> str:
    """Return SQL for a user's number of train pairs: at least one, and all if below ``min_pairs_for_holdout``."""
    n_train = (
        f"greatest(floor({n_pairs} * {double_literal(1 - settings.test_fraction)}), 1)"
    )
    return f"IF({n_pairs} < {settings.min_pairs_for_holdout}, {n_pairs}, {n_train})"


def holdout_split(pairs: DataFrame, settings: Settings) -> DataFrame:
    """Add ``event_index`` (zero-based per user), the user's ``n_test``, and ``split`` ('train' or 'test')."""
    user_window = (
        f"PARTITION BY user_id ORDER BY {holdout_order_expr(settings)}, item_id"
    )
    indexed = pairs.selectExpr(
        "*",
        f"row_number() OVER ({user_window}) - 1L AS event_index",
        f"count(*) OVER ({user_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS n_pairs",
    )
    n_train = train_size_expr("n_pairs", settings)
    return indexed.selectExpr(
        *pairs.columns,
        "event_index",
        f"n_pairs - {n_train} AS n_test",
        f"IF(event_index < {n_train}, 'train', 'test') AS split",
    )


def train_rows(split: DataFrame) -> DataFrame:
    """Return the train pairs of a split, without the split metadata columns."""
    return split.filter("split = 'train'").drop("event_index", "n_test", "split")
