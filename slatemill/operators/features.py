"""Pair, user and program features, all computed from train rows only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from slatemill.functions.clock import SECONDS_PER_DAY
from slatemill.functions.numeric import double_literal, round_half_up
from slatemill.operators.joins import lookup_join
from slatemill.operators.pairs import holdout_order_expr, train_size_expr
from slatemill.operators.running import with_row_index
from slatemill.settings import Settings

CATEGORIES_EXPR = "sort_array(collect_set(category)) AS categories"
# Matrix entries are hashed with confidence rounded to 4 decimals and combined by XOR, which is order-independent.
ENTRIES_HASH_EXPR = (
    f"bit_xor(xxhash64(user_id, item_id, {round_half_up('confidence', 4)}))"
)


@dataclass(frozen=True)
class ConfidenceScale:
    """The fitted transform from a rating and a timestamp to implicit feedback confidence.

    It is stored with features and models, so that scoring weights new history exactly as training did.
    ``reference_ts`` and ``max_rating`` are None when there were no train rows.
    """

    reference_ts: int | None
    max_rating: int | None
    alpha: float
    half_life_days: int

    @classmethod
    def fit(cls, train: DataFrame, settings: Settings) -> ConfidenceScale:
        reference_ts, max_rating = train.selectExpr(
            "max(event_ts)", "max(rating)"
        ).first()
        return cls(reference_ts, max_rating, settings.alpha, settings.half_life_days)

    def age_days(self, event_ts: str) -> str:
        """Return SQL for the days from ``event_ts`` to the reference time; later events have age 0."""
        return (
            f"(greatest({self.reference_ts or 0}L - {event_ts}, 0) / {SECONDS_PER_DAY})"
        )

    def recency(self, event_ts: str) -> str:
        """Return SQL for an exponential decay weight that is 1 at the reference time and halves every half-life."""
        return f"pow(0.5D, {self.age_days(event_ts)} / {double_literal(self.half_life_days)})"

    def confidence(self, rating: str = "rating", event_ts: str = "event_ts") -> str:
        """Return SQL for 1 plus alpha times the mean of normalized rating and recency."""
        rating_term = (
            f"0.5D * {rating} / {double_literal(max(self.max_rating or 1, 1))}"
        )
        return f"(1 + {double_literal(self.alpha)} * ({rating_term} + 0.5D * {self.recency(event_ts)}))"

    def apply(self, pairs: DataFrame) -> DataFrame:
        """Add ``recency_weight`` and ``confidence`` to pairs."""
        weight_exprs = (
            f"{self.recency('event_ts')} AS recency_weight",
            f"{self.confidence()} AS confidence",
        )
        return pairs.selectExpr("*", *weight_exprs)


def with_category(df: DataFrame, programs: DataFrame) -> DataFrame:
    """Add ``category`` from the catalogue, dropping rows whose program is not listed."""
    return lookup_join(df, programs.selectExpr("item_id", "category"), ["item_id"])


def build_user_histories(
    pairs: DataFrame, programs: DataFrame, settings: Settings
) -> DataFrame:
    """Build the holdout split as one row per user, so that fitting and scoring need no further shuffle.

    ``seen``, ``ratings`` and ``times`` are parallel arrays of the train rows in time order and ``held_out``
    lists the test items. The arrays contain each program at most once. ``preferred_category`` is the most
    frequent category, with ties broken by first occurrence.
    """
    pair_struct = "struct(event_ts, item_id, rating, category)"
    sort_key = holdout_order_expr(settings)
    pairs_expr = f"sort_array(collect_list({pair_struct}))"
    train_expr = "slice(pairs, 1, n_history)"
    if sort_key != "event_ts":
        pairs_expr = (
            f"sort_array(collect_list(struct({sort_key}, {pair_struct} AS pair))).pair"
        )
        train_expr = f"sort_array({train_expr})"
    # Pairs are unique, so there is nothing to gain from partial aggregation before the shuffle.
    by_user = with_category(pairs.repartition("user_id"), programs).groupBy("user_id")
    split = (
        by_user.agg(
            expr(f"{pairs_expr} AS pairs"),
            expr(f"{train_size_expr('count(*)', settings)} AS n_history"),
        )
        .selectExpr(
            "*",
            f"{train_expr} AS train",
            "slice(pairs.item_id, n_history + 1, size(pairs)) AS held_out",
        )
        .selectExpr("*", f"{train_expr}.category AS categories")
    )
    rank_key = "struct(size(array_remove(categories, c)) AS n_others, i AS first_met, c AS category)"
    return split.selectExpr(
        "user_id",
        "train.item_id AS seen",
        "train.rating AS ratings",
        "train.event_ts AS times",
        "held_out",
        "n_history",
        "CAST(size(array_distinct(categories)) AS BIGINT) AS category_breadth",
        f"array_min(transform(array_distinct(categories), (c, i) -> {rank_key})).category AS preferred_category",
    )


def compute_user_activity(histories: DataFrame) -> DataFrame:
    """The user features that depend on nothing but the user's own history."""
    return histories.selectExpr(
        "user_id",
        "n_history AS n_interactions",
        "aggregate(ratings, 0L, (total, r) -> total + r) / n_history AS avg_rating",
        "array_max(times) AS last_ts",
        "category_breadth",
        "preferred_category",
    )


def build_user_features(histories: DataFrame, scale: ConfidenceScale) -> DataFrame:
    """Build each user's activity, category breadth, recency and preferred category features."""
    return compute_user_activity(histories).selectExpr(
        "user_id",
        "n_interactions",
        "n_interactions AS n_unique_items",
        "avg_rating",
        "last_ts",
        "category_breadth",
        f"{scale.age_days('last_ts')} AS days_since_last",
        f"{scale.recency('last_ts')} AS recency_weight",
        "preferred_category",
    )


def build_item_features(
    train: DataFrame, programs: DataFrame, settings: Settings
) -> DataFrame:
    """Compute every program's popularity and mean rating; those without train rows get zeros and are cold.

    Train rows are unique per user and program, so counting rows also counts distinct users.
    """
    engagement = train.groupBy("item_id").agg(
        expr("count(*) AS n"), expr("avg(rating) AS mean")
    )
    return programs.join(engagement, "item_id", "left").selectExpr(
        "item_id",
        "item_name",
        "category",
        "coalesce(n, 0) AS popularity",
        "coalesce(n, 0) AS n_interactions",
        "coalesce(mean, 0D) AS avg_rating",
        f"coalesce(n, 0) < {settings.min_item_interactions} AS is_cold",
    )


def build_category_vocabulary(programs: DataFrame) -> DataFrame:
    """Return one row whose ``categories`` lists the catalogue's categories in code point order."""
    return programs.selectExpr(CATEGORIES_EXPR)


def build_item_content_features(train: DataFrame, programs: DataFrame) -> DataFrame:
    """One-hot encode the category of each program in ``train``, using the full catalogue's vocabulary."""
    items = programs.join(train.select("item_id").distinct(), "item_id", "left_semi")
    return one_hot_encode_categories(
        items, build_category_vocabulary(programs).scalar()
    )


def one_hot_encode_categories(items: DataFrame, vocabulary: Column) -> DataFrame:
    """Encode each item's ``category`` as an index into the ``vocabulary`` array and a one-hot ``content`` vector."""
    indexed = items.withColumn("vocabulary", vocabulary).selectExpr(
        "*", "CAST(array_position(vocabulary, category) - 1 AS INT) AS category_index"
    )
    one_hot_expr = (
        "transform(vocabulary, entry -> IF(entry = category, 1D, 0D)) AS content"
    )
    return indexed.selectExpr("item_id", "category", "category_index", one_hot_expr)


def id_maps(histories: DataFrame, n_users: int) -> DataFrame:
    """Map the ``n_users`` users and their train items to zero-based matrix row and column indices, in id order."""
    items = histories.selectExpr("'item'", "explode(seen)").distinct()
    ids = histories.selectExpr("'user' AS entity", "user_id AS entity_id").union(items)
    return with_row_index(ids, [desc("entity"), "entity_id"], "position").selectExpr(
        "entity",
        "entity_id",
        f"position - IF(entity = 'item', {n_users}, 0) AS dense_index",
    )


def fingerprint(digest: str, n_entries: str) -> str:
    """Return SQL for a 16-digit hex fingerprint of a set of matrix entries, from their digest and count."""
    return f"lower(lpad(hex(xxhash64({digest}, {n_entries})), 16, '0')) AS fingerprint"


def compute_matrix_fingerprint(
    matrix: DataFrame, group_cols: Sequence[str] = (), *extra_aggs: str
) -> DataFrame:
    """Compute the matrix ``fingerprint`` and any ``extra_aggs``, optionally grouped by ``group_cols``."""
    return matrix.groupBy(*group_cols).agg(
        *map(expr, (*extra_aggs, fingerprint(ENTRIES_HASH_EXPR, "count(*)")))
    )
