"""Model training and evaluation data, derived from one materialized row per user."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from slatemill.operators.features import (
    ENTRIES_HASH_EXPR,
    ConfidenceScale,
    fingerprint,
    id_maps,
    build_user_histories,
)
from slatemill.operators.joins import lookup_join
from slatemill.operators.popularity import (
    compute_popularity_with_totals,
    with_blend_slate,
    with_popular_slate,
)
from slatemill.settings import Settings
from slatemill.sources.files import Document
from slatemill.sources.scratch import materialize, materialize_with_metrics

# Columns used to evaluate a user's slate. Scorers pass them through to avoid joining them back.
HOLDOUT_COLUMNS = ("n_history", "held_out")


@dataclass(frozen=True)
class TrainingSet:
    """User histories with the fitted confidence scale and the size statistics used to choose execution plans."""

    histories: DataFrame
    programs: DataFrame
    scale: ConfidenceScale
    n_users: int
    n_entries: int
    longest_history: int
    stored_popularity: tuple[DataFrame, Document] | None = None

    @classmethod
    def from_pairs(
        cls,
        pairs: DataFrame,
        programs: DataFrame,
        settings: Settings,
        store: Callable[[DataFrame], DataFrame] = materialize,
    ) -> TrainingSet:
        """Split ``pairs`` into train and test and group them by user in a single shuffle, then persist via ``store``."""
        histories, metrics = materialize_with_metrics(
            build_user_histories(pairs, programs, settings),
            "max(array_max(times)) AS newest",
            "max(array_max(ratings)) AS max_rating",
            "count(*) AS n_users",
            "coalesce(sum(n_history), 0) AS n_entries",
            "coalesce(max(n_history), 0) AS longest_history",
            store=store,
        )
        scale = ConfidenceScale(
            metrics.pop("newest"),
            metrics.pop("max_rating"),
            settings.alpha,
            settings.half_life_days,
        )
        return cls(histories, programs, scale, **metrics)

    def reweighted(self, alpha: float, half_life_days: int) -> TrainingSet:
        """Return a training set with the same split and the given confidence parameters."""
        scale = replace(self.scale, alpha=alpha, half_life_days=half_life_days)
        return (
            self
            if scale == self.scale
            else replace(self, scale=scale, stored_popularity=None)
        )

    @property
    def spark(self) -> SparkSession:
        return self.histories.sparkSession

    @property
    def train(self) -> DataFrame:
        """The training rows: user, item, rating and event timestamp."""
        entries_expr = (
            "inline(arrays_zip(seen, ratings, times)) AS (item_id, rating, event_ts)"
        )
        return self.histories.selectExpr("user_id", entries_expr)

    @property
    def matrix(self) -> DataFrame:
        """The confidence matrix, one row per entry."""
        return self.scale.apply(self.train).drop("rating", "event_ts")

    @property
    def matrix_rows(self) -> DataFrame:
        """The confidence matrix, one row per user: the histories with a ``confidence`` array aligned with ``seen``."""
        confidence_expr = f"zip_with(ratings, times, (r, t) -> {self.scale.confidence('r', 't')}) AS confidence"
        return self.histories.selectExpr("*", confidence_expr)

    @cached_property
    def _popularity(self) -> tuple[DataFrame, Document]:
        item_aggs = (
            f"{ENTRIES_HASH_EXPR} AS digest",
            "count(*) AS n",
            "sum(confidence * confidence) AS squares",
        )
        total_aggs = (
            fingerprint("bit_xor(digest)", "coalesce(sum(n), 0)"),
            "sum(squares) square_sum",
            "count(*) n_items",
        )
        return self.stored_popularity or compute_popularity_with_totals(
            self.matrix, self.programs, item_aggs, total_aggs
        )

    @property
    def items(self) -> DataFrame:
        """The training items with their category and popularity."""
        return self._popularity[0]

    @property
    def matrix_summary(self) -> Document:
        """The matrix's ``fingerprint``, sum of squared entries (``square_sum``) and item count (``n_items``)."""
        return self._popularity[1]

    @property
    def n_items(self) -> int:
        return self.matrix_summary["n_items"]

    def id_maps(self) -> DataFrame:
        return id_maps(self.histories, self.n_users)

    @property
    def truth_rows(self) -> DataFrame:
        """The test rows whose item appears in the training data, each with its user's ``n_history``."""
        held_out = self.histories.selectExpr(
            "user_id", "explode(held_out) AS item_id", "n_history"
        )
        return lookup_join(
            held_out, self.items.select("item_id"), ["item_id"], "left_semi"
        ).select(held_out.columns)

    def with_holdout(self, users: DataFrame) -> DataFrame:
        """Inner join ``users`` to the training users' ``n_history`` and ``held_out``, unless already present."""
        if "held_out" in users.columns:
            return users
        return users.join(self.histories.select("user_id", *HOLDOUT_COLUMNS), "user_id")

    def baseline_slates(self, n: int) -> DataFrame:
        """Return each user's top ``n`` unseen items for both baselines, as arrays ``popularity`` and ``blend``."""
        users = self.histories.select(
            "user_id", "seen", "preferred_category", *HOLDOUT_COLUMNS
        )
        users = with_popular_slate(
            users, self.items, n, self.longest_history, "popularity"
        )
        return with_blend_slate(users, self.items, n, self.longest_history, "blend")
