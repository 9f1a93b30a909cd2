"""Hybrid recommender: latent factors for warm users, popularity and category for cold-start users."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from slatemill.errors import ArtifactExistsError, ArtifactNotFoundError
from slatemill.functions.clock import timestamp_literal
from slatemill.models.distributed import ItemTable
from slatemill.models.factorization import (
    Factorization,
    cumulative_variance_ratios,
    factorize,
    project,
)
from slatemill.models.retrieval import RETRIEVED_SCORE, retrieve_top_items
from slatemill.operators.features import ConfidenceScale
from slatemill.operators.joins import lookup_join
from slatemill.operators.popularity import (
    BLEND_SCORE_EXPR,
    EMPTY_ITEMS_EXPR,
    build_slate_rows,
    with_blend_slate,
)
from slatemill.operators.training_set import HOLDOUT_COLUMNS, TrainingSet
from slatemill.settings import Settings
from slatemill.sources.files import Document
from slatemill.sources.zones import ExternalFiles, Snapshot, Zone

log = logging.getLogger(__name__)

# The settings that are model hyperparameters.
MODEL_PARAMETERS = ("n_factors", "seed", "cold_start_min", "alpha", "half_life_days")


@dataclass(frozen=True)
class HybridModel:
    """A fitted model, represented as a users table and an items table.

    ``users`` has user_id, n_history, preferred_category, seen, factors and held_out (for evaluation only);
    ``items`` has item_id, category, popularity, preferred_score and factors. ``facts`` holds parameters, sizes and
    lineage. ``path`` is set once the model is saved.
    """

    users: DataFrame
    items: DataFrame
    facts: Document
    path: str | None = None

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        settings: Settings,
        factorization: Factorization | None = None,
    ) -> HybridModel:
        """Fit on ``training``, reusing its precomputed ``factorization`` if provided."""
        factorization = factorization or factorize(
            training, settings.n_factors, settings.seed
        )
        item_factors = factorization.item_factors
        variance_ratios = cumulative_variance_ratios(factorization, training)
        metadata = {
            "parameters": {name: getattr(settings, name) for name in MODEL_PARAMETERS},
            "data_fingerprint": training.matrix_summary["fingerprint"],
            "scale": asdict(training.scale),
            "n_users": training.n_users,
            "n_items": training.n_items,
            "rank": item_factors.width,
            "n_refinements": factorization.n_refinements,
            "explained_variance_ratio": variance_ratios and variance_ratios[-1],
        }
        log.info("fitted the hybrid model: %s", metadata)
        user_columns = ["user_id", "preferred_category", "seen", *HOLDOUT_COLUMNS]
        items = training.items.drop("confidence_sum").join(
            item_factors.frame, "item_id"
        )
        return cls(
            project(training.matrix_rows, item_factors, user_columns), items, metadata
        )

    @classmethod
    def load(cls, zone: Zone) -> HybridModel:
        snapshot = zone.latest()
        if "users" not in snapshot:
            raise ArtifactNotFoundError(f"no model is stored at {zone.path}")
        return cls._from_snapshot(snapshot)

    @classmethod
    def _from_snapshot(cls, snapshot: Snapshot) -> HybridModel:
        users = snapshot.read("users")
        if snapshot.pinned_path("users"):
            users = users.withColumn(
                "factors", expr(f"slice(factors, 1, {snapshot.facts['rank']})")
            )
        return cls(users, snapshot.read("items"), snapshot.facts, snapshot.zone.path)

    def save(
        self, zone: Zone, twin: HybridModel | None = None, **extra_tables: DataFrame
    ) -> HybridModel:
        """Save the model and any ``extra_tables``, and return the model reloaded from storage.

        Saved models are immutable: saving the same fit again is a no-op, and a different fit is rejected.
        ``twin`` is an optional saved model from the same fit, of equal or higher rank, whose user files are reused.
        """
        if not zone.exists():
            users = self._users_shared_with(twin) if twin else self.users
            tables = {
                "users": users,
                "items": self.items.coalesce(self.item_factors.n_blocks),
                **extra_tables,
            }
            return self._from_snapshot(zone.commit(tables, self.facts))
        saved_model = self.load(zone)
        if any(
            saved_model.facts[name] != self.facts[name]
            for name in ("parameters", "data_fingerprint")
        ):
            raise ArtifactExistsError(
                f"{zone.path} holds a model of other data or parameters"
            )
        return saved_model

    def _users_shared_with(self, twin: HybridModel) -> ExternalFiles:
        truncated_df = twin.items.selectExpr(
            "item_id", f"slice(factors, 1, {self.facts['rank']})"
        )
        has_same_data = twin.facts["data_fingerprint"] == self.facts["data_fingerprint"]
        if (
            not has_same_data
            or not self.item_factors.frame.subtract(truncated_df).isEmpty()
        ):
            raise ValueError(f"{twin.path} holds the users of another fit")
        snapshot = Zone(self.users.sparkSession, twin.path).latest()
        return ExternalFiles(
            snapshot.read("users"),
            snapshot.pinned_path("users") or snapshot.folders("users")[0],
        )

    @property
    def version(self) -> str | None:
        return self.path and self.path.rsplit("/", 1)[-1]

    @property
    def cold_start_min(self) -> int:
        return self.facts["parameters"]["cold_start_min"]

    @property
    def warm_users(self) -> DataFrame:
        return self.users.filter(f"n_history >= {self.cold_start_min}").select(
            "user_id", "seen", "factors"
        )

    @cached_property
    def item_factors(self) -> ItemTable:
        return ItemTable(
            self.items.select("item_id", "factors"),
            self.facts["n_items"],
            self.facts["rank"],
        )

    def including_seen(self) -> HybridModel:
        """Return a copy of the model that does not exclude seen items from recommendations."""
        return replace(
            self, users=self.users.withColumn("seen", expr(EMPTY_ITEMS_EXPR))
        )

    def cold_slates(self, n: int, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Return a ``slate`` for each cold-start user, blending popularity and category preference."""
        cold_df = self.users.filter(f"n_history < {self.cold_start_min}")
        cold_df = cold_df.select(
            "user_id", "preferred_category", "seen", *extra_columns
        )
        return with_blend_slate(cold_df, self.items, n, self.cold_start_min).drop(
            "seen"
        )

    def slates(self, n: int, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Return one row per user with a ``slate`` of their top ``n`` unseen items and any ``extra_columns``."""
        warm_df = self.users.filter(f"n_history >= {self.cold_start_min}").select(
            "user_id", "seen", "factors", *extra_columns
        )
        warm_slates = retrieve_top_items(
            warm_df, self.item_factors, n, keep=("user_id", *extra_columns)
        )
        return warm_slates.unionByName(
            self.cold_slates(n, extra_columns), allowMissingColumns=True
        )

    def rows_of(self, slates: DataFrame, *extra_columns: str) -> DataFrame:
        """Explode :meth:`slates` into one scored row per entry. Unknown users' entries are scored by popularity."""
        score_expr = f"coalesce({RETRIEVED_SCORE}, IF(preferred_category IS NULL, popularity, {BLEND_SCORE_EXPR}))"
        return build_slate_rows(
            slates, self.items.drop("factors"), score_expr, *extra_columns
        )

    def recommend(
        self, settings: Settings, slates: DataFrame | None = None
    ) -> DataFrame:
        """Return every user's recommendations in the published schema, with model and run lineage columns.

        To avoid rescoring, pass precomputed ``slates`` for all users, each at least ``top_n`` long.
        """
        if slates is None or not settings.exclude_seen:
            slates = (self if settings.exclude_seen else self.including_seen()).slates(
                settings.top_n
            )
        lineage = {
            "model_path": lit(self.path).cast("string"),
            "batch_id": lit(settings.batch_id),
            "generated_at": expr(timestamp_literal(settings.run_time)),
        }
        return self.rows_of(
            slates.withColumn("slate", expr(f"slice(slate, 1, {settings.top_n})"))
        ).withColumns(lineage)

    def fold_in(self, pairs: DataFrame) -> DataFrame:
        """Compute user factors from ``pairs`` using the stored item factors and scale, without refitting.

        Returns user_id, n_history, seen and factors for users with at least ``cold_start_min`` pairs on known items.
        """
        known_pairs = lookup_join(
            pairs, self.items.select("item_id"), ["item_id"], "left_semi"
        )
        entry_expr = f"struct(item_id, {ConfidenceScale(**self.facts['scale']).confidence()} AS confidence)"
        histories = (
            known_pairs.groupBy("user_id")
            .agg(
                expr(f"sort_array(collect_list({entry_expr})) AS history"),
                expr("count(*) AS n_history"),
            )
            .filter(f"n_history >= {self.cold_start_min}")
            .selectExpr(
                "user_id",
                "n_history",
                "history.item_id AS seen",
                "history.confidence AS confidence",
            )
        )
        return project(histories, self.item_factors, ["user_id", "n_history", "seen"])

    def equals(self, other: HybridModel) -> bool:
        """Return whether both models have the same metadata, users and items, allowing rounding error in factors."""

        def tables_match(left: DataFrame, right: DataFrame, join_key: str) -> bool:
            joined_df = left.alias("l").join(right.alias("r"), join_key, "full")
            columns_equal = [
                f"l.{name} = r.{name}"
                for name in left.columns
                if name not in (join_key, "factors")
            ]
            factors_close = "forall(zip_with(l.factors, r.factors, (a, b) -> abs(a - b)), gap -> gap <= 1e-12)"
            return (
                joined_df.filter(
                    f"({' AND '.join(columns_equal)} AND {factors_close}) IS NOT TRUE"
                ).count()
                == 0
            )

        return (
            self.facts == other.facts
            and tables_match(self.items, other.items, "item_id")
            and tables_match(self.users, other.users, "user_id")
        )
