"""Model class shared by the alternative recommenders: user and item embeddings, scored by dot product."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from slatemill.models.approximate import approximate_slates
from slatemill.models.distributed import ItemTable
from slatemill.models.retrieval import retrieve_top_items
from slatemill.sources.files import Document
from slatemill.sources.zones import Snapshot, Zone


@dataclass(frozen=True)
class EmbeddingModel:
    """Fitted embeddings. ``users`` has user_id, known_user, seen and factors; ``facts`` holds training metadata."""

    users: DataFrame
    items: ItemTable
    facts: Document

    @classmethod
    def load(cls, snapshot: Snapshot) -> EmbeddingModel:
        items = ItemTable(
            snapshot.read("items"), snapshot.facts["n_items"], snapshot.facts["rank"]
        )
        return cls(snapshot.read("users"), items, snapshot.facts)

    def save(self, zone: Zone, **extra_tables: DataFrame) -> EmbeddingModel:
        """Save the model and any extra tables, and return the model reloaded from the new snapshot."""
        metadata = {
            **self.facts,
            "n_items": self.items.n_items,
            "rank": self.items.width,
        }
        tables = {
            "users": self.users,
            "items": self.items.frame.hint("rebalance"),
            **extra_tables,
        }
        return self.load(zone.commit(tables, metadata))

    def slates(self, n: int) -> DataFrame:
        """Return one row per user with a ``slate`` of their top ``n`` unseen items and its ``scores``."""
        return retrieve_top_items(
            self.users, self.items, n, keep=("user_id", "known_user")
        )

    def slates_through_index(self, n: int) -> DataFrame:
        """Return approximate slates, using an index to avoid scoring the full catalogue for every user."""
        return approximate_slates(
            self.users,
            self.items,
            n,
            self.facts["seed"],
            keep=("user_id", "known_user"),
        )
