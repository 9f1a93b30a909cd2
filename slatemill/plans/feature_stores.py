"""User feature stores: an offline store versioned by date for training, and a keyed online store for serving."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.errors import QualityGateError
from slatemill.sources.zones import Lake, Upsert

FEATURE_COLUMNS = (
    "n_interactions",
    "avg_rating",
    "last_ts",
    "category_breadth",
    "preferred_category",
)
_FEATURE_STRUCT_EXPR = f"struct({', '.join(FEATURE_COLUMNS)})"


class FeatureStores:
    """A lake's offline and online feature stores, always refreshed together."""

    def __init__(self, lake: Lake):
        self._offline = lake.zone("feature_store/offline")
        self._online = lake.zone("feature_store/online")

    def offline(self, snapshot_date: str) -> DataFrame:
        """Return the offline features for an ISO date. Earlier versions remain available."""
        return self._offline.latest().read(snapshot_date)

    def online(self) -> DataFrame:
        """Return the online features, one row per user, with ``created_on`` and ``updated_on`` dates."""
        return (
            self._online.latest()
            .read("users")
            .filter("NOT is_removed")
            .drop("is_removed")
        )

    def refresh(self, user_features: DataFrame, snapshot_date: str) -> None:
        """Write the offline version for ``snapshot_date``, upsert changes into the online store and verify parity."""
        offline = self._offline.commit(
            {snapshot_date: user_features.select("user_id", *FEATURE_COLUMNS)}
        ).read(snapshot_date)
        date_literal = f"DATE'{snapshot_date}'"
        if self._online.exists():
            online = self.online().selectExpr(
                "user_id", f"{_FEATURE_STRUCT_EXPR} AS served", "created_on"
            )
            changes = offline.join(online, "user_id", "full").filter(
                f"NOT served <=> {_FEATURE_STRUCT_EXPR}"
            )
        else:
            changes = offline.selectExpr("*", f"{date_literal} AS created_on")
        upserts = changes.selectExpr(
            *offline.columns,
            f"coalesce(created_on, {date_literal}) AS created_on",
            f"{date_literal} AS updated_on",
            "n_interactions IS NULL AS is_removed",
        )
        self._online.commit({"users": Upsert(upserts, ["user_id"])})
        self.verify(snapshot_date)

    def verify(self, snapshot_date: str) -> None:
        """Raise QualityGateError unless the online store matches the offline version for ``snapshot_date``."""
        offline = self.offline(snapshot_date).selectExpr(
            "user_id", *FEATURE_COLUMNS, "1 AS side"
        )
        online = self.online().selectExpr("user_id", *FEATURE_COLUMNS, "-1 AS side")
        count_diffs = (
            offline.union(online)
            .groupBy("user_id", *FEATURE_COLUMNS)
            .agg(expr("sum(side) AS balance"))
        )
        if count_diffs.filter("balance <> 0").count():
            raise QualityGateError("feature_store_refresh", ["online_equals_offline"])
