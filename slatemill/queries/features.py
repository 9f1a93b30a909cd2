"""Queries for the confidence matrix and for user and program features."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from slatemill.operators import features
from slatemill.operators.point_in_time import user_features_as_of
from slatemill.operators.popularity import with_popularity_rank
from slatemill.operators.quality import clean_rows_with_arrival
from slatemill.plans.feature_stores import FEATURE_COLUMNS, FeatureStores
from slatemill.plans.preparation import store_features
from slatemill.queries.inputs import LAST_WEEK, TODAY, YESTERDAY, Inputs
from slatemill.session import run_concurrently
from slatemill.settings import DEFAULTS
from slatemill.sources.zones import Lake


def confidence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training row's implicit-feedback confidence from its rating and recency."""
    return Inputs(spark, data_dir).matrix().drop("rating", "event_ts")


def windowed_confidence_matrix(
    spark: SparkSession, data_dir: str, history_days: int = 180
) -> DataFrame:
    """Build the confidence matrix from the last ``history_days`` only, keeping cost bounded as history grows."""
    inputs = Inputs(spark, data_dir, replace(DEFAULTS, history_days=history_days))
    return inputs.matrix("interaction_count").drop("recency_weight")


def data_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and fingerprint of the training matrix for last week's snapshot and the current one."""

    def compute_fingerprint(snapshot: str, inputs: Inputs) -> DataFrame:
        counts = (
            "count(DISTINCT user_id) AS n_users",
            "count(DISTINCT item_id) AS n_items",
            "count(*) AS n_entries",
        )
        return features.compute_matrix_fingerprint(
            inputs.matrix(), (), f"'{snapshot}' AS snapshot", *counts
        )

    current_inputs = Inputs(spark, data_dir)
    previous, current = run_concurrently(
        spark,
        partial(compute_fingerprint, "last_week", current_inputs.as_of(LAST_WEEK)),
        partial(compute_fingerprint, "current", current_inputs),
    )
    return previous.union(current)


def dense_id_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the training set's users and programs to separate zero-based dense indices, ordered by ID."""
    return Inputs(spark, data_dir).training_set().id_maps()


def item_content_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the category of each program in the training set over all catalog categories."""
    inputs = Inputs(spark, data_dir)
    return features.build_item_content_features(inputs.train_rows(), inputs.programs)


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity, recency, category breadth and preferred category for each user in the training set."""
    training = Inputs(spark, data_dir).training_set()
    return features.build_user_features(training.histories, training.scale)


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user count and mean rating of every program, including those with no interactions."""
    inputs = Inputs(spark, data_dir)
    return features.build_item_features(inputs.train_rows(), inputs.programs, DEFAULTS)


def popularity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recency-weighted popularity and rank of each program in the training set."""
    items = Inputs(spark, data_dir).popularity()
    return with_popularity_rank(items.select("item_id", "confidence_sum", "popularity"))


def build_feature_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Features zone and return a one-row summary of the stored data."""
    inputs = Inputs(spark, data_dir)
    zone = store_features(
        inputs.pairs(), inputs.programs, Lake.scratch(spark, "features"), DEFAULTS
    )
    id_maps = zone.read("id_maps")
    scale = zone.facts["scale"]
    tables_to_count = {
        "n_users": id_maps.filter("entity = 'user'"),
        "n_items": id_maps.filter("entity = 'item'"),
        "n_user_feature_rows": zone.read("user_features"),
        "n_item_feature_rows": zone.read("item_features"),
    }
    return (
        zone.read("matrix")
        .selectExpr("count(*) AS n_entries", "sum(confidence) AS confidence_sum")
        .withColumns(
            {
                name: table.selectExpr("count(*)").scalar()
                for name, table in tables_to_count.items()
            }
        )
        .select(
            "n_users",
            "n_items",
            "n_entries",
            "confidence_sum",
            *[
                lit(scale[name]).cast("bigint").alias(name)
                for name in ("reference_ts", "max_rating")
            ],
            lit(zone.facts["categories"]).cast("array<string>").alias("categories"),
            "n_user_feature_rows",
            "n_item_feature_rows",
        )
    )


def point_in_time_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user features per request, using only events that had occurred and been ingested by request time."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.table("slate_requests").filter("user_id IS NOT NULL")
    request_times = requests.selectExpr(
        "request_id", "user_id", "unix_micros(requested_at) AS at"
    ).distinct()
    valid_interactions = clean_rows_with_arrival(
        inputs.interactions, inputs.programs, DEFAULTS
    )
    return user_features_as_of(request_times, valid_interactions, inputs.programs).drop(
        "at"
    )


def refresh_feature_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run yesterday's and today's refreshes and return the online feature store with today's change type per row."""
    inputs = Inputs(spark, data_dir)
    stores = FeatureStores(Lake.scratch(spark, "feature-stores"))
    for day, snapshot in ((YESTERDAY, inputs.as_of(YESTERDAY)), (TODAY, inputs)):
        stores.refresh(features.compute_user_activity(snapshot.histories()), day)
    change_kind = f"CASE DATE'{TODAY}' WHEN created_on THEN 'new' WHEN updated_on THEN 'changed' ELSE 'unchanged' END"
    return stores.online().selectExpr(
        "user_id", *FEATURE_COLUMNS, f"{change_kind} AS change_kind"
    )
