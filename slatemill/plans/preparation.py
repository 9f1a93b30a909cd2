"""Full refreshes and incremental updates of the Standard and Features zones."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from slatemill.operators import features
from slatemill.operators.catalogue import (
    apply_changes,
    extract_to_change_records,
    get_listed_programs,
)
from slatemill.operators.increments import find_existing_rows
from slatemill.operators.pairs import (
    PAIR_KEYS,
    aggregate_to_pairs,
    filter_to_history_window,
)
from slatemill.operators.quality import EVENT_COLUMNS, valid_rows, truncate_ratings
from slatemill.operators.training_set import TrainingSet
from slatemill.session import run_concurrently
from slatemill.settings import Settings
from slatemill.sources.scratch import materialize, materialize_with_metrics
from slatemill.sources.zones import (
    Append,
    ZoneTransaction,
    Lake,
    Snapshot,
    Upsert,
    Zone,
)

_SIZE_FIELDS = ("n_users", "n_entries", "longest_history")


def store_standard(
    clean: DataFrame, programs: DataFrame, lake: Lake, settings: Settings
) -> Snapshot:
    """Overwrite the Standard zone with the ``pairs`` in the history window and the ``programs`` catalogue."""
    pairs = aggregate_to_pairs(filter_to_history_window(clean, settings))
    return lake.zone("standard").commit({"pairs": pairs, "programs": programs})


def store_features(
    pairs: DataFrame, programs: DataFrame, lake: Lake, settings: Settings
) -> Snapshot:
    """Overwrite the Features zone with the train/holdout split of ``pairs``, its features and fitted transforms."""
    transaction = ZoneTransaction(lake.zone("features"))
    training_set = TrainingSet.from_pairs(
        pairs, programs, settings, partial(transaction.write, "histories")
    )

    def write_item_features() -> list[str]:
        item_features = features.build_item_features(
            training_set.train, programs, settings
        )
        materialized, metrics = materialize_with_metrics(
            item_features,
            features.CATEGORIES_EXPR,
            store=partial(transaction.write, "item_features"),
        )
        vocabulary = lit(metrics["categories"]).cast("array<string>")
        transaction.write(
            "item_content",
            features.one_hot_encode_categories(
                materialized.filter("n_interactions > 0"), vocabulary
            ),
        )
        return metrics["categories"]

    categories, *_ = run_concurrently(
        lake.spark,
        write_item_features,
        lambda: transaction.write("popularity", training_set.items),
        lambda: transaction.write("id_maps", training_set.id_maps()),
        lambda: transaction.write("matrix", training_set.matrix),
        lambda: transaction.write(
            "user_features",
            features.build_user_features(training_set.histories, training_set.scale),
        ),
    )
    metadata = {
        "scale": asdict(training_set.scale),
        "categories": categories,
        "matrix": training_set.matrix_summary,
    }
    return transaction.commit(
        {}, {**metadata, **{name: getattr(training_set, name) for name in _SIZE_FIELDS}}
    )


def load_training_set(snapshot: Snapshot, programs: DataFrame) -> TrainingSet:
    """Reconstruct the training set from a Features zone snapshot."""
    return TrainingSet(
        snapshot.read("histories"),
        programs,
        features.ConfidenceScale(**snapshot.facts["scale"]),
        *(snapshot.facts[name] for name in _SIZE_FIELDS),
        stored_popularity=(snapshot.read("popularity"), snapshot.facts["matrix"]),
    )


def merge_increment(
    increment: DataFrame,
    increment_number: int,
    programs: DataFrame,
    zone: Zone,
    settings: Settings,
) -> Snapshot:
    """Upsert new interactions into the zone's ``pairs``, writing only the pairs that change.

    Incoming rows are deduplicated against ``counted_rows``, so replaying a row or a whole increment is a no-op.
    Both tables are committed atomically, so an interrupted merge leaves the previous snapshot readable.
    """
    snapshot = zone.latest()
    new_rows = materialize(
        valid_rows(increment, programs, settings).selectExpr(*EVENT_COLUMNS).distinct()
    )
    if "counted_rows" in snapshot:
        duplicates = find_existing_rows(
            new_rows, snapshot.read("counted_rows"), EVENT_COLUMNS, "event_ts"
        )
        new_rows = materialize(new_rows.join(duplicates, EVENT_COLUMNS, "left_anti"))
        if new_rows.isEmpty():
            return snapshot

    pairs = aggregate_to_pairs(truncate_ratings(new_rows)).drop("event_date")
    pairs = pairs.selectExpr(
        "*", f"{increment_number} AS inserted_in", f"{increment_number} AS updated_in"
    )
    if "pairs" in snapshot:
        pairs = materialize(pairs)
        pairs = (
            pairs.unionByName(snapshot.read("pairs", matching=pairs.select(*PAIR_KEYS)))
            .groupBy(*PAIR_KEYS)
            .agg(
                expr("max(rating) AS rating"),
                expr("max(event_ts) AS event_ts"),
                expr("sum(interaction_count) AS interaction_count"),
                expr("min(inserted_in) AS inserted_in"),
                expr("max(updated_in) AS updated_in"),
            )
        )
    return zone.commit(
        {
            "pairs": Upsert(pairs, PAIR_KEYS),
            "counted_rows": Append(new_rows, "event_ts"),
        }
    )


def store_catalogue(programs: DataFrame, zone: Zone) -> None:
    """Initialize the persisted catalogue from a full extract."""
    zone.commit({"records": extract_to_change_records(programs)})


def refresh_catalogue(changes: DataFrame, zone: Zone) -> DataFrame:
    """Apply inserts, updates and deletes and return the catalogue. Idempotent and independent of change order."""
    records = apply_changes(zone.latest().read("records"), changes)
    return get_listed_programs(zone.commit({"records": records}).read("records"))
