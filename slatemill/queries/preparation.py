"""Data preparation queries for user-item pairs, holdout splits and the catalogue."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from slatemill.functions.clock import timestamp_literal
from slatemill.operators.catalogue import with_attributes_as_of
from slatemill.operators.quality import EVENT_COLUMNS
from slatemill.plans.preparation import (
    merge_increment,
    refresh_catalogue,
    store_catalogue,
    store_standard,
)
from slatemill.queries.inputs import LAST_MONTH, YESTERDAY, Inputs
from slatemill.settings import DEFAULTS
from slatemill.sources.zones import Lake


def standardize_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per user and program to the Standard zone and read the result back."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark, "standard")
    return store_standard(inputs.clean_rows(), inputs.programs, lake, DEFAULTS).read(
        "pairs"
    )


def temporal_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each user's pairs chronologically and assign the latest 20% to the test split."""
    return (
        Inputs(spark, data_dir).split().select(*EVENT_COLUMNS, "event_index", "split")
    )


def random_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user-item pairs, with a seeded random 20% per user assigned to the test split."""
    inputs = Inputs(spark, data_dir, replace(DEFAULTS, split_strategy="random"))
    return inputs.split().select(*EVENT_COLUMNS, "n_test", "split")


def merge_standard_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the interaction log in three increments, replay the second, and return the stored pairs."""
    inputs = Inputs(spark, data_dir)
    zone = Lake.scratch(spark, "increments").zone("standard")
    increment_filters = {
        1: f"landed_at < {timestamp_literal(LAST_MONTH)}",
        2: f"landed_at >= {timestamp_literal(LAST_MONTH)} AND landed_at < {timestamp_literal(YESTERDAY)}",
        3: f"landed_at >= {timestamp_literal(YESTERDAY)}",
    }
    for increment_id in (1, 2, 3, 2):
        merge_increment(
            inputs.interactions.filter(increment_filters[increment_id]),
            increment_id,
            inputs.programs,
            zone,
            DEFAULTS,
        )
    return zone.latest().read("pairs")


def upsert_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed's inserts, updates and deletes and return the stored catalogue."""
    inputs = Inputs(spark, data_dir)
    zone = Lake.scratch(spark, "catalogue").zone("catalogue")
    store_catalogue(inputs.programs, zone)
    return refresh_catalogue(inputs.table("program_changes"), zone)


def point_in_time_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each clean interaction with its program's category, venue and fee as of the event time."""
    inputs = Inputs(spark, data_dir)
    changes = inputs.table("program_changes")
    return with_attributes_as_of(
        inputs.clean_rows(),
        inputs.programs,
        changes,
        ["category", "venue", "fee_cents"],
    )
