"""Loading and preprocessing steps shared by most queries, applied to a directory of input tables."""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from slatemill.functions.clock import timestamp_literal
from slatemill.models.hybrid import HybridModel
from slatemill.models.registry import ModelRegistry
from slatemill.operators import quality
from slatemill.operators.features import ConfidenceScale, build_user_histories
from slatemill.operators.pairs import (
    aggregate_to_pairs,
    holdout_split,
    train_rows,
    filter_to_history_window,
)
from slatemill.operators.popularity import compute_item_popularity
from slatemill.operators.training_set import TrainingSet
from slatemill.session import run_concurrently
from slatemill.settings import DEFAULTS, Settings
from slatemill.sources.exports import restore_catalogue_file, restore_interaction_files
from slatemill.sources.scratch import materialize, new_scratch_path
from slatemill.sources.tables import read_table
from slatemill.sources.zones import Lake

# Dates relative to the default run time, for queries that compare an earlier snapshot of the interactions with today's.
LAST_MONTH = "2025-12-01"
LAST_WEEK = "2025-12-25"
YESTERDAY = "2025-12-31"
TODAY = "2026-01-01"
TOMORROW = "2026-01-02"


@dataclass(frozen=True)
class Inputs:
    """The input tables in ``folder`` and the datasets derived from them using ``settings``."""

    spark: SparkSession
    folder: str
    settings: Settings = DEFAULTS
    landed_before: str | None = None

    def as_of(self, cutoff_date: str) -> Self:
        """Return a copy that excludes interactions landed on or after ``cutoff_date`` (ISO format)."""
        return replace(self, landed_before=cutoff_date)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def programs(self) -> DataFrame:
        return self.table("programs")

    @cached_property
    def interactions(self) -> DataFrame:
        df = self.table("interactions")
        return (
            df.filter(f"landed_at < {timestamp_literal(self.landed_before)}")
            if self.landed_before
            else df
        )

    def valid_rows(self) -> DataFrame:
        return quality.valid_rows(self.interactions, self.programs, self.settings)

    def clean_rows(self) -> DataFrame:
        return quality.clean_rows(self.interactions, self.programs, self.settings)

    def pairs(self) -> DataFrame:
        return aggregate_to_pairs(
            filter_to_history_window(self.clean_rows(), self.settings)
        )

    def split(self) -> DataFrame:
        return holdout_split(self.pairs(), self.settings)

    def train_rows(self) -> DataFrame:
        return train_rows(self.split())

    def histories(self) -> DataFrame:
        return build_user_histories(self.pairs(), self.programs, self.settings)

    def matrix(self, *extra_columns: str) -> DataFrame:
        """Fit a confidence scale on the training rows and apply it, keeping any ``extra_columns`` from the pairs."""
        train = materialize(
            self.train_rows().select(
                "user_id", "item_id", "rating", "event_ts", *extra_columns
            )
        )
        return ConfidenceScale.fit(train, self.settings).apply(train)

    def popularity(self) -> DataFrame:
        return compute_item_popularity(self.matrix(), self.programs)

    def training_set(self) -> TrainingSet:
        return TrainingSet.from_pairs(self.pairs(), self.programs, self.settings)

    def saved_model(
        self, lake: Lake, training_set: TrainingSet | None = None
    ) -> HybridModel:
        """Fit a hybrid model and save it to ``lake``, versioned by the cutoff date or, if unset, the run time."""
        settings = replace(
            self.settings, run_time=self.landed_before or self.settings.run_time
        )
        return ModelRegistry(lake).save(
            HybridModel.fit(training_set or self.training_set(), settings),
            settings.batch_id,
        )

    def n_pilot_users(self) -> int:
        """Count the users in the online experiment, all of whom a served batch must cover."""
        return self.table("user_profiles").filter("pilot_arm IS NOT NULL").count()

    def restored_export(self) -> str:
        """Rebuild the export files from their archived lines in a new scratch directory and return its path."""
        export_dir = new_scratch_path(self.spark, "export")
        run_concurrently(
            self.spark,
            lambda: restore_interaction_files(
                self.table("interaction_lines"), export_dir
            ),
            lambda: restore_catalogue_file(self.table("catalogue_lines"), export_dir),
        )
        return export_dir
