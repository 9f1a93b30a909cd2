"""Ingestion into the Raw zone and quarantine of invalid deliveries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from slatemill.operators.joins import lookup_join
from slatemill.operators.profile import compute_exact_profile
from slatemill.operators.quality import (
    cast_to_event_schema,
    validate_deliveries,
    find_invalid_columns,
    with_delivery_day,
)
from slatemill.settings import Settings
from slatemill.sources.exports import read_catalogue_file, read_interaction_files
from slatemill.sources.tables import read_with_schema_fallback, read_table, table_path
from slatemill.sources.zones import Lake, ExternalFiles, Snapshot

_EXPORT_READERS = {
    "interactions": read_interaction_files,
    "programs": read_catalogue_file,
}


@dataclass(frozen=True)
class Source:
    """Input location for a batch: a folder of either Parquet tables or delimited export files."""

    folder: str
    is_export: bool = False


def load_raw(source: Source, lake: Lake) -> Snapshot:
    """Snapshot the source's ``interactions`` and ``programs`` into the Raw zone.

    The catalogue is overwritten in place at the source, so it is copied. The interaction log is append-only,
    so its current files are referenced instead.
    """
    if source.is_export:
        return load_export(source.folder, lake)
    interactions = read_with_schema_fallback(lake.spark, source.folder, "interactions")
    interaction_files = ExternalFiles(
        interactions, table_path(source.folder, "interactions")
    )
    return lake.zone("raw").commit(
        {
            "interactions": interaction_files,
            "programs": read_table(lake.spark, source.folder, "programs"),
        }
    )


def load_export(
    export_folder: str, lake: Lake, tables: tuple[str, ...] = tuple(_EXPORT_READERS)
) -> Snapshot:
    """Parse export files into CSV tables in the Raw zone, replacing any previous load.

    Malformed lines are written alongside each table as ``rejected_<table>``.
    """
    changes = {}
    for table in tables:
        changes[table], changes[f"rejected_{table}"] = _EXPORT_READERS[table](
            lake.spark, export_folder
        )
    return lake.zone("raw").commit(changes, file_format="csv")


def run_delivery_gate(
    interactions: DataFrame, programs: DataFrame, lake: Lake, settings: Settings
) -> DataFrame:
    """Validate each source's daily delivery, quarantine blocked deliveries in full, and return the report."""
    validation_results = validate_deliveries(interactions, programs, settings)
    report = (
        lake.zone("reports/deliveries")
        .commit({"verdicts": validation_results})
        .read("verdicts")
    )
    join_keys = ["source_system", "dt"]
    dated_interactions = with_delivery_day(interactions)
    blocked_deliveries = report.filter("blocked").select(*join_keys)
    lake.zone("deliveries").commit(
        {
            "accepted": lookup_join(
                dated_interactions, blocked_deliveries, join_keys, "left_anti"
            ),
            "blocked": lookup_join(
                dated_interactions, blocked_deliveries, join_keys, "left_semi"
            ),
        }
    )
    return report


def store_profile_report(
    interactions: DataFrame, programs: DataFrame, lake: Lake
) -> None:
    """Persist size, sparsity and long-tail statistics for the raw interactions, unless their schema is invalid."""
    if not find_invalid_columns(interactions):
        lake.report("profile").append(
            compute_exact_profile(cast_to_event_schema(interactions), programs)
            .first()
            .asDict()
        )
