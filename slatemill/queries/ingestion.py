"""Queries for landing, loading, profiling and validating the input data."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from slatemill.errors import QualityGateError
from slatemill.functions.clock import SECONDS_PER_DAY
from slatemill.operators.profile import compute_exact_profile, compute_approx_profile
from slatemill.operators.quality import validate_interactions
from slatemill.plans.gates import INPUT_GATE, enforce_input_gate, store_quarantine
from slatemill.plans.ingestion import load_export, run_delivery_gate
from slatemill.queries.inputs import Inputs
from slatemill.settings import DEFAULTS
from slatemill.sources.exports import restore_catalogue_file, restore_interaction_files
from slatemill.sources.landing import land_extract, read_landed
from slatemill.sources.tables import (
    records_to_dataframe,
    read_with_schema_fallback,
    read_table,
)
from slatemill.sources.zones import Lake


def land_raw_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the landing zone, load the last day twice, and summarise the stored rows by source and date."""
    interactions = read_table(spark, data_dir, "interactions")
    landing_dir = Lake.scratch(spark, "landing").path("raw/landed")
    (max_landed_ts,) = interactions.selectExpr(
        "coalesce(unix_seconds(max(landed_at)), 0)"
    ).first()
    is_last_day = f"landed_at >= timestamp_seconds({max_landed_ts - max_landed_ts % SECONDS_PER_DAY}L)"
    for predicate in (f"NOT {is_last_day}", is_last_day, is_last_day):
        land_extract(interactions.filter(predicate), landing_dir)
    return (
        read_landed(spark, landing_dir)
        .groupBy("source_system", "dt")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT user_id) AS n_users"),
            expr("min(event_ts) AS min_event_ts"),
            expr("max(event_ts) AS max_event_ts"),
        )
    )


def load_interaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived tab-delimited interaction files into the Raw zone and return the stored table."""
    lake = Lake.scratch(spark, "interaction-files")
    restore_interaction_files(
        read_table(spark, data_dir, "interaction_lines"), lake.path("export")
    )
    return (
        load_export(lake.path("export"), lake, ("interactions",))
        .read("interactions")
        .fillna("", "file_name")
    )


def load_catalogue_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived pipe-delimited catalogue into the Raw zone and return each program with its primary category."""
    lake = Lake.scratch(spark, "catalogue-file")
    restore_catalogue_file(
        read_table(spark, data_dir, "catalogue_lines"), lake.path("export")
    )
    return load_export(lake.path("export"), lake, ("programs",)).read("programs")


def profile_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row profile of the raw interactions: volume, density and long-tail statistics."""
    inputs = Inputs(spark, data_dir)
    return compute_exact_profile(inputs.interactions, inputs.programs)


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the interactions per source system and overall, using approximate quantiles."""
    return compute_approx_profile(read_table(spark, data_dir, "interactions"))


def input_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the input quality gate and return its stored report, one row per check, even if the gate fails."""
    lake = Lake.scratch(spark, "input-gate")
    interactions = read_with_schema_fallback(spark, data_dir, "interactions")
    with suppress(QualityGateError):
        enforce_input_gate(
            interactions,
            read_table(spark, data_dir, "programs"),
            lake,
            DEFAULTS,
            quarantine=False,
        )
    report = lake.report(INPUT_GATE).latest()
    return records_to_dataframe(
        spark,
        [{**check, "rows_out": report["rows_out"]} for check in report["checks"]],
        "check_name STRING, severity STRING, passed BOOLEAN, n_violations BIGINT, n_total BIGINT, "
        "violation_fraction DOUBLE, rows_out BIGINT",
    )


def clean_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated interactions that pass all row-level checks, with integer ratings."""
    return Inputs(spark, data_dir).clean_rows()


def quarantine_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected interactions and return each with all its rejection reasons and dropped row count."""
    inputs = Inputs(spark, data_dir)
    validated_interactions = validate_interactions(
        inputs.interactions, inputs.programs, DEFAULTS
    )
    return store_quarantine(validated_interactions, Lake.scratch(spark, "quarantine"))


def extract_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violation counts and gate status for each source's daily extract, storing blocked extracts separately."""
    inputs = Inputs(spark, data_dir)
    return run_delivery_gate(
        inputs.interactions,
        inputs.programs,
        Lake.scratch(spark, "deliveries"),
        DEFAULTS,
    )
