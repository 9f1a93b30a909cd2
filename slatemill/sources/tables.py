"""Input tables and their declared schemas. Each table is a Parquet file or folder named ``<name>.parquet``."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_PROGRAM_RECORD_SCHEMA = (
    "item_name STRING, category STRING, venue STRING, age_band STRING, fee_cents INT, season STRING, "
    "valid_from DATE, valid_to DATE, banned BOOLEAN"
)

SCHEMAS = {
    "interactions": (
        "user_id BIGINT, item_id BIGINT, rating DOUBLE, event_ts BIGINT, source_system STRING, "
        "landed_at TIMESTAMP"
    ),
    "programs": f"item_id BIGINT, {_PROGRAM_RECORD_SCHEMA}",
    "program_changes": (
        f"change_id BIGINT, item_id BIGINT, changed_at TIMESTAMP, is_removal BOOLEAN, {_PROGRAM_RECORD_SCHEMA}"
    ),
    "interaction_lines": "line_id BIGINT, file_name STRING, raw_line STRING",
    "catalogue_lines": "line_id BIGINT, raw_line STRING",
    "user_profiles": (
        "user_id BIGINT, district STRING, age_band STRING, stated_categories ARRAY<STRING>, pilot_arm STRING"
    ),
    "suppressions": "user_id BIGINT, starts_at TIMESTAMP, ends_at TIMESTAMP, reason STRING",
    "served_slates": (
        "user_id BIGINT, slate_rank INT, item_id BIGINT, score DOUBLE, category STRING, model_path STRING, "
        "batch_id STRING, generated_at TIMESTAMP"
    ),
    "slate_feedback": (
        "event_id BIGINT, user_id BIGINT, item_id BIGINT, batch_id STRING, slate_rank INT, "
        "event_kind STRING, occurred_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "slate_requests": (
        "request_id BIGINT, user_id BIGINT, k INT, requested_at TIMESTAMP, latency_ms INT, "
        "server_error BOOLEAN"
    ),
    "editorial_picks": "item_id BIGINT, pick_rank INT, starts_at TIMESTAMP, ends_at TIMESTAMP",
    "interleaving_lists": (
        "user_id BIGINT, item_id BIGINT, slate_rank INT, team STRING, trial_id STRING, served_at TIMESTAMP"
    ),
    "interleaving_feedback": (
        "event_id BIGINT, user_id BIGINT, item_id BIGINT, trial_id STRING, event_kind STRING, occurred_at TIMESTAMP"
    ),
    "model_versions": (
        "entry_no BIGINT, model_version STRING, created_at TIMESTAMP, env STRING, git_sha STRING, "
        "data_fingerprint STRING, approval STRING, "
        "model_config STRUCT<n_factors: INT, random_state: INT, cold_start_min_interactions: INT>, "
        "metrics STRUCT<k: INT, precision_at_k: DOUBLE, recall_at_k: DOUBLE, map_at_k: DOUBLE, "
        "ndcg_at_k: DOUBLE, coverage: DOUBLE, diversity: DOUBLE>"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_with_schema_fallback(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or on a mismatch, the declared columns present with inferred types.

    Always applying the declared schema would fill a missing column with nulls and hide it from schema validation.
    """
    declared_df = read_table(spark, folder, name)
    inferred_df = spark.read.parquet(table_path(folder, name))
    if set(declared_df.dtypes) <= set(inferred_df.dtypes):
        return declared_df
    return inferred_df.select(
        [column for column in declared_df.columns if column in inferred_df.columns]
    )


def records_to_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Convert a small set of records, such as report rows, to a DataFrame. Missing fields become null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )
