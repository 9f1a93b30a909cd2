"""Queries for batch quality gates, publishing, lineage, rollback and model promotion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from slatemill.operators.lineage import replay_promotion_decisions, trace_batch_lineage
from slatemill.plans.gates import report_scored_batches
from slatemill.plans.publishing import (
    PublishedSlates,
    import_historical_batches,
    publish_passing_batches,
    roll_back,
)
from slatemill.queries.inputs import Inputs
from slatemill.settings import DEFAULTS
from slatemill.sources.tables import records_to_dataframe, read_table
from slatemill.sources.zones import Lake


def post_scoring_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five post-scoring check results and the overall pass/fail status of each served batch."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark, "post-scoring")
    served_slates = inputs.table("served_slates")
    reports = report_scored_batches(
        served_slates, inputs.programs, inputs.n_pilot_users(), lake, DEFAULTS
    )
    return records_to_dataframe(
        spark,
        [{**report, **check} for report in reports for check in report["checks"]],
        "batch_id STRING, check_name STRING, severity STRING, n_observed BIGINT, passed BOOLEAN, "
        "batch_passed BOOLEAN",
    )


def publish_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the served batches that pass the quality gate and summarise each batch from the published table."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark, "publishing")
    served_slates = inputs.table("served_slates")
    reports = publish_passing_batches(
        served_slates, inputs.programs, inputs.n_pilot_users(), lake, DEFAULTS
    )

    published = PublishedSlates(lake)
    batches = records_to_dataframe(
        spark, reports, "batch_id STRING, model_version STRING"
    )
    grouped_by_batch = published.all_batches().groupBy("batch_id")
    batch_counts = grouped_by_batch.agg(
        expr("count(DISTINCT user_id) AS n_users"), expr("count(*) AS n_rows")
    )
    return (
        batches.join(batch_counts, "batch_id", "left")
        .withColumn("live_batch_id", lit(published.live_batch_id()))
        .selectExpr(
            "batch_id",
            "model_version",
            "n_rows IS NOT NULL AS published",
            "coalesce(n_users, 0) AS n_users_scored",
            "coalesce(n_rows, 0) AS n_recommendation_rows",
            "batch_id <=> live_batch_id AS is_latest",
        )
    )


def rollback_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the latest served batch and return the restored slates, or no rows if there is no rollback target."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark, "rollback")
    import_historical_batches(
        inputs.table("served_slates"),
        inputs.programs,
        inputs.n_pilot_users(),
        lake,
        DEFAULTS,
    )
    published = PublishedSlates(lake)
    withdrawn_batch_id = published.live_batch_id()
    restored_batch = roll_back(
        withdrawn_batch_id, inputs.table("model_versions"), published
    )
    live_slates = published.live().withColumn(
        "withdrawn_batch_id", lit(withdrawn_batch_id).cast("string")
    )
    return live_slates.filter(lit(restored_batch is not None))


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each registered model's promotion decision against the minimum NDCG and the incumbent."""
    decisions = replay_promotion_decisions(
        read_table(spark, data_dir, "model_versions"), DEFAULTS
    )
    snapshot = (
        Lake.scratch(spark, "promotion")
        .zone("registry/decisions")
        .commit({"decisions": decisions})
    )
    return snapshot.read("decisions").drop("entry_no")


def batch_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each served batch to its model version, code revision, data fingerprint and evaluation metric."""
    inputs = Inputs(spark, data_dir)
    return trace_batch_lineage(
        inputs.table("served_slates"), inputs.table("model_versions")
    )
