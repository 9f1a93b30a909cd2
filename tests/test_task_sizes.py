"""Test that task counts scale with input size for stages that hold rows in memory."""

import pytest
from pyspark.sql.functions import spark_partition_id

from slatemill.limits import TASK_FILE_BYTES
from slatemill.monitoring.incidents import get_request_outcomes
from slatemill.operators import quality
from slatemill.operators.pairs import aggregate_to_pairs
from slatemill.operators.sizing import get_input_bytes
from slatemill.settings import DEFAULTS
from slatemill.sources.scratch import materialize
from tests.support import override_limits, get_physical_plan

N_EVENTS = 6000


def make_duplicated_event_log(spark, user_id_expr="id % 500", item_id_expr="id % 7"):
    """Return a materialized event log in which every event appears twice."""
    events_df = spark.range(2 * N_EVENTS).selectExpr(f"id % {N_EVENTS} AS id")
    id_exprs = (
        f"bigint({user_id_expr}) AS user_id",
        f"bigint({item_id_expr}) AS item_id",
    )
    return materialize(
        events_df.selectExpr(*id_exprs, "3D AS rating", "1750000000 + id AS event_ts")
    )


def get_partition_sizes(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("ids", [(), ("NULL", "NULL")], ids=["sound", "without_ids"])
def test_duplicate_counting_scales_partitions_with_input_size(spark, ids):
    events_df = make_duplicated_event_log(spark, *ids)
    with override_limits(spark, {TASK_FILE_BYTES: get_input_bytes(events_df) // 30}):
        validated_df = quality.validate_interactions(
            events_df, spark.range(7).toDF("item_id"), DEFAULTS
        )
    sizes = get_partition_sizes(validated_df.filter("n_copies = 2"))
    assert sum(sizes) == N_EVENTS and max(sizes) < N_EVENTS / 15


def test_request_deduplication_scales_partitions_with_input_size(spark):
    columns = (
        f"id % {N_EVENTS} AS request_id",
        "timestamp_seconds(0) AS requested_at",
        "false AS server_error",
    )
    requests_df = materialize(spark.range(2 * N_EVENTS).selectExpr(*columns))
    with override_limits(spark, {TASK_FILE_BYTES: get_input_bytes(requests_df) // 30}):
        sizes = get_partition_sizes(get_request_outcomes(requests_df))
    assert sum(sizes) == N_EVENTS and max(sizes) < N_EVENTS / 15


def test_pair_aggregation_shuffles_once_and_scales_partitions_with_input_size(spark):
    events_df = make_duplicated_event_log(spark)
    with override_limits(spark, {TASK_FILE_BYTES: get_input_bytes(events_df) // 30}):
        pairs_df = aggregate_to_pairs(
            quality.clean_rows(events_df, spark.range(7).toDF("item_id"), DEFAULTS)
        )
    assert get_physical_plan(pairs_df).count("hashpartitioning(") == 1
    sizes = get_partition_sizes(pairs_df)
    assert sum(sizes) == 3500 and max(sizes) < 3500 / 15
    assert pairs_df.selectExpr("sum(interaction_count)").first()[0] == N_EVENTS
