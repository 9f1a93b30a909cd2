"""Test that streaming jobs produce the same tables regardless of arrival order or crashes."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from slatemill.operators.served import collect_served_slates
from slatemill.queries.catalog import discover_statements
from slatemill.queries.inputs import Inputs
from slatemill.settings import DEFAULTS
from slatemill.sources.zones import Zone
from slatemill.streaming.feedback import attribute_clicks
from slatemill.streaming.interactions import (
    track_popularity,
    track_user_features,
    validate_landing,
)
from slatemill.streaming.requests import answer_from_published, track_service_health
from slatemill.streaming.runner import read_landing_stream
from tests.support import assert_same_rows, configured, run_sql

SIDE_TABLES = {
    "rejected": """
        SELECT DISTINCT request_id, IF(user_id IS NULL, 'missing_user', 'k_out_of_range') AS reason
        FROM slate_requests WHERE user_id IS NULL OR k < 1 OR k > 50
    """,
    "set_aside": """
        SELECT DISTINCT event_id,
               CASE WHEN user_id IS NULL THEN 'signed_out'
                    WHEN received_at < occurred_at THEN 'received_before_it_occurred'
                    WHEN received_at > occurred_at + INTERVAL 24 HOUR THEN 'received_too_late' END AS reason
        FROM slate_feedback WHERE reason IS NOT NULL
    """,
}


class CrashBeforeCommit(Zone):
    def commit(self, changes, facts):
        raise RuntimeError("planned crash")


class CrashAfterCommit(Zone):
    def commit(self, changes, facts):
        super().commit(changes, facts)
        raise RuntimeError("planned crash")


@pytest.mark.parametrize(
    "job, source, table, statement",
    [
        (validate_landing, "interactions", "clean", "clean_interactions"),
        (track_popularity, "interactions", "popularity", "stream_popularity"),
        (track_user_features, "interactions", "users", "stream_user_features"),
        (
            partial(track_service_health, settings=DEFAULTS),
            "slate_requests",
            "hours",
            "stream_service_health",
        ),
        (answer_from_published, "slate_requests", "answers", "stream_slate_lookup"),
        (attribute_clicks, "slate_feedback", "clicks", "stream_click_attribution"),
    ],
    ids=[
        "landing",
        "popularity",
        "user features",
        "service health",
        "lookup",
        "clicks",
    ],
)
def test_exactly_once_with_out_of_order_data_and_crashes(
    spark, lake, awkward_dir, job, source, table, statement
):
    inputs = Inputs(spark, awkward_dir)
    landing_dir = lake.path("landing")
    zone = lake.zone("output")
    if source == "interactions":
        job = partial(job, programs=inputs.programs, settings=DEFAULTS)
    elif job is answer_from_published:
        slates_df = collect_served_slates(inputs.table("served_slates"))
        job = partial(
            job, slates=slates_df, items=inputs.popularity(), settings=DEFAULTS
        )

    source_rows = inputs.table(source).toArrow()
    for batch_index, failing_zone_cls in enumerate(
        [None, CrashAfterCommit, CrashBeforeCommit]
    ):
        batch = source_rows.take(list(range(batch_index, len(source_rows), 3)))
        spark.createDataFrame(batch).coalesce(2).write.parquet(
            landing_dir, mode="append"
        )
        if failing_zone_cls:
            with pytest.raises(StreamingQueryException, match="planned crash"):
                job(
                    read_landing_stream(spark, landing_dir, source),
                    zone=failing_zone_cls(spark, zone.path),
                )
        job(read_landing_stream(spark, landing_dir, source), zone=zone)

    expected = run_sql(discover_statements()[statement], awkward_dir)
    assert zone.latest().version == 3
    assert_same_rows(zone.latest().read(table).select(expected.column_names), expected)
    for name in SIDE_TABLES.keys() & zone.latest().tables.keys():
        expected = run_sql(SIDE_TABLES[name], awkward_dir)
        assert len(expected) > 0
        assert_same_rows(
            zone.latest().read(name).select(expected.column_names), expected
        )


def test_small_stream_uses_fewer_state_partitions_without_modifying_session(
    spark, tmp_path
):
    key = "spark.sql.shuffle.partitions"
    with configured(spark, {key: 5000}):
        small_df, large_df = (
            read_landing_stream(spark, str(tmp_path), "slate_requests", n)
            for n in (10, 10**12)
        )
        assert (
            int(small_df.sparkSession.conf.get(key))
            == spark.sparkContext.defaultParallelism
        )
        assert large_df.sparkSession.conf.get(key) == spark.conf.get(key) == "5000"


def test_stream_defaults_to_rocksdb_state_store_and_inherits_other_settings(
    spark, tmp_path
):
    key = "spark.sql.streaming.stateStore.providerClass"
    default_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    with configured(spark, {key: default_provider, "spark.slatemill.rowsPerTask": 7}):
        stream_conf = read_landing_stream(
            spark, str(tmp_path), "slate_requests"
        ).sparkSession.conf
        assert (
            stream_conf.get(key).endswith("RocksDBStateStoreProvider")
            and spark.conf.get(key) == default_provider
        )
        assert stream_conf.get("spark.slatemill.rowsPerTask") == "7"
