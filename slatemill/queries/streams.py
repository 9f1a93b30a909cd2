"""Streaming jobs backfilled from the source tables. Each job is stopped and resumed between input batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slatemill.operators.served import collect_served_slates
from slatemill.queries.inputs import Inputs
from slatemill.session import run_concurrently
from slatemill.settings import DEFAULTS
from slatemill.sources.scratch import materialize
from slatemill.sources.zones import Lake, Snapshot
from slatemill.streaming import feedback, interactions, requests
from slatemill.streaming.runner import read_landing_stream, replay

_ARRIVAL_TIME_COLUMNS = {
    "interactions": "landed_at",
    "slate_requests": "requested_at",
    "slate_feedback": "received_at",
}


def stream_validate_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate and clean rows in the interaction stream by source and day."""
    return interactions.summarize_landing(
        _backfill_interactions(spark, data_dir, interactions.validate_landing)
    )


def stream_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all interactions and return the resulting popularity table."""
    return _backfill_interactions(spark, data_dir, interactions.track_popularity).read(
        "popularity"
    )


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The online user features after all interactions have streamed through them."""
    return _backfill_interactions(
        spark, data_dir, interactions.track_user_features
    ).read("users")


def stream_slate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses to streamed requests using published slates, falling back to popular programs."""
    inputs = Inputs(spark, data_dir)
    slates, items = run_concurrently(
        spark,
        lambda: materialize(collect_served_slates(inputs.table("served_slates"))),
        inputs.popularity,
    )
    job = partial(
        requests.answer_from_published, slates=slates, items=items, settings=DEFAULTS
    )
    return _backfill_requests(inputs, job).read("answers")


def stream_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volume, error and latency metrics from the lookup service's streamed request log."""
    job = partial(requests.track_service_health, settings=DEFAULTS)
    return _backfill_requests(Inputs(spark, data_dir), job).read("hours")


def stream_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click in the feedback stream with its attributed impression, if any."""
    return _backfill(
        Inputs(spark, data_dir), "slate_feedback", feedback.attribute_clicks
    ).read("clicks")


def _backfill_interactions(
    spark: SparkSession, data_dir: str, job: Callable[..., None]
) -> Snapshot:
    inputs = Inputs(spark, data_dir)
    return _backfill(
        inputs,
        "interactions",
        partial(job, programs=inputs.programs, settings=DEFAULTS),
    )


def _backfill_requests(inputs: Inputs, job: Callable[..., None]) -> Snapshot:
    return _backfill(
        inputs,
        "slate_requests",
        job,
        expected_rows=inputs.table("slate_requests").count(),
    )


def _backfill(
    inputs: Inputs,
    table_name: str,
    job: Callable[..., None],
    expected_rows: int | None = None,
) -> Snapshot:
    lake = Lake.scratch(inputs.spark, "stream")
    landing_path = lake.path("landing")
    output_zone = lake.zone("output")

    def process_available_data() -> None:
        job(
            read_landing_stream(inputs.spark, landing_path, table_name, expected_rows),
            zone=output_zone,
        )

    replay(
        inputs.table(table_name),
        _ARRIVAL_TIME_COLUMNS[table_name],
        landing_path,
        process_available_data,
    )
    return output_zone.latest()
