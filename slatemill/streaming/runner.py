"""Write a stream to a zone with exactly-once semantics, and replay a table as a stream."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from slatemill.limits import ROWS_PER_TASK
from slatemill.session import SESSION_OPTIONS
from slatemill.sources.scratch import materialize, scratch_scope
from slatemill.sources.tables import SCHEMAS
from slatemill.sources.zones import Changes, Snapshot, Zone

# Maximum input size per micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 64 << 30
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_HDFS_STATE_STORE_PROVIDER = "HDFSBackedStateStoreProvider"


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table: str, expected_rows: int | None = None
) -> DataFrame:
    """Read the Parquet files in ``landing_dir`` as a stream with the declared schema of ``table``.

    A stateful stream has one state store per shuffle partition, fixed for its lifetime, and every batch commits
    them all. ``expected_rows``, the estimated lifetime row count, therefore caps the number of partitions.
    Unbounded state doesn't belong on the heap, so Spark's default state store is replaced by RocksDB.
    Both overrides apply to a copy of the session that keeps all its other settings.
    """
    stream_session = spark.newSession()
    options = spark.conf.getAll
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY).endswith(_HDFS_STATE_STORE_PROVIDER):
        options[_STATE_STORE_PROVIDER_KEY] = SESSION_OPTIONS[_STATE_STORE_PROVIDER_KEY]
    if expected_rows is not None:
        n_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(expected_rows / ROWS_PER_TASK.of(spark)),
        )
        options[_SHUFFLE_PARTITIONS_KEY] = str(
            min(n_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
        )
    for key, value in options.items() - stream_session.conf.getAll.items():
        stream_session.conf.set(key, value)
    return (
        stream_session.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        .parquet(landing_dir)
    )


def process_available_batches(
    stream: DataFrame,
    zone: Zone,
    compute_changes: Callable[[DataFrame, Snapshot], Changes],
    stateful_mode: str | None = None,
) -> None:
    """Process all new data since the last call, committing the result of ``compute_changes`` per micro-batch.

    The zone's pointer records the batch id together with its changes. A batch that Spark replays after a
    restart is therefore detected and skipped, so rows are neither lost nor duplicated.

    ``stateful_mode`` is the output mode of a stateful stream. Its batches must be computed exactly once,
    so they are materialized first.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(zone.spark):
            if stateful_mode:
                batch = materialize(batch, zone.spark)
            snapshot = zone.latest()
            if batch_id > snapshot.facts.get("micro_batch", -1):
                zone.commit(compute_changes(batch, snapshot), {"micro_batch": batch_id})

    writer = stream.writeStream.foreachBatch(commit_batch).outputMode(
        stateful_mode or "append"
    )
    writer = writer.option("checkpointLocation", f"{zone.path}/_checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    df: DataFrame,
    order_by: str,
    landing_dir: str,
    job: Callable[[], None],
    n_deliveries: int = 3,
) -> None:
    """Backfill a streaming ``job`` by appending ``df`` to ``landing_dir`` in chunks, running the job after each.

    Chunks are roughly equal in size and ordered by the timestamp ``order_by``; ties stay in the same chunk.
    """
    micros = f"unix_micros({order_by})"
    quantiles = ", ".join(f"{i / n_deliveries}D" for i in range(1, n_deliveries + 1))
    (bounds,) = df.selectExpr(
        f"approx_percentile({micros}, array({quantiles}), 100)"
    ).first()
    predicates = [f"{micros} <= {bound}L" for bound in sorted(set(bounds or []))[:-1]]
    for previous_predicate, predicate in zip(
        ["false", *predicates], [*predicates, "true"]
    ):
        df.filter(f"NOT ({previous_predicate}) AND {predicate}").write.parquet(
            landing_dir, mode="append"
        )
        job()
