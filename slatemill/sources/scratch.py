"""Scratch storage for intermediate results in the cluster's shared ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from slatemill.errors import SlatemillError
from slatemill.sources.files import resolve_hadoop_path

# Scratch tables can be as large as the interaction log but are read only a few times, so use the fastest zstd level.
_SCRATCH_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}
_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path that is accessible to all executors."""
    return f"{_get_shared_root(spark).rstrip('/')}/slatemill/{label}-{uuid.uuid4().hex}"


def materialize(
    frame: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back, optionally in another session.

    Unlike a cache, the table survives executor loss, supports column pruning and gives the optimizer accurate
    size statistics. Its folder is deleted when the application or an enclosing :func:`scratch_scope` exits.
    """
    spark = spark or frame.sparkSession
    folder = new_scratch_path(spark, "intermediate")
    frame.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(
        folder, mode="errorifexists", partitionBy=partition_by
    )
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    _scoped_scratch_paths.get([]).append(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def materialize_with_metrics(
    frame: DataFrame,
    *metric_exprs: str,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` via ``store`` and return it with metrics observed during the write (no extra pass)."""
    observation = Observation()
    materialized = store(frame.observe(observation, *map(expr, metric_exprs)))
    return materialized, observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that this thread materialized within the block. Intended for long-running jobs."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder in scratch_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise SlatemillError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    """Return a temporary folder for local mode, where all tasks run on this machine."""
    return tempfile.mkdtemp(prefix="slatemill-")
