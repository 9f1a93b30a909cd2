"""Input size estimation without scanning the data, and repartitioning that scales with the input size."""

import math

from pyspark.sql import DataFrame

from slatemill.limits import TASK_FILE_BYTES


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of ``df``. Non-file sources and streams count as 0 bytes."""
    if df.isStreaming:
        return 0
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        int(str(source.stats().sizeInBytes()))
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash partition ``df`` by ``keys``, scaling the partition count so partition size doesn't grow with the input.

    Grouping by these keys, or a superset of them, then needs no further shuffle. When most groups are single rows,
    this also avoids a map-side aggregation that would hold a whole split in a hash table and barely reduce the shuffle.
    """
    return df.repartition(*_get_num_partitions(df), *keys)


def sort_by_range(df: DataFrame, *keys: str) -> DataFrame:
    """Sort ``df`` by ``keys`` using range partitions whose size doesn't grow with the input."""
    return df.repartitionByRange(*_get_num_partitions(df), *keys).sortWithinPartitions(
        *keys
    )


def _get_num_partitions(df: DataFrame) -> list[int]:
    """Return the partition count for ``df`` as a one-element list, or an empty list if Spark's default is enough."""
    spark = df.sparkSession
    min_partitions = math.ceil(get_input_bytes(df) / TASK_FILE_BYTES.of(spark))
    return (
        [max(min_partitions, spark.sparkContext.defaultParallelism)]
        if min_partitions > 1
        else []
    )
