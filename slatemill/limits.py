"""Size thresholds for choosing an execution strategy. They affect query plans, never results.

Each is read from the Spark session config, so it can be tuned per cluster like any other Spark setting.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer Spark setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum on-disk size and row count for the broadcast side of a join.
BROADCAST_BYTES = Limit("spark.slatemill.broadcastBytes", 16 << 20)
BROADCAST_ROWS = Limit("spark.slatemill.broadcastRows", 1_000_000)
# Maximum size of a dense array held by a single task or the driver.
MATRIX_BYTES = Limit("spark.slatemill.matrixBytes", 128 << 20)
# Target rows per task. A skewed join key with more rows than this is split across tasks.
ROWS_PER_TASK = Limit("spark.slatemill.rowsPerTask", 100_000)
# Maximum history length served from a ranking's shared top-N. Users with longer histories are joined to the ranking.
HEAD_HISTORY = Limit("spark.slatemill.headHistory", 2048)
# Maximum on-disk size of slates (about a million rows) for an uncompressed CSV preview. Larger ones are gzipped.
PLAIN_PREVIEW_BYTES = Limit("spark.slatemill.plainPreviewBytes", 6 << 20)
# On-disk size of the data that one task sorts or deduplicates. It is roughly 20x larger in memory.
TASK_FILE_BYTES = Limit("spark.slatemill.taskFileBytes", 8 << 20)
