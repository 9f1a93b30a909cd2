"""The append-only landing area of the Raw zone, partitioned by source system and UTC date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from slatemill.functions.clock import utc_day
from slatemill.functions.text import safe_folder_name_sql
from slatemill.limits import ROWS_PER_TASK
from slatemill.sources.files import count_glob_matches, exists
from slatemill.sources.tables import SCHEMAS

_PARTITION_COLUMNS = ["source", "dt"]
_SCHEMA = f"{SCHEMAS['interactions']}, source STRING, dt DATE"


def land_extract(extract: DataFrame, folder: str) -> None:
    """Append the rows of ``extract`` that are not already in ``folder``, leaving their values unchanged.

    Rows are compared as a multiset, and only against their own date partitions. The write is idempotent: a rerun
    adds nothing, a retry after a failure adds the missing rows, and a second extract for a date preserves the first.
    """
    df = extract.selectExpr(
        "*",
        f"{safe_folder_name_sql('source_system')} AS source",
        f"{utc_day('landed_at')} AS dt",
    )
    landed_partitions = _find_landed_partitions(df, folder)
    if landed_partitions:
        reader = extract.sparkSession.read.schema(_SCHEMA).option("basePath", folder)
        df = _multiset_difference(df, reader.parquet(*landed_partitions))
    # Rebalance so that a small partition is written as one file and a large one is split across tasks.
    df.hint("rebalance", *_PARTITION_COLUMNS).write.parquet(
        folder, mode="append", partitionBy=_PARTITION_COLUMNS
    )


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Read all landed interactions with their date column ``dt``, which supports partition pruning."""
    return spark.read.schema(_SCHEMA).parquet(folder).drop("source")


def _multiset_difference(incoming: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the multiset difference. Unlike ``exceptAll``, this expands large duplicate groups across many tasks."""
    chunk_size = ROWS_PER_TASK.of(incoming.sparkSession)
    return (
        incoming.selectExpr("*", "1 AS n")
        .unionByName(landed.selectExpr("*", "-1 AS n"))
        .groupBy(incoming.columns)
        .agg(expr("sum(n) AS n"))
        .filter("n > 0")
        .selectExpr("*", f"explode(sequence(0, n - 1, {chunk_size})) AS first_copy")
        .repartition(*incoming.columns, "first_copy")
        .selectExpr(
            *incoming.columns,
            f"explode(sequence(1, least(n - first_copy, {chunk_size}))) AS copy",
        )
        .drop("copy")
    )


def _find_landed_partitions(df: DataFrame, folder: str) -> list[str]:
    """Return a glob pattern for each date in ``df`` that already has a partition in ``folder``."""
    spark = df.sparkSession
    if not exists(spark, folder):
        return []
    days = df.select("dt").distinct().selectExpr("CAST(dt AS STRING)").collect()
    patterns = [f"{folder}/source=*/dt={day}" for (day,) in days]
    return [pattern for pattern in patterns if count_glob_matches(spark, pattern)]
