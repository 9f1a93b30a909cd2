"""Equi-joins that handle skewed join keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from slatemill.limits import BROADCAST_BYTES, BROADCAST_ROWS, ROWS_PER_TASK
from slatemill.sources.scratch import materialize

# Only the most frequent keys are salted. Any other key has less than a ten-thousandth of the rows.
MAX_HOT_KEYS = 10_000
SMALL_TABLE_BYTES = 2 << 20


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a stored table, or a selection or aggregate of one, is within the broadcast limits.

    A few compressed megabytes can hold many rows, so the row count is also checked for all but tiny tables.
    """
    spark = df.sparkSession
    n_bytes = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if n_bytes > BROADCAST_BYTES.of(spark):
        return False
    return n_bytes <= SMALL_TABLE_BYTES or df.count() <= BROADCAST_ROWS.of(spark)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed join keys, to ``lookup``, which has few rows per key.

    A small ``lookup`` is broadcast. Otherwise the hot keys of ``df`` are counted and salted, and only
    their lookup rows are replicated. ``how`` is inner, left, left_semi or left_anti.
    """
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`lookup_join` but always salt hot keys, for a ``lookup`` whose size scales with ``df``."""
    key_hash = expr(f"xxhash64({', '.join(on)})")
    hot_keys = broadcast(materialize(_find_hot_keys(df.withColumn("_key", key_hash))))

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        joined = input_df.withColumn("_key", key_hash).join(hot_keys, "_key", "left")
        return joined.selectExpr(*input_df.columns, f"{salt_expr} AS _salt")

    # Hash only exact-valued columns so the salt is deterministic and a retried task partitions rows identically.
    hash_cols = [
        name
        for name, dtype in df.dtypes
        if dtype in ("int", "bigint", "string", "date", "timestamp")
    ]
    salted = add_salt(df, f"pmod(hash({', '.join(hash_cols)}), coalesce(_ways, 1))")
    replicated = add_salt(lookup, "explode(sequence(0, coalesce(_ways, 1) - 1))")
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame) -> DataFrame:
    """Return the ``_key`` values with too many rows for one task, and the number of salt buckets for each."""
    spark = df.sparkSession
    rows_per_task = ROWS_PER_TASK.of(spark)
    max_buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        df.groupBy("_key")
        .agg(expr("count(*) AS n_rows"))
        .filter(f"n_rows > {rows_per_task}")
    )
    hot_keys = counts.orderBy(desc("n_rows")).limit(MAX_HOT_KEYS)
    n_buckets_expr = (
        f"CAST(least(ceil(n_rows / {rows_per_task}), {max_buckets}) AS INT) AS _ways"
    )
    return hot_keys.selectExpr("_key", n_buckets_expr)
