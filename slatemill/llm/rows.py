"""Deduplication and anti-join helpers that handle null or duplicate ids and preserve all input columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by, struct

from slatemill.operators.joins import lookup_join
from slatemill.sources.scratch import materialize


def deduplicate_by_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values for each ``key``. All rows with a null key are kept.

    Shuffles only the key column, plus the full rows of any duplicate keys.
    """
    counts = df.select(key).dropna().groupBy(key).count()
    duplicate_keys = materialize(counts.filter("count > 1").select(key))
    if duplicate_keys.isEmpty():
        return df
    packed = df.select(struct("*").alias("row"), key, *order_by)
    duplicate_rows, unique_rows = (
        lookup_join(packed, duplicate_keys, [key], how)
        for how in ("left_semi", "left_anti")
    )
    deduped = duplicate_rows.groupBy(key).agg(
        max_by("row", struct(*order_by)).alias("row")
    )
    return unique_rows.select("row.*").union(deduped.select("row.*"))


def without(documents: DataFrame, key_sql: str, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with the single-column ``excluded_keys``, using ``key_sql`` as the join key."""
    packed = documents.select(
        struct("*").alias("row"), "doc_id", expr(key_sql).alias("identity")
    )
    return lookup_join(
        packed, materialize(excluded_keys.toDF("identity")), ["identity"], "left_anti"
    ).select("row.*")
