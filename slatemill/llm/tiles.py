"""Tiling for all-pairs comparison within hash buckets, with bounded task size and no shuffling of pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.operators.joins import lookup_join
from slatemill.sources.scratch import materialize


def assign_tiles(df: DataFrame, bucket_cols: Sequence[str], capacity: int) -> DataFrame:
    """Replicate each row to the tiles, keyed by ``low`` and ``high``, needed to compare it with the rest of its bucket.

    Rows have an ``id``, a ``weight`` and a ``clan``, a group whose internal comparisons are already resolved. Buckets
    over ``capacity`` are split into chunks of roughly that weight, identified by ``chunk``. A tile holds two chunks,
    or one if ``low`` equals ``high``. Each pair of rows from different groups is compared in exactly one tile.
    Chunks of a bucket's largest group are not paired with each other, so a huge group of duplicates takes linear work.
    """
    group_weights = df.groupBy(*bucket_cols, "clan").agg(expr("sum(weight) AS weight"))
    bucket_stats = group_weights.groupBy(*bucket_cols).agg(
        expr("max_by(clan, weight) AS largest"),
        expr(f"ceil(max(weight) / {capacity}) AS n_inside"),
        expr(f"ceil((sum(weight) - max(weight)) / {capacity}) AS n_outside"),
        expr(f"sum(weight) > {capacity} AS is_crowded"),
    )
    hash_sql = f"xxhash64(id, {', '.join(bucket_cols)})"
    chunk_sql = f"if(clan = largest, n_outside + pmod({hash_sql}, n_inside), pmod({hash_sql}, n_outside))"
    chunked_df = lookup_join(
        df, materialize(bucket_stats.filter("is_crowded")), bucket_cols, "left"
    )
    chunked_df = chunked_df.filter("n_outside IS DISTINCT FROM 0").withColumn(
        "chunk", expr(f"coalesce({chunk_sql}, 0)")
    )
    n_partners_sql = "coalesce(n_outside + if(chunk < n_outside, n_inside, 0), 1)"
    paired_df = chunked_df.withColumn(
        "partner", expr(f"explode(sequence(0, {n_partners_sql} - 1))")
    )
    return paired_df.selectExpr(
        *df.columns,
        "chunk",
        "least(chunk, partner) AS low",
        "greatest(chunk, partner) AS high",
    )
