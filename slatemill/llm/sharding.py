"""Stable shard assignment using jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is needed. Adding a
shard moves an equal fraction of rows from each existing shard to the new one; all other rows stay in place.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    length,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from slatemill.operators.running import running_totals

# The multiplier of the algorithm's linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)
# Split each shard into 2 ** 12 sections when numbering slots, so that no task processes a whole shard.
_SECTION_BITS = 12
# When preserving storage order, a section holds a shard's rows from a range of 2 ** 16 consecutive file rows.
_STORED_SECTION_BITS = 16


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each 64-bit key to a shard in ``[0, n_shards)`` using jump consistent hashing."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    states = keys.view(np.uint64)
    while len(active_indices):
        states = states * _LCG_MULTIPLIER + np.uint64(1)
        next_shards = (shards[active_indices] + 1.0) * (
            2.0**31 / ((states >> np.uint64(33)) + 1.0)
        )
        in_range = next_shards < n_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shards[active_indices] = next_shards[in_range]
    return shards


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the zero-based shard for a key of any type. Null keys are hashed like any other value."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")

    @arrow_udf("INT")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), n_shards))

    return jump_hash_udf(xxhash64(key))


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    ties: Sequence[str] = (),
    keep_order: bool = False,
) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns. ``slot`` is the zero-based row number within the shard.

    Slots are ordered by a hash of the key and the ``ties`` columns, giving a deterministic pseudorandom order.
    With ``keep_order``, rows read directly from Parquet files keep their storage order instead.

    Rows with the same key, including null, get the same shard but distinct slots. Pass tie-breaker columns in
    ``ties`` to distinguish them and spread them across the shard. Empty input returns an empty result.
    """
    sort_key = _storage_order_key(df) if keep_order else None
    if sort_key is None:
        slot_hash = xxhash64(lit("slot"), key, *ties)
        sort_key = struct(
            shiftright(slot_hash, 64 - _SECTION_BITS).alias("section"),
            slot_hash,
            key,
            *ties,
        )
    payload = struct(*(f"`{name}`" for name in df.drop("shard", "slot").columns))
    sharded_df = df.select(
        payload, shard_for_key(key, n_shards), sort_key, lit(1)
    ).toDF("row", "shard", "place", "n_so_far")
    numbered_df = running_totals(
        sharded_df, ["shard"], "place.section", ["place"], {"n_so_far": "sum"}
    )
    return numbered_df.select("row.*", "shard", (col("n_so_far") - 1).alias("slot"))


def rows_to_move(
    sharded_df: DataFrame, n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose ``shard`` changes when resharding to ``n_shards``, with their ``new_shard``."""
    return sharded_df.withColumn("new_shard", shard_for_key(key, n_shards)).filter(
        "new_shard != shard"
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet files to a new directory, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir, mode="errorifexists")


def _storage_order_key(df: DataFrame) -> Column | None:
    """Build a (``section``, row index) sort key for storage order, or return None if file metadata is unavailable."""
    try:
        path, row_index = (
            df.metadataColumn("_metadata")[field]
            for field in ("file_path", "row_index")
        )
        df.select(path, row_index)
    except AnalysisException:
        return None
    return struct(
        struct(length(path), path, shiftright(row_index, _STORED_SECTION_BITS)).alias(
            "section"
        ),
        row_index,
    )
