"""Test that jump consistent hashing balances shards with minimal data movement, and that slots are contiguous."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from slatemill.llm.queries import jump_shards
from slatemill.llm.sharding import assign_shards, jump_hash, rows_to_move, write_shards
from tests.llm.corpus import documents, make_edge_case_rows, select
from tests.support import assert_same_rows

KEYS = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)


def compute_reference_shard(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in sorted(sizes) for n in range(sizes[s])
    ]


@pytest.mark.parametrize("n_shards", [1, 2, 16, 100])
def test_shards_are_balanced_and_adding_a_shard_moves_minimal_keys(n_shards):
    before = jump_hash(KEYS, n_shards)
    after = jump_hash(KEYS, n_shards + 1)
    assert before[:500].tolist() == [
        compute_reference_shard(key, n_shards) for key in KEYS[:500].tolist()
    ]
    assert np.bincount(before) == pytest.approx(
        [len(KEYS) / n_shards] * n_shards, rel=0.2
    )
    assert set(after[before != after]) == {n_shards}
    assert np.mean(before != after) == pytest.approx(1 / (n_shards + 1), rel=0.15)


def test_edge_case_rows_keep_columns_and_get_contiguous_slots_regardless_of_partitioning(
    spark, tmp_path
):
    rows = [
        *make_edge_case_rows(0),
        *[(None, f"text {n}") for n in range(60)],
        *[(9, "again")] * 5,
    ]
    docs_df = documents(spark, rows + [(n, "same") for n in range(10, 130)])
    sharded_df = assign_shards(docs_df, 4, ties=["text"])
    result = sharded_df.collect()
    assert_contiguous_slots(result)
    assert len({(row.doc_id, row.shard) for row in result}) == len(
        {row.doc_id for row in result}
    )
    assert_same_rows(sharded_df.drop("shard", "slot"), docs_df.drop("shard", "slot"))
    assert_same_rows(
        sharded_df, assign_shards(docs_df.repartition(5), 4, ties=["text"])
    )
    assert {row.new_shard for row in rows_to_move(sharded_df, 5).collect()} == {4}
    assert assign_shards(documents(spark, []), 4).isEmpty()

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards/shard=2").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(sum(row.shard == 2 for row in result)))


def test_keep_order_preserves_file_order_within_each_shard(spark, tmp_path):
    docs_df = spark.range(500, numPartitions=7).selectExpr(
        "id % 170 AS doc_id", "id AS place"
    )
    docs_df.write.parquet(str(tmp_path / "ordered"))
    parquet_df = spark.read.parquet(str(tmp_path / "ordered")).select(docs_df.columns)
    rows = assign_shards(parquet_df, 3, keep_order=True).collect()
    assert_contiguous_slots(rows)
    assert sorted(rows, key=lambda row: (row.shard, row.slot)) == sorted(
        rows, key=lambda row: (row.shard, row.place)
    )
    assert_same_rows(
        *(
            assign_shards(docs_df, 3, ties=["place"], keep_order=keep_order)
            for keep_order in (True, False)
        )
    )


def test_query_returns_shard_metadata_for_every_document(spark, sample_dir):
    rows = jump_shards(spark, sample_dir).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in select("FROM documents", sample_dir).to_pylist()
    }
    assert_contiguous_slots(rows)
    assert {tuple(row[:3]) for row in rows} == {
        (i, len(text) + 1, zlib.crc32(text)) for i, text in texts.items()
    }
    assert all(row.grown_shard in (row.shard, 16) for row in rows)
