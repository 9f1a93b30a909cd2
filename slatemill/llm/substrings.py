"""Cross-document substring deduplication using fixed-block anchors.

Each document is split into non-overlapping anchors of half a window, so any duplicate window contains a complete
anchor from the earlier document. The algorithm runs two exchanges between document blocks and hash shards:

1. Shards index the anchors and probe the index with every sliding window of the same length.
2. Blocks extend each hit in both directions to the full windows containing it. Shards find each window's earliest
   document, and blocks merge the duplicate windows into maximal spans.

Hits are never compared pairwise, so a passage shared by millions of documents costs only one entry per block.
"""

from __future__ import annotations

import math
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slatemill.functions.arrays import (
    from_ragged,
    row_indices_to_offsets,
    offsets_to_row_indices,
    to_ragged,
)
from slatemill.limits import Limit
from slatemill.llm.blocks import (
    ROW_BYTES,
    block_id_sql,
    group_by_block,
    compress_texts,
    decompress_texts,
)
from slatemill.llm.kernels import (
    MIX_MULTIPLIER_1,
    hash_isin,
    distinct,
    concat_ranges,
    run_start_mask,
)
from slatemill.llm.words import VERBATIM, WordBatch, window_hashes

# Bytes of text per block. The shard count equals the block count, so this bounds the size of both.
BLOCK_BYTES = Limit("spark.slatemill.substringBlockBytes", 6 << 20)
_MIN_BLOCK_BYTES = 1 << 18

_ANCHOR_CELLS_SCHEMA = "block BIGINT, shard BIGINT, is_anchor BOOLEAN, keys ARRAY<INT>"
_WINDOW_CELLS_SCHEMA = "block BIGINT, shard BIGINT, first INT, keys ARRAY<INT>, checks ARRAY<BIGINT>, doc_ids ARRAY<BIGINT>"
_MATCHES_SCHEMA = "block BIGINT, found ARRAY<BIGINT>"
_RESULT_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, "
    "repeats ARRAY<STRUCT<first_word: BIGINT, n_words: BIGINT>>, text BINARY"
)


def remove_duplicate_substrings(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim. Windows are matched against the original input
    using a hash of more than 96 bits. Each row is returned with ``doc_id``, ``n_words``, ``n_removed``,
    ``repeats`` (the maximal removed spans) and ``text`` (the remaining words joined by single spaces).

    Null text is treated as empty, and texts shorter than the window keep all their words. Duplicates within a
    document or between rows with the same id are kept. Rows with a null id are returned but excluded from matching.
    Empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    spark = documents.sparkSession
    documents = documents.selectExpr("CAST(doc_id AS BIGINT)", "text")
    n_bytes = documents.selectExpr(f"coalesce(sum({ROW_BYTES}), 1)").first()[0]
    min_parallelism = min(
        n_bytes / _MIN_BLOCK_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    n_shards = math.ceil(max(n_bytes / BLOCK_BYTES.of(spark), min_parallelism))
    blocks = compress_texts(
        documents.selectExpr(f"{block_id_sql(n_shards)} AS block", "doc_id", "text")
    )

    def build_anchor_cells(rows: pa.Table) -> pa.Table:
        return _DocumentBlock(rows, window, n_shards).anchor_cells()

    def build_window_cells(rows: pa.Table, matches: pa.Table) -> pa.Table:
        return _CandidateWindows(
            _DocumentBlock(rows, window, n_shards), _flatten_matches(matches)
        ).cells()

    def deduplicate_block(rows: pa.Table, matches: pa.Table) -> pa.Table:
        is_hit = matches["is_hit"].to_numpy()
        block = _DocumentBlock(rows, window, n_shards)
        candidates = _CandidateWindows(block, _flatten_matches(matches.filter(is_hit)))
        return block.without(
            candidates.repeated(_flatten_matches(matches.filter(~is_hit)))
        )

    cells = group_by_block(blocks).applyInArrow(
        build_anchor_cells, _ANCHOR_CELLS_SCHEMA
    )
    hits = cells.groupBy("shard").applyInArrow(_probe_anchors, _MATCHES_SCHEMA)
    cells = (
        group_by_block(blocks)
        .cogroup(group_by_block(hits))
        .applyInArrow(build_window_cells, _WINDOW_CELLS_SCHEMA)
    )
    duplicates = cells.groupBy("shard").applyInArrow(
        _find_duplicate_windows, _MATCHES_SCHEMA
    )
    matches = hits.selectExpr("*", "true AS is_hit").union(
        duplicates.selectExpr("*", "false")
    )
    result = (
        group_by_block(blocks)
        .cogroup(group_by_block(matches))
        .applyInArrow(deduplicate_block, _RESULT_SCHEMA)
    )
    return result.withColumn("text", result["text"].cast("string"))


class _DocumentBlock:
    """A block of documents split into words. Each key packs a shard id (high bits) and a 32-bit hash (low bits)."""

    def __init__(self, rows: pa.Table, window: int, n_shards: int):
        self.rows = rows
        self.window = window
        self.n_shards = n_shards
        self.anchor = (window + 1) // 2
        self.words = WordBatch.of(
            pa.array(decompress_texts(rows), pa.binary()), VERBATIM
        )
        self.hashes = self.words.hashes()

    def n_windows(self, width: int) -> np.ndarray:
        """Count the windows of ``width`` words in each document. Documents with a null id have none."""
        return (
            np.maximum(self.words.counts - width + 1, 0)
            * self.rows["doc_id"].is_valid().to_numpy()
        )

    def firsts(self, width: int) -> np.ndarray:
        return concat_ranges(self.words.offsets[:-1], self.n_windows(width))

    def keys(self, window_starts: np.ndarray, width: int) -> np.ndarray:
        hashes = window_hashes(self.hashes, window_starts, width)
        shards = (hashes >> np.uint64(32)) * np.uint64(self.n_shards) >> np.uint64(32)
        return (shards << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)).view(np.int64)

    def by_shard(
        self, keys: np.ndarray
    ) -> tuple[np.ndarray, dict[str, pa.Array | np.ndarray]]:
        """Group sorted ``keys`` by shard, returning the group offsets and their ``block`` and ``shard`` columns."""
        offsets = np.append(np.flatnonzero(run_start_mask(keys >> 32)), len(keys))
        block = np.full(len(offsets) - 1, self.rows["block"][0].as_py())
        return offsets, {"block": block, "shard": keys[offsets[:-1]] >> 32}

    def anchor_cells(self) -> pa.Table:
        """Return the distinct anchor keys and sliding-window probe keys per shard, excluding anchor self-matches."""
        keys = self.keys(self.firsts(self.anchor), self.anchor)
        is_aligned = concat_ranges(0, self.n_windows(self.anchor)) % self.anchor == 0
        anchors = np.sort(keys[is_aligned])
        is_first = run_start_mask(anchors)
        probes = distinct(np.concatenate([keys[~is_aligned], anchors[~is_first]]))

        def build_cells(keys: np.ndarray, is_anchor: bool) -> pa.Table:
            offsets, partition_cols = self.by_shard(keys)
            flags = np.full(len(offsets) - 1, is_anchor)
            return pa.table(
                {
                    **partition_cols,
                    "is_anchor": flags,
                    "keys": from_ragged(offsets, keys.astype(np.int32)),
                }
            )

        return pa.concat_tables(
            [build_cells(anchors[is_first], True), build_cells(probes, False)]
        )

    def without(self, duplicate_starts: np.ndarray) -> pa.Table:
        """Return the documents with the windows starting at ``duplicate_starts`` removed."""
        words = self.words
        coverage_deltas = np.zeros(len(self.hashes) + 1, np.int32)
        coverage_deltas[duplicate_starts] += 1
        coverage_deltas[duplicate_starts + self.window] -= 1
        is_covered = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0

        removed = np.flatnonzero(is_covered)
        row_indices = np.searchsorted(words.offsets, removed, "right") - 1
        span_starts = np.flatnonzero(
            run_start_mask(row_indices, removed - np.arange(len(removed)))
        )
        spans = pa.StructArray.from_arrays(
            [
                removed[span_starts] - words.offsets[row_indices[span_starts]],
                np.diff(span_starts, append=len(removed)),
            ],
            ["first_word", "n_words"],
        )
        span_offsets = pa.array(
            row_indices_to_offsets(row_indices[span_starts], len(self.rows)), pa.int32()
        )
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(row_indices, minlength=len(self.rows)),
                "repeats": pa.ListArray.from_arrays(span_offsets, spans),
                "text": words.joined(np.flatnonzero(~is_covered)),
            }
        )


class _CandidateWindows:
    """Full windows containing a block's anchor hits, sorted by hash. Distinct windows get ids in that order."""

    def __init__(self, block: _DocumentBlock, hits: np.ndarray):
        probe_starts = block.firsts(block.anchor)
        is_hit = np.zeros(len(block.hashes) + 1, np.int32)
        is_hit[
            probe_starts[hash_isin(block.keys(probe_starts, block.anchor), hits)] + 1
        ] = 1
        cumulative_hits = np.cumsum(is_hit, dtype=np.int32)
        starts = block.firsts(block.window)
        starts = starts[
            cumulative_hits[starts + block.window - block.anchor + 1]
            > cumulative_hits[starts]
        ]

        keys = block.keys(starts, block.window)
        check_hashes = window_hashes(
            block.hashes, starts, block.window, MIX_MULTIPLIER_1
        ).view(np.int64)
        order = np.lexsort((check_hashes, keys))
        self.block = block
        self.firsts = starts[order]
        self.keys = keys[order]
        self.checks = check_hashes[order]
        self.is_new = run_start_mask(self.keys, self.checks)

    @cached_property
    def doc_ids(self) -> np.ndarray:
        return (
            self.block.rows["doc_id"]
            .fill_null(0)
            .to_numpy()[self.block.words.rows()[self.firsts]]
        )

    @cached_property
    def earliest(self) -> np.ndarray:
        """The minimum ``doc_id`` in this block for each distinct window."""
        return np.minimum.reduceat(self.doc_ids, np.flatnonzero(self.is_new))

    def cells(self) -> pa.Table:
        """Return one row per shard with its distinct windows, their minimum ``doc_id`` and the first window's id."""
        offsets, partition_cols = self.block.by_shard(self.keys[self.is_new])
        return pa.table(
            {
                **partition_cols,
                "first": offsets[:-1].astype(np.int32),
                "keys": from_ragged(offsets, self.keys[self.is_new].astype(np.int32)),
                "checks": from_ragged(offsets, self.checks[self.is_new]),
                "doc_ids": from_ragged(offsets, self.earliest),
            }
        )

    def repeated(self, cross_block_duplicates: np.ndarray) -> np.ndarray:
        """Return the start positions of windows that occur in an earlier document, in this block or another."""
        window_ids = np.cumsum(self.is_new) - 1
        return self.firsts[
            (self.doc_ids > self.earliest[window_ids])
            | hash_isin(window_ids, cross_block_duplicates)
        ]


def _probe_anchors(cells: pa.Table) -> pa.Table:
    """Return, per block, the keys in this shard that are shared by an anchor and at least one other window."""
    offsets, keys = to_ragged(cells["keys"])
    is_anchor = np.repeat(cells["is_anchor"].to_numpy(), np.diff(offsets))
    anchors = np.sort(keys[is_anchor])
    probes = keys[~is_anchor]
    hits = np.concatenate(
        [anchors[~run_start_mask(anchors)], probes[hash_isin(probes, anchors)]]
    )
    match_indices = np.flatnonzero(hash_isin(keys, hits))
    full_keys = cells["shard"][0].as_py() << 32 | keys[match_indices].view(
        np.uint32
    ).astype(np.int64)
    return _build_match_table(cells, np.searchsorted(match_indices, offsets), full_keys)


def _find_duplicate_windows(cells: pa.Table) -> pa.Table:
    """Return, per block, the ids of its windows in this shard that occur in an earlier document of another block."""
    (offsets, keys), (_, check_hashes), (_, doc_ids) = (
        to_ragged(cells[name]) for name in ("keys", "checks", "doc_ids")
    )
    order = np.lexsort((keys, check_hashes))
    is_first = run_start_mask(keys[order], check_hashes[order])
    doc_ids = doc_ids[order]
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_first))[
        np.cumsum(is_first) - 1
    ]
    match_indices = np.sort(order[doc_ids > min_doc_ids])
    window_ids = (
        match_indices
        + (cells["first"].to_numpy() - offsets[:-1])[
            offsets_to_row_indices(offsets)[match_indices]
        ]
    )
    return _build_match_table(
        cells, np.searchsorted(match_indices, offsets), window_ids
    )


def _build_match_table(
    cells: pa.Table, offsets: np.ndarray, matches: np.ndarray
) -> pa.Table:
    return pa.table(
        {"block": cells["block"], "found": from_ragged(offsets, matches)}
    ).filter(np.diff(offsets) > 0)


def _flatten_matches(matches: pa.Table) -> np.ndarray:
    return to_ragged(matches["found"])[1] if len(matches) else np.zeros(0, np.int64)
