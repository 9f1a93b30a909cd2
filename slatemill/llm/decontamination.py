"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

Each document passage is embedded in a latent space and compared with the benchmark passages by cosine
similarity. The text around each match is then aligned word by word with the full benchmark item.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.functions.arrays import CHUNK_CELLS
from slatemill.limits import Limit
from slatemill.llm.kernels import rebatch_by_text_size
from slatemill.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
)
from slatemill.llm.rows import without
from slatemill.llm.words import ALPHANUMERIC, WordBatch
from slatemill.models.distributed import ManagedBroadcast
from slatemill.operators.joins import lookup_join
from slatemill.sources.scratch import materialize

# Bytes of benchmark text per broadcast. Larger benchmarks are processed one block at a time.
BENCHMARK_BLOCK_BYTES = Limit("spark.slatemill.benchmarkBlockBytes", 4 << 20)

_ROW_KEY_SQL = "struct(CAST(doc_id AS BIGINT) AS doc_id, xxhash64(text) AS digest)"
_STRIDE = PASSAGE_WORDS // 2
_EVIDENCE_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "common_share": pa.float64(),
        "longest_run": pa.int64(),
        "answer_found": pa.bool_(),
    }
)
_LEAKS_SCHEMA = (
    "identity STRUCT<doc_id: BIGINT, digest: BIGINT>, item_id BIGINT, cosine DOUBLE, common_share DOUBLE, "
    "longest_run BIGINT, answer_found BOOLEAN"
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for candidate retrieval and leak detection.

    Two passages match if their cosine similarity reaches ``min_latent_cosine`` in the ``rank``-dimensional latent
    space and ``min_cosine`` in TF-IDF space. A window around the match, 1.5 times the item's length, is a leak if:

    - its longest common subsequence (LCS) with the item covers ``copied_share`` of the item's words; or
    - the LCS covers ``reworded_share``, and the window contains ``answer_share`` of the answer's words in order; or
    - it shares a run of ``excerpt_words`` consecutive words with the item.

    A leak requires at least ``min_common_words`` words in common, so shorter items are never reported. The answer is
    the benchmark's ``answer_column``, which is appended to the text, or else the item's last ``closing_words`` words.
    """

    rank: int = 96
    n_iterations: int = 1
    seed: int = 42
    min_latent_cosine: float = 0.25
    min_cosine: float = 0.25
    copied_share: float = 0.65
    reworded_share: float = 0.5
    answer_share: float = 0.5
    excerpt_words: int = 13
    min_common_words: int = 8
    answer_column: str | None = None
    closing_words: int = 6


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and ``leaks`` (highest overlap first) for each input row.

    Each leak has ``common_share``, ``item_id``, ``cosine``, ``longest_run`` and ``answer_found``. Case and
    punctuation are ignored. Null or empty texts are clean, and null or empty items never match. Duplicate rows
    and null IDs are checked like any other row, and duplicate items count once. An empty benchmark leaves all
    documents clean, and empty input returns an empty result.
    """
    leaks_sql = "sort_array(collect_set(struct(common_share, item_id, cosine, longest_run, answer_found)), false)"
    leaks_df = materialize(
        _match_benchmark_items(documents_df, benchmark_df, config)
        .groupBy("identity")
        .agg(expr(f"{leaks_sql} AS leaks"))
    )
    joined_df = lookup_join(
        documents_df.selectExpr("doc_id", f"{_ROW_KEY_SQL} AS identity"),
        leaks_df,
        ["identity"],
        "left",
    )
    return joined_df.selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, array()) AS leaks",
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the documents that :func:`find_leaks` flags as contaminated, preserving all columns."""
    return without(
        documents_df,
        _ROW_KEY_SQL,
        _match_benchmark_items(documents_df, benchmark_df, config)
        .select("identity")
        .distinct(),
    )


def longest_common_subsequence_length(
    position_masks: dict[int, int], words: Sequence[int]
) -> int:
    """Return the LCS length of ``words`` and a pattern, using a bit-parallel algorithm with one addition per word.

    ``position_masks`` maps each word in the pattern to a bitmask of the positions where it occurs.
    """
    unmatched = -1
    for word in words:
        if matches := unmatched & position_masks.get(word, 0):
            unmatched = (unmatched + matches) | (unmatched - matches)
    return (~unmatched).bit_count()


def longest_common_run_length(
    position_masks: dict[int, int], words: Sequence[int]
) -> int:
    """Return the length of the longest contiguous match between ``words`` and the pattern in ``position_masks``."""
    run_ends, length = {
        position: position_masks[word]
        for position, word in enumerate(words)
        if word in position_masks
    }, 0
    while run_ends:
        run_ends = {
            position: extended_mask
            for position, mask in run_ends.items()
            if (extended_mask := mask & run_ends.get(position - 1, 0) << 1)
        }
        length += 1
    return length


def build_position_masks(words: Sequence[int]) -> dict[int, int]:
    position_masks: dict[int, int] = {}
    for position, word in enumerate(words):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    return position_masks


def _match_benchmark_items(
    documents_df: DataFrame, benchmark_df: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return one row per document and leaked benchmark item."""
    spark = documents_df.sparkSession
    answer_sql = f"`{config.answer_column}`" if config.answer_column else "string(NULL)"
    items = benchmark_df.selectExpr(
        "bigint(item_id)",
        f"concat_ws(' ', text, {answer_sql}) AS text",
        f"{answer_sql} AS answer",
    )
    items = materialize(items.distinct())
    space = fit_latent_space(
        documents_df, items, config.rank, config.n_iterations, config.seed
    )
    n_bytes = items.selectExpr(
        f"coalesce(sum(octet_length(text) + {4 * PASSAGE_WORDS}), 1)"
    ).first()[0]
    n_blocks = math.ceil(n_bytes / BENCHMARK_BLOCK_BYTES.of(spark))

    def find_block_leaks(block_id: int) -> DataFrame:
        block_items = items.filter(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_id}"
        ).toArrow()
        with ManagedBroadcast(
            spark, BenchmarkIndex(block_items, space, config)
        ) as broadcast_index:

            def search_batches(
                batches: Iterable[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                index = broadcast_index.load()
                for batch in rebatch_by_text_size(batches):
                    if matches := index.leaks(batch["text"]):
                        row_indices, *evidence = map(list, zip(*matches))
                        leaks = pa.record_batch(evidence, schema=_EVIDENCE_SCHEMA)
                        yield leaks.add_column(
                            0, "identity", batch["identity"].take(row_indices)
                        )

            return materialize(
                documents_df.selectExpr(
                    f"{_ROW_KEY_SQL} AS identity", "text"
                ).mapInArrow(search_batches, _LEAKS_SCHEMA)
            )

    return reduce(DataFrame.union, map(find_block_leaks, range(n_blocks)))


class BenchmarkIndex:
    """A search index over the passage embeddings of one block of benchmark items."""

    def __init__(
        self, items: pa.Table, space: LatentSpace, config: DecontaminationConfig
    ):
        self.space = space
        self.rule = config
        self.item_ids = items["item_id"].to_pylist()
        words = WordBatch.of(items["text"].combine_chunks(), ALPHANUMERIC)
        self.offsets = words.offsets
        self.hashes = words.hashes()
        self.answer_words = WordBatch.of(
            items["answer"].combine_chunks(), ALPHANUMERIC
        ).counts
        passages = Passages.of(self.offsets, self.hashes, _STRIDE)
        self.passages = Passages(
            *(
                column[words.counts[passages.rows] >= config.min_common_words]
                for column in passages
            )
        )
        self.norms = space.norms(self.passages.terms)
        # The projection is lossy, so divide by the squared norm to give each passage a self-similarity of 1.
        embeddings = space.coordinates(self.passages.terms, 1 / self.norms)
        self.probes = (
            embeddings
            / np.maximum(np.square(embeddings).sum(axis=1, keepdims=True), 1e-12)
        ).T.copy()

    def leaks(self, texts: pa.Array) -> list[tuple]:
        """Return the row index, item ID and best window's match evidence for each text and leaked item."""
        words = WordBatch.of(texts, ALPHANUMERIC)
        hashes = words.hashes()
        best_matches: dict[tuple[int, int], tuple] = {}
        for row, item, start, stop, cosine in self._regions(
            Passages.of(words.offsets, hashes, _STRIDE)
        ):
            doc_hashes = hashes[words.offsets[row] : words.offsets[row + 1]]
            if evidence := self._evidence(item, doc_hashes[start:stop].tolist()):
                best_matches[row, item] = max(
                    best_matches.get((row, item), ()), (*evidence, cosine)
                )
        return [
            (row, self.item_ids[item], cosine, *evidence)
            for (row, item), (*evidence, cosine) in best_matches.items()
        ]

    def hits(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield chunks of matches as document passage indices, benchmark passage indices and cosine similarities."""
        norms = self.space.norms(passages.terms)
        embeddings = self.space.coordinates(passages.terms, 1 / norms)
        n_probes = self.probes.shape[1]
        chunk_size = max(1, CHUNK_CELLS // max(n_probes, 1))
        max_pairs = CHUNK_CELLS // PASSAGE_WORDS
        for chunk_start in range(0, len(embeddings) if n_probes else 0, chunk_size):
            candidates = np.flatnonzero(
                embeddings[chunk_start : chunk_start + chunk_size] @ self.probes
                >= self.rule.min_latent_cosine
            )
            for pair_start in range(0, len(candidates), max_pairs):
                passage_indices, probe_indices = np.divmod(
                    candidates[pair_start : pair_start + max_pairs]
                    + chunk_start * n_probes,
                    n_probes,
                )
                dot_products = self._products(
                    passages.terms[passage_indices], self.passages.terms[probe_indices]
                )
                cosines = dot_products / (
                    norms[passage_indices] * self.norms[probe_indices]
                )
                is_match = cosines >= self.rule.min_cosine
                yield passage_indices[is_match], probe_indices[is_match], cosines[
                    is_match
                ]

    def _products(self, left_terms: np.ndarray, right_terms: np.ndarray) -> np.ndarray:
        """Return the dot product of the TF-IDF vectors for each pair of passages."""
        left_terms, right_terms = (
            np.ascontiguousarray(terms.T, np.uint16)
            for terms in (left_terms, right_terms)
        )
        match_counts = np.zeros(left_terms.shape, np.uint8)
        for terms in right_terms:
            match_counts += (left_terms == terms).view(np.uint8)
        return (np.square(self.space.idf).take(left_terms) * match_counts).sum(axis=0)

    def _regions(self, passages: Passages) -> list[list]:
        """Merge passage matches into candidate regions: row, item, start and stop word offsets, and max cosine."""
        spans = []
        for passage_indices, probe_indices, cosines in self.hits(passages):
            items, n_words_before = (
                self.passages.rows[probe_indices],
                self.passages.starts[probe_indices],
            )
            n_words_after = np.diff(self.offsets)[items] - n_words_before
            starts = np.maximum(
                passages.starts[passage_indices]
                - PASSAGE_WORDS
                - 3 * n_words_before // 2,
                0,
            )
            stops = (
                passages.starts[passage_indices]
                + PASSAGE_WORDS
                + 3 * n_words_after // 2
            )
            spans += zip(
                *(
                    column.tolist()
                    for column in (
                        passages.rows[passage_indices],
                        items,
                        starts,
                        stops,
                        cosines,
                    )
                )
            )
        regions: list[list] = []
        for row, item, start, stop, cosine in sorted(spans):
            if regions and regions[-1][:2] == [row, item] and start <= regions[-1][3]:
                regions[-1][3:] = max(regions[-1][3], stop), max(
                    regions[-1][4], round(cosine, 4)
                )
            else:
                regions.append([row, item, start, stop, round(cosine, 4)])
        return regions

    def _evidence(self, item: int, region: list[int]) -> tuple[float, int, bool] | None:
        """Return the overlap ratio, longest run and answer flag for the region's best match, or None if no leak."""
        config = self.rule
        item_words = self.hashes[self.offsets[item] : self.offsets[item + 1]].tolist()
        position_masks = build_position_masks(item_words)
        window_size = 3 * len(item_words) // 2
        stride = max(1, len(item_words) // 8)
        windows = (
            region[start : start + window_size]
            for start in range(0, max(len(region) - window_size, 0) + stride, stride)
        )
        lcs_length, best_window = max(
            (longest_common_subsequence_length(position_masks, window), window)
            for window in windows
        )
        if lcs_length < config.min_common_words:
            return None
        answer = item_words[-(self.answer_words[item] or config.closing_words) :]
        answer_found = longest_common_subsequence_length(
            build_position_masks(answer), best_window
        ) >= config.answer_share * len(answer)
        overlap_ratio = lcs_length / len(item_words)
        longest_run = longest_common_run_length(position_masks, region)
        is_leak = (
            overlap_ratio
            >= (config.reworded_share if answer_found else config.copied_share)
            or longest_run >= config.excerpt_words
        )
        return (overlap_ratio, longest_run, answer_found) if is_leak else None
