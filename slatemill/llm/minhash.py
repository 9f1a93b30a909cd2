"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006; Christiani, 2019).

Each document gets two small sets of half-band keys, and each (left, right) pair is its key in one LSH table.
As a result, 256 tables of six minhashes each require 96 minhashes rather than 1,536.

The smallest id in a bucket is its leader, and all buckets with the same leader form a candidate group. Edges are
verified within each group using the full shingle sets. Large groups are first verified in chunks, which connects a
cluster of duplicates in linear time. Members that are still disconnected are then compared in tiles, so no candidate
pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.functions.arrays import from_matrix, offsets_to_row_indices
from slatemill.limits import Limit
from slatemill.llm.components import (
    connected_components,
    find_local_roots,
    relabel_by_component,
)
from slatemill.llm.kernels import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    rebatch_by_text_size,
)
from slatemill.llm.rows import deduplicate_by_key, without
from slatemill.llm.tiles import assign_tiles
from slatemill.llm.words import LOWER_CASE, WordBatch, window_hashes
from slatemill.operators.groups import colocate_groups, rebatch_by_group
from slatemill.operators.joins import lookup_join, salted_join
from slatemill.sources.scratch import materialize

# Shingles per chunk of a candidate group. Short documents count as 1,024, which also bounds the document count.
CHUNK_SHINGLES = Limit("spark.slatemill.chunkShingles", 1 << 18)
_MIN_WEIGHT = 1 << 10
_PRODUCT_COLUMNS = 1 << 12

_SKETCHES_SCHEMA = "id BIGINT, n_shingles BIGINT, digest BIGINT, second_digest BIGINT, halves ARRAY<BIGINT>"
_SHINGLE_SET_KEY = ["n_shingles", "digest", "second_digest"]


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``min_percent``. Each side (left and right) has ``n_halves`` half-band keys of ``half_hashes`` minhashes.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_halves: int = 16
    half_hashes: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.n_halves, self.half_hashes) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "sizes must be positive, and the similarity from 1 to 100 percent"
            )

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that a pair shares no bucket: 2e-5 at 0.8 with the defaults, far lower above that."""
        return 1 - (1 - (1 - similarity**self.half_hashes) ** self.n_halves) ** 2


def near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near duplicates, returning each document's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id in its connected component) and ``kept`` (whether that id is its own).

    Words are split on ASCII whitespace, with A-Z lowercased, and shingles are compared by their 64-bit hashes.
    Text shorter than the shingle size becomes a single shingle; null or blank text matches nothing.
    Rows are deduplicated by id, keeping the greatest text. A row with a null id matches nothing, has a null
    component and is kept. Empty input returns an empty result.
    """
    return _find_duplicate_components(
        deduplicate_by_key(documents.select("doc_id", "text"), "doc_id", ["text"]),
        config,
    )


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the documents kept by :func:`near_duplicates`, preserving all columns."""
    documents = deduplicate_by_key(documents, "doc_id", ["text"])
    return without(
        documents,
        "doc_id",
        _find_duplicate_components(documents, config)
        .filter("NOT kept")
        .select("doc_id"),
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row offsets and a flat array holding each text's sorted, distinct shingle hashes."""
    words = WordBatch.of(texts, LOWER_CASE)
    hashes, counts = words.hashes(), words.counts
    n_windows = np.maximum(counts - width + 1, counts > 0)
    offsets = lengths_to_offsets(n_windows)
    shingles = window_hashes(
        np.pad(hashes, (0, width)), concat_ranges(words.offsets[:-1], n_windows), width
    )
    for n_words in np.unique(counts[(counts > 0) & (counts < width)]):
        short_rows = np.flatnonzero(counts == n_words)
        shingles[offsets[short_rows]] = window_hashes(
            hashes, words.offsets[short_rows], n_words
        )

    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_run_start = run_start_mask(shingles)
    is_run_start[offsets[:-1][counts > 0]] = True
    distinct_indices = np.flatnonzero(is_run_start)
    return np.searchsorted(distinct_indices, offsets), shingles[distinct_indices]


def compute_half_band_keys(
    offsets: np.ndarray, shingles: np.ndarray, config: MinHashConfig
) -> np.ndarray:
    """Return the half-band keys of each non-empty shingle set, with the left keys before the right keys."""
    shape = (2 * config.n_halves, config.half_hashes)
    multipliers = np.random.default_rng(config.seed).integers(
        1 << 32, size=shape, dtype=np.uint32
    ) | np.uint32(1)
    hashes32 = shingles.astype(np.uint32)
    keys = np.empty((len(offsets) - 1, len(multipliers)), np.uint64)
    for half_idx, half_multipliers in enumerate(multipliers):
        key = mix64(np.full(len(keys), half_idx + 1, np.uint64))
        for multiplier in half_multipliers:
            key = mix64(key + np.minimum.reduceat(hashes32 * multiplier, offsets[:-1]))
        keys[:, half_idx] = key
    return keys.view(np.int64)


def _find_duplicate_components(
    documents: DataFrame, config: MinHashConfig
) -> DataFrame:
    documents = documents.selectExpr("CAST(doc_id AS BIGINT) AS id", "text")
    sketches = materialize(_compute_sketches(documents, config))

    # Link documents with identical shingle sets directly. The smallest id represents them in the LSH search.
    eligible = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    groups = eligible.groupBy(_SHINGLE_SET_KEY).agg(
        expr("min(id) AS original"), expr("count(*) AS n_copies")
    )
    eligible = lookup_join(
        eligible, materialize(groups.filter("n_copies > 1")), _SHINGLE_SET_KEY, "left"
    )
    exact_match_edges = eligible.filter("id != original").select("id", "original")
    candidates = materialize(
        _build_candidate_groups(eligible.filter("id = coalesce(original, id)"), config)
    )

    texts = materialize(
        lookup_join(documents, candidates.select("id").distinct(), ["id"], "left_semi")
    )
    components = _link_candidate_groups(candidates, texts, exact_match_edges, config)
    singletons = sketches.selectExpr("id AS doc_id", "n_shingles", "id AS component_id")
    return relabel_by_component(singletons, "component_id", components).withColumn(
        "kept", expr("doc_id <=> component_id")
    )


def _compute_sketches(documents: DataFrame, config: MinHashConfig) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            offsets, shingles = shingle_sets(batch["text"], config.shingle_words)
            sizes = np.diff(offsets)
            is_nonempty = sizes > 0
            offsets = np.unique(offsets)
            digests = np.zeros((2, len(batch)), np.int64)
            half_keys = np.zeros((len(batch), 2 * config.n_halves), np.int64)
            for digest, terms in zip(
                digests, (shingles, mix64(shingles + GOLDEN_RATIO_64))
            ):
                digest[is_nonempty] = np.add.reduceat(terms, offsets[:-1]).view(
                    np.int64
                )
            half_keys[is_nonempty] = compute_half_band_keys(offsets, shingles, config)
            yield pa.record_batch(
                [batch["id"], sizes, *digests, from_matrix(half_keys)],
                ["id", *_SHINGLE_SET_KEY, "halves"],
            )

    return documents.mapInArrow(sketch_batches, _SKETCHES_SCHEMA)


def _build_candidate_groups(sketches: DataFrame, config: MinHashConfig) -> DataFrame:
    """Pair each ``leader`` with every ``id`` in the LSH buckets it leads, including its own id."""
    weight_sql = f"greatest(n_shingles, {_MIN_WEIGHT}) AS weight"
    half_keys = sketches.selectExpr(
        "id", weight_sql, "posexplode(halves) AS (place, half)"
    )
    # Bucket keys collide only if both halves do. Most documents share no half-band key, so they need no bucket keys.
    shared_keys = materialize(
        half_keys.groupBy("half").count().filter("count > 1").select("half")
    )
    keys_by_doc = (
        salted_join(half_keys, shared_keys, ["half"], "left_semi")
        .groupBy("id", "weight")
        .agg(
            expr(
                f"collect_list(half) FILTER (WHERE place < {config.n_halves}) AS lefts"
            ),
            expr(
                f"collect_list(half) FILTER (WHERE place >= {config.n_halves}) AS rights"
            ),
        )
    )
    members = (
        materialize(keys_by_doc.filter("size(lefts) > 0 AND size(rights) > 0"))
        .selectExpr("id", "weight", "rights", "explode(lefts) AS left_half")
        .selectExpr("id", "weight", "left_half", "explode(rights) AS right_half")
        .selectExpr("id", "weight", "left_half ^ right_half AS bucket")
    )
    buckets = members.groupBy("bucket").agg(
        expr("min(id) AS leader"), expr("count(*) AS n_members")
    )
    leaders = materialize(buckets.filter("n_members > 1").select("bucket", "leader"))
    return (
        salted_join(members, leaders, ["bucket"])
        .select("leader", "id", "weight")
        .distinct()
    )


def _link_candidate_groups(
    candidates: DataFrame,
    texts: DataFrame,
    known_edges: DataFrame,
    config: MinHashConfig,
) -> DataFrame:
    """Compute connected components over the known edges and the verified edges within each candidate group."""
    capacity = CHUNK_SHINGLES.of(candidates.sparkSession)
    chunk_counts = candidates.groupBy("leader").agg(
        expr(f"ceil(sum(weight) / {capacity}) AS n_chunks")
    )
    large_groups = materialize(chunk_counts.filter("n_chunks > 1"))
    chunk_ids_sql = "if(id = leader, sequence(0, n_chunks - 1), array(pmod(xxhash64(id, leader), n_chunks)))"
    chunks = lookup_join(candidates, large_groups, ["leader"], "left").fillna(
        1, ["n_chunks"]
    )
    chunks = chunks.selectExpr("leader", "id", f"explode({chunk_ids_sql}) AS chunk")
    components = connected_components(
        known_edges.union(
            _verify_candidates(chunks, ["leader", "chunk"], texts, config)
        )
    )
    if large_groups.isEmpty():
        return components

    members = lookup_join(candidates, large_groups, ["leader"], "left_semi")
    texts = materialize(
        lookup_join(
            texts, materialize(members.select("id").distinct()), ["id"], "left_semi"
        )
    )
    members = lookup_join(
        members,
        materialize(_find_unmatchable_texts(texts, config)),
        ["id"],
        "left_anti",
    )
    members = materialize(
        relabel_by_component(members.withColumn("clan", expr("id")), "clan", components)
    )
    tiles = assign_tiles(members, ["leader"], capacity).select(
        "leader", "low", "high", "id"
    )
    edges = materialize(
        _verify_candidates(tiles, ["leader", "low", "high"], texts, config)
    )
    return (
        components if edges.isEmpty() else connected_components(components.union(edges))
    )


def _find_unmatchable_texts(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return the ids of texts with too many unshared shingles to reach the similarity threshold with any other text.

    One boilerplate passage can put many dissimilar documents in a candidate group. This prunes them before tiling.
    """

    def find_shingle_owners(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            offsets, shingles = shingle_sets(batch["text"], config.shingle_words)
            shingles, first_indices, counts = np.unique(
                shingles.view(np.int64), return_index=True, return_counts=True
            )
            rows = pa.array(
                offsets_to_row_indices(offsets)[first_indices], mask=counts > 1
            )
            sizes = pa.array(np.diff(offsets))
            yield pa.record_batch(
                {
                    "shingle": shingles,
                    "id": batch["id"].take(rows),
                    "n_shingles": sizes.take(rows),
                }
            )

    owners = texts.mapInArrow(
        find_shingle_owners, "shingle BIGINT, id BIGINT, n_shingles BIGINT"
    ).groupBy("shingle")
    owners = owners.agg(
        expr("count(*) AS n_owners"),
        expr("max(id) AS id"),
        expr("max(n_shingles) AS n_shingles"),
    )
    unshared_counts = (
        owners.filter("n_owners = 1 AND id IS NOT NULL")
        .groupBy("id", "n_shingles")
        .count()
    )
    return unshared_counts.filter(
        f"100 * (n_shingles - count) < {config.min_percent} * n_shingles"
    ).select("id")


def _verify_candidates(
    members: DataFrame,
    tile_keys: Sequence[str],
    texts: DataFrame,
    config: MinHashConfig,
) -> DataFrame:
    """Return edges that connect the near duplicates within each tile, with at most one edge per member."""

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tiles in rebatch_by_group(batches):
            ids = batch["id"].to_numpy()
            roots = np.concatenate(
                [
                    ids[rows][_cluster_by_jaccard(batch["text"][rows], config)]
                    for rows in tiles
                ]
            )
            yield pa.record_batch({"id": ids, "root": roots}).filter(ids != roots)

    tiled_texts = lookup_join(texts, materialize(members), ["id"])
    return colocate_groups(tiled_texts, tile_keys).mapInArrow(
        verify_batches, "id BIGINT, root BIGINT"
    )


def _cluster_by_jaccard(texts: pa.Array, config: MinHashConfig) -> np.ndarray:
    """Cluster texts by exact Jaccard similarity and return, for each, the index of the first text in its cluster."""
    offsets, shingles = shingle_sets(texts, config.shingle_words)
    order = np.argsort(shingles, kind="stable")
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = offsets_to_row_indices(offsets)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    intersections = np.zeros((len(texts), len(texts)), np.int64)
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(columns // _PRODUCT_COLUMNS)), len(columns)]
    ):
        incidence = np.zeros(
            (len(texts), columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - columns[start]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    sizes = np.diff(offsets)
    unions = sizes[:, None] + sizes - intersections
    return find_local_roots(
        len(texts), *np.nonzero(100 * intersections >= config.min_percent * unions)
    )
