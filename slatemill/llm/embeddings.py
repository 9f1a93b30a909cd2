"""Near-duplicate detection with random-hyperplane LSH (Charikar, 2002), exact cosines and connected components.

Two vectors fall on the same side of a random hyperplane with probability 1 - angle / pi. Each LSH table packs the
signs of several projections into a hash code. Candidate pairs are verified exactly, in the first table where they
collide.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from slatemill.functions.arrays import (
    equal_length_blocks,
    from_matrix,
    to_matrix,
    to_ragged,
    normalize_rows,
)
from slatemill.limits import Limit
from slatemill.llm.components import (
    connected_components,
    find_local_roots,
    relabel_by_component,
)
from slatemill.llm.rows import deduplicate_by_key
from slatemill.llm.tiles import assign_tiles
from slatemill.operators.groups import colocate_groups, rebatch_by_group
from slatemill.operators.joins import lookup_join
from slatemill.sources.scratch import materialize

# Number of vectors per chunk of an LSH bucket.
CHUNK_VECTORS = Limit("spark.slatemill.chunkVectors", 256)
# The hash code length is chosen to leave about this many unrelated vectors per bucket.
_TARGET_BUCKET_SIZE = 32
_FEWEST_BITS, _MOST_BITS = 8, 31
_ROUNDING_MARGIN = 1e-9

_BUCKET_KEY = ["code", "table", "label", "width"]
_VECTOR_DEDUP_KEY = ["label", "digest", "second_digest"]
_IS_VALID_VECTOR = (
    "id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0) "
    "AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
)


def required_lsh_tables(n_bits: int, min_cosine: float, miss_rate: float) -> int:
    """Return the number of LSH tables needed to keep the false-negative rate at ``min_cosine`` within ``miss_rate``."""
    collision_prob = (1 - math.acos(min_cosine) / math.pi) ** n_bits
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    miss_rate: float = 1e-4,
    seed: int = 42,
) -> DataFrame:
    """Return one row per vector with its ``vec_id``, its number of near duplicates (``n_links``), the smallest id in
    its connected component (``component_id``), and whether that id is its own (``kept``).

    Vectors with the same ``label`` and dimension are linked if their double-precision cosine similarity is at least
    ``min_cosine``, so there are no false positives. The code length and table count scale with the largest label, so
    at any data size the false-negative rate is ``miss_rate`` at the threshold and lower for more similar pairs.

    Vectors that are null, empty or zero, contain a null or non-finite element, or have a null label or id are kept
    with no links. Rows are deduplicated by id, keeping the greatest. Empty input returns an empty result.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1):
        raise ValueError("the cosine and the miss rate must lie between 0 and 1")
    rows = embeddings.selectExpr(
        "CAST(vec_id AS BIGINT) AS id", "label", "embedding AS vector"
    )
    rows = deduplicate_by_key(rows, "id", ["label", "vector"])

    # Exact duplicates are linked without comparison; only the one with the smallest id enters the search.
    digests = ("xxhash64(vector) AS digest", "xxhash64(1, vector) AS second_digest")
    valid_rows = rows.filter(_IS_VALID_VECTOR).selectExpr("*", *digests)
    by_vector = valid_rows.groupBy(*_VECTOR_DEDUP_KEY, "vector")
    vectors = materialize(
        by_vector.agg(expr("min(id) AS id"), expr("count(*) AS n_copies"))
    )
    hashed = materialize(_with_lsh_codes(vectors, min_cosine, miss_rate, seed))
    preclusters = materialize(_precluster_hot_buckets(hashed, min_cosine))
    hashed = relabel_by_component(
        hashed.withColumn("clan", expr("id")), "clan", preclusters
    )
    edges = materialize(_find_cross_cluster_edges(hashed, min_cosine))
    components = connected_components(edges.select("id", "root").union(preclusters))

    cluster_degrees = materialize(
        hashed.groupBy("clan")
        .agg(expr("sum(n_copies) - 1 AS n_links"))
        .filter("n_links > 0")
    )
    intra_cluster = lookup_join(
        hashed.select("id", "clan"), cluster_degrees, ["clan"]
    ).select("id", "n_links")
    degrees = (
        intra_cluster.union(edges.select("id", "n_links"))
        .groupBy("id")
        .agg(expr("sum(n_links) AS n_links"))
    )
    assignments = vectors.join(degrees, "id").selectExpr(
        *_VECTOR_DEDUP_KEY, "n_links", "id AS component_id"
    )
    assignments = materialize(
        relabel_by_component(assignments, "component_id", components)
    )
    linked = lookup_join(
        valid_rows.select("id", *_VECTOR_DEDUP_KEY), assignments, _VECTOR_DEDUP_KEY
    )
    result = rows.select("id").join(linked, "id", "left")
    return result.selectExpr(
        "id AS vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, id) AS component_id",
        "id <=> coalesce(component_id, id) AS kept",
    )


def _with_lsh_codes(
    vectors: DataFrame, min_cosine: float, miss_rate: float, seed: int
) -> DataFrame:
    """Add a ``codes`` column with one hash code per LSH table."""
    max_label_count = (
        vectors.groupBy("label")
        .count()
        .selectExpr("coalesce(max(count), 1)")
        .first()[0]
    )
    n_bits = min(
        max(math.ceil(math.log2(max_label_count / _TARGET_BUCKET_SIZE)), _FEWEST_BITS),
        _MOST_BITS,
    )
    n_tables = required_lsh_tables(n_bits, min_cosine, miss_rate)

    @arrow_udf("ARRAY<INT>")
    def compute_lsh_codes(column: pa.Array) -> pa.Array:
        offsets, values = to_ragged(column)
        codes = np.zeros((len(column), n_tables), np.int32)
        for rows, positions in equal_length_blocks(offsets, n_bits):
            hyperplanes = np.random.default_rng(seed).standard_normal(
                (positions.shape[1], n_tables * n_bits)
            )
            sign_bits = _normalize_vectors(values[positions]) @ hyperplanes > 0
            codes[rows] = sign_bits.reshape(len(rows), n_tables, n_bits) @ (
                1 << np.arange(n_bits)
            )
        return from_matrix(codes)

    with_width = vectors.selectExpr(
        "id", "label", "n_copies", "vector", "size(vector) AS width"
    )
    return with_width.withColumn("codes", compute_lsh_codes("vector"))


def _explode_buckets(hashed: DataFrame) -> DataFrame:
    return hashed.selectExpr("*", "posexplode(codes) AS (table, code)")


def _precluster_hot_buckets(hashed: DataFrame, min_cosine: float) -> DataFrame:
    """Assign vectors in hot buckets to a cluster centre (``component``) if one is within half the threshold angle.

    By the triangle inequality, any two vectors with the same centre are linked, so they can be counted without
    pairwise comparison. This keeps the cost linear for very large groups of near duplicates.
    """
    members = _explode_buckets(hashed).select("id", *_BUCKET_KEY)
    buckets = members.groupBy(_BUCKET_KEY).agg(
        expr("min_by(id, xxhash64(id)) AS centre"), expr("count(*) AS n_members")
    )
    centres = materialize(
        buckets.filter(f"n_members > {CHUNK_VECTORS.of(hashed.sparkSession)}")
    )
    pairs = materialize(
        lookup_join(members, centres, _BUCKET_KEY).select("id", "centre").distinct()
    )
    pairs = lookup_join(
        pairs, hashed.selectExpr("id AS centre", "vector AS middle"), ["centre"]
    )
    pairs = pairs.join(hashed.select("id", "vector"), "id")

    def dot(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * y), 0D, (total, term) -> total + term)"

    cosine = f"try_divide({dot('vector', 'middle')}, sqrt({dot('vector', 'vector')}) * sqrt({dot('middle', 'middle')}))"
    matches = pairs.filter(
        f"nanvl({cosine}, 0) >= {math.cos(math.acos(min_cosine) / 2) + _ROUNDING_MARGIN!r}D"
    )
    return matches.groupBy("id").agg(
        expr("min_by(centre, xxhash64(centre)) AS component")
    )


def _find_cross_cluster_edges(hashed: DataFrame, min_cosine: float) -> DataFrame:
    """Return each linked vector's cross-cluster link count (``n_links``) and local component ``root``, per tile."""

    def find_tile_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tiles in rebatch_by_group(batches):
            ids, cluster_ids, n_copies, tables, is_low, is_high = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("id", "clan", "n_copies", "table", "is_low", "is_high")
            )
            codes, (offsets, values) = to_matrix(batch["codes"]), to_ragged(
                batch["vector"]
            )
            n_links = np.zeros(len(ids), np.int64)
            roots = ids.copy()
            for rows in (rows for rows in tiles if rows.stop - rows.start > 1):
                vectors = values[offsets[rows.start] : offsets[rows.stop]].reshape(
                    rows.stop - rows.start, -1
                )
                left_idx, right_idx = _find_similar_pairs(
                    vectors, is_low[rows], is_high[rows], min_cosine
                )
                if not len(left_idx):
                    continue
                for prior_group_ids in (
                    cluster_ids[rows],
                    *codes[rows, : tables[rows.start]].T,
                ):
                    is_new = prior_group_ids[left_idx] != prior_group_ids[right_idx]
                    left_idx = left_idx[is_new]
                    right_idx = right_idx[is_new]
                np.add.at(
                    n_links[rows],
                    np.append(left_idx, right_idx),
                    n_copies[rows][np.append(right_idx, left_idx)],
                )
                roots[rows] = ids[rows][
                    find_local_roots(len(vectors), left_idx, right_idx)
                ]
            yield pa.record_batch(
                {"id": ids, "n_links": n_links, "root": roots}
            ).filter(n_links > 0)

    members = assign_tiles(
        _explode_buckets(hashed).withColumn("weight", expr("1")),
        _BUCKET_KEY,
        CHUNK_VECTORS.of(hashed.sparkSession),
    )
    members = colocate_groups(members, [*_BUCKET_KEY, "low", "high"])
    chunk_flags = ("chunk = low AS is_low", "chunk = high AS is_high")
    members = members.selectExpr(
        "group", "id", "clan", "n_copies", "table", "codes", "vector", *chunk_flags
    )
    return members.mapInArrow(find_tile_edges, "id BIGINT, n_links BIGINT, root BIGINT")


def _find_similar_pairs(
    vectors: np.ndarray, is_low: np.ndarray, is_high: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return unique (low, high) row pairs meeting ``min_cosine``. In a single-chunk tile, rows are on both sides."""
    normalized = _normalize_vectors(vectors)
    low_idx = np.flatnonzero(is_low)
    high_idx = np.flatnonzero(is_high)
    is_similar = normalized[low_idx] @ normalized[high_idx].T >= min_cosine
    rows, cols = np.nonzero(
        np.triu(is_similar, 1)
        if len(low_idx) + len(high_idx) > len(normalized)
        else is_similar
    )
    return low_idx[rows], high_idx[cols]


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling them first so that squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    return normalize_rows(vectors / np.abs(vectors).max(axis=1, keepdims=True))
