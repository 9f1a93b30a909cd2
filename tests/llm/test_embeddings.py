"""Test near-duplicate vector matching and clustering against all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from slatemill.limits import BROADCAST_BYTES
from slatemill.llm.embeddings import (
    CHUNK_VECTORS,
    find_near_duplicate_vectors,
    required_lsh_tables,
)
from slatemill.llm.tables import SCHEMAS
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import frame, override_limits, rows_of


def embeddings(spark, rows):
    return with_conflicting_columns(frame(spark, SCHEMAS["embeddings"], rows))


@pytest.mark.parametrize(
    "limits",
    [{}, {CHUNK_VECTORS: 16, BROADCAST_BYTES: 0}],
    ids=["whole buckets", "tiles"],
)
def test_match_counts_and_clusters_equal_brute_force(spark, limits):
    rng = np.random.default_rng(0)
    # Exact duplicates, a tight and a loose cluster around them, small clusters near the threshold, and outliers.
    centres = rng.standard_normal((60, 24))[
        [0] * 240 + [1 + n // 4 for n in range(160)] + list(range(41, 60))
    ]
    noise = np.repeat([0, 0.05, 0.27, 0.27, 1], [40, 140, 60, 160, 19])[:, None]
    vectors = (centres + noise * rng.standard_normal(centres.shape)).astype(np.float32)
    ids = rng.permutation(len(vectors)) - 50
    labels = (rng.random(len(vectors)) < 0.2).astype(int)

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = find_connected_components(ids, ids[np.argwhere(adjacency)])
    with override_limits(spark, limits):
        result = find_near_duplicate_vectors(
            embeddings(spark, zip(ids.tolist(), vectors.tolist(), labels.tolist()))
        )
        assert rows_of(result) == sorted(
            (i, n - 1, component_ids[i], i == component_ids[i])
            for i, n in zip(ids, adjacency.sum(axis=1))
        )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors)] + [
        (n, [1.0, 1.0], None) for n in (20, 21)
    ]
    rows += [(22, [1.0, 1.0, 0.0], 0), (None, [1.0, 1.0], 0)]
    matching_rows = [
        (30, [1.0, 1.0], 0),
        (30, [1.0, 1.0], 0),
        (31, [3e38, 3e38], 0),
        (32, [1e-40, 1e-40], 0),
    ]
    expected_singletons = [(None, 0, None, True)] + [
        (row[0], 0, row[0], True) for row in rows[:-1]
    ]
    result = find_near_duplicate_vectors(embeddings(spark, rows + matching_rows))
    assert rows_of(result) == [
        *expected_singletons,
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
    ]


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).isEmpty()


@pytest.mark.parametrize("n_bits", [8, 20, 31])
def test_required_lsh_tables_is_minimum_for_target_miss_rate(n_bits):
    collision_probability = (1 - math.acos(0.93) / math.pi) ** n_bits
    n_tables = required_lsh_tables(n_bits, 0.93, 1e-4)
    assert (
        (1 - collision_probability) ** n_tables
        <= 1e-4
        < (1 - collision_probability) ** (n_tables - 1)
    )
