"""Invariant tests for queries that use randomness, approximate sketches or hashing."""

import re
from collections import Counter

import pytest

from slatemill.operators.features import compute_matrix_fingerprint
from slatemill.queries.inputs import LAST_WEEK
from tests.awkward import generate_edge_case_tables
from tests.brute_force import DenseReferenceModel, group_slates
from tests.support import assert_same_rows, frame, run_queries, write_tables

SEEDED_QUERIES = ["random_holdout_split", "interleaved_slates", "data_fingerprint"]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def exact(request):
    return DenseReferenceModel(request.getfixturevalue(request.param))


@pytest.fixture(scope="module")
def results(spark, exact):
    return run_queries(spark, exact.folder, [*SEEDED_QUERIES, "approx_profile"])


def test_random_split_matches_temporal_split_size_and_is_independent(results, exact):
    rows = results["random_holdout_split"].result().to_pylist()
    temporal_split = {
        (row["user_id"], row["item_id"]): row["split"]
        for row in exact.select("FROM holdout")
    }
    n_pairs = Counter(user for user, _ in temporal_split)
    n_test = Counter(
        user for (user, _), split in temporal_split.items() if split == "test"
    )
    assert sorted((row["user_id"], row["item_id"]) for row in rows) == sorted(
        temporal_split
    )
    assert Counter(row["user_id"] for row in rows if row["split"] == "test") == n_test
    assert all(row["n_test"] == n_test[row["user_id"]] for row in rows)

    overlap = sum(
        row["split"] == temporal_split[row["user_id"], row["item_id"]] == "test"
        for row in rows
    )
    expected_overlap = sum(
        n_held_out**2 / n_pairs[user] for user, n_held_out in n_test.items()
    )
    assert abs(overlap - expected_overlap) < 4 * expected_overlap**0.5


def test_team_draft_interleaving_is_valid_and_unbiased(results, exact):
    ranked = exact.select(
        "SELECT model, user_id, list(item_id ORDER BY slate_rank) AS ids FROM baselines GROUP BY ALL"
    )
    rankings = {(row["model"], row["user_id"]): row["ids"] for row in ranked}
    slates = group_slates(results["interleaved_slates"].result())
    first_pick_counts = Counter()
    assert set(slates) == set(exact.users)
    for user, slate in slates.items():
        assert len(slate) == min(10, len(rankings["blend", user]))
        expected_items = []
        for row in slate:
            expected_items.append(
                next(
                    item
                    for item in rankings[row["team"], user]
                    if item not in expected_items
                )
            )
        assert expected_items == [row["item_id"] for row in slate]
        assert all(
            first["team"] != second["team"]
            for first, second in zip(slate[::2], slate[1::2])
        )
        first_pick_counts.update(row["team"] for row in slate[::2])
    assert (
        abs(first_pick_counts["blend"] - first_pick_counts["popularity"])
        < 4 * first_pick_counts.total() ** 0.5
    )


def test_data_fingerprint_reports_counts_and_hash_per_snapshot(results, exact):
    rows = {
        row["snapshot"]: row for row in results["data_fingerprint"].result().to_pylist()
    }
    for row, model in (
        (rows["current"], exact),
        (rows["last_week"], DenseReferenceModel(exact.folder, LAST_WEEK)),
    ):
        assert (row["n_users"], row["n_items"], row["n_entries"]) == (
            *model.matrix.shape,
            len(model.entries),
        )
        assert re.fullmatch("[0-9a-f]{16}", row["fingerprint"])
    assert rows["current"]["fingerprint"] != rows["last_week"]["fingerprint"]


def test_fingerprint_detects_entry_changes_and_ignores_order_and_rounding(spark):
    base = [(1, 1, 1.5), (1, 2, 1.25), (2, 1, 2.0)]
    variants = {
        "base": base,
        "reordered and off by rounding": [
            (2, 1, 2.00004),
            (1, 2, 1.24996),
            (1, 1, 1.5),
        ],
        "added": [*base, (2, 2, 1.5)],
        "removed": base[1:],
        "changed": [(1, 1, 1.5001), *base[1:]],
        "swapped": [(1, 1, 1.25), (1, 2, 1.5), base[2]],
        "transposed": [(item, user, confidence) for user, item, confidence in base],
    }
    rows = [(name, *entry) for name, entries in variants.items() for entry in entries]
    matrices = frame(
        spark, "variant STRING, user_id BIGINT, item_id BIGINT, confidence DOUBLE", rows
    )
    fingerprints = dict(compute_matrix_fingerprint(matrices, ["variant"]).collect())
    assert fingerprints.pop("reordered and off by rounding") == fingerprints["base"]
    assert len(set(fingerprints.values())) == len(fingerprints)


def test_approx_profile_is_within_error_bounds(results, exact):
    interactions = exact.select(
        "SELECT source_system, user_id, item_id FROM interactions WHERE user_id IS NOT NULL"
    )
    profile = {
        row["scope"]: row for row in results["approx_profile"].result().to_pylist()
    }
    assert set(profile) == {"all"} | {
        f"source:{row['source_system']}" for row in interactions
    }
    for scope, estimate in profile.items():
        rows = [
            row
            for row in interactions
            if scope in ("all", f"source:{row['source_system']}")
        ]
        user_counts = Counter(dict.fromkeys((row["user_id"] for row in rows), 0))
        user_counts.update(row["user_id"] for row in rows if row["item_id"] is not None)
        item_counts = Counter(
            row["item_id"] for row in rows if row["item_id"] is not None
        )
        sizes = estimate["n_interactions"], estimate["n_users"], estimate["n_items"]
        assert sizes == (len(rows), len(user_counts), len(item_counts))
        for name, quantile in {
            "median_per_user": 0.5,
            "median_per_item": 0.5,
            "p95_per_item": 0.95,
        }.items():
            counts = user_counts if name.endswith("user") else item_counts
            n = len(counts)
            ranked_counts = enumerate(sorted(counts.values()), start=1)
            assert estimate[name] in {
                count
                for rank, count in ranked_counts
                if abs(rank - quantile * n) <= 1 + n / 100
            }


def test_seeded_results_ignore_row_order_and_duplicates(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    tables["interactions"] = tables["interactions"][::-1] + tables["interactions"][:500]
    original = run_queries(spark, awkward_dir, SEEDED_QUERIES)
    reordered = run_queries(spark, write_tables(tmp_path, tables), SEEDED_QUERIES)
    for name in SEEDED_QUERIES:
        assert_same_rows(reordered[name].result(), original[name].result())
