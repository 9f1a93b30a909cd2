"""Tests for the hybrid model and its scoring queries against a dense brute-force reference."""

import copy

import numpy as np
import pytest

from slatemill.queries.evaluation_sql import REVIEW_PERSONAS
from slatemill.queries.inputs import LAST_WEEK, Inputs
from tests.brute_force import DenseReferenceModel, get_items_by_user, group_slates
from tests.support import run_queries, run_sql

QUERIES = [
    "hybrid_parameter_sweep",
    "register_and_reload_model",
    "nightly_scoring_run",
    "warm_start_refit",
    "evaluate_hybrid_model",
    "generate_slates",
    "bulk_slate_lookup",
    "slate_explanations",
    "persona_slate_sheet",
    "fold_in_slates",
    "approx_slate_retrieval",
    "train_hybrid_model",
    "svd_explained_variance",
]
VERSION = "20260101-000000"


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result(spark, folder):
    results = run_queries(spark, folder, QUERIES)
    return lambda name: results[name].result()


@pytest.fixture(scope="module")
def exact(folder):
    return DenseReferenceModel(folder)


@pytest.fixture(scope="module")
def fitted(exact, result):
    model = copy.copy(exact)
    rows = result("train_hybrid_model").to_pylist()
    model.adopt_factors(
        {row["entity_id"]: row["factors"] for row in rows if row["entity"] == "item"}
    )
    return model


def test_item_factors_are_orthonormal_and_span_leading_subspace(exact, fitted):
    np.testing.assert_allclose(
        fitted.factors.T @ fitted.factors, np.eye(exact.k), atol=1e-9
    )
    assert exact.captured_share(fitted.factors) > 0.999


def test_user_factors_history_counts_and_popularity_match_reference(result, fitted):
    rows = result("train_hybrid_model").sort_by("entity_id").to_pylist()
    users, items = (
        [row for row in rows if row["entity"] == entity] for entity in ("user", "item")
    )
    assert [row["entity_id"] for row in users] == list(fitted.users)
    np.testing.assert_allclose(
        [row["factors"] for row in users], fitted.matrix @ fitted.factors, atol=1e-9
    )
    assert [row["n_history"] for row in users] == (fitted.matrix > 0).sum(
        axis=1
    ).tolist()
    np.testing.assert_allclose([row["popularity"] for row in items], fitted.popularity)
    assert (
        {row["popularity"] for row in users}
        == {row["n_history"] for row in items}
        == {None}
    )


def test_singular_values_and_explained_variance(result, exact):
    table = result("svd_explained_variance").sort_by("component")
    ratios = (
        np.cumsum((exact.matrix @ exact.factors).var(axis=0))
        / exact.matrix.var(axis=0).sum()
    )
    assert table["component"].to_pylist() == list(range(1, exact.k + 1))
    np.testing.assert_allclose(
        table["singular_value"], exact.singular_values, rtol=5e-3
    )
    np.testing.assert_allclose(table["cumulative_variance_ratio"], ratios, atol=1e-3)


def test_slates_contain_top_scoring_unseen_items(result, fitted):
    slates = group_slates(result("generate_slates"))
    assert set(slates) == set(fitted.users)
    for user, slate in slates.items():
        fitted.assert_is_best(slate, fitted.scores(user), 20, fitted.seen[user])
        assert all(
            row["category"] == fitted.items[row["item_id"]]["category"] for row in slate
        )
        assert all(
            row["batch_id"] == VERSION and row["model_path"].endswith(f"/{VERSION}")
            for row in slate
        )


def test_evaluation_matches_metrics_recomputed_from_slates(result, exact):
    slates = get_items_by_user(result("generate_slates"))
    rows = {row["k"]: row for row in result("evaluate_hybrid_model").to_pylist()}
    assert list(rows) == [5, 10, 20]
    for k, row in rows.items():
        expected = {**exact.metrics(slates, k), "n_eval_users": len(exact.truth)}
        expected |= (
            {} if k == 10 else {"diversity": None, "coverage": None, "cold_ndcg": None}
        )
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, abs=1e-6
        )

    threshold = np.quantile([len(exact.seen[user]) for user in exact.truth], 0.25)
    cold_users = [user for user in exact.truth if len(exact.seen[user]) <= threshold]
    recommended_items = {item for user in exact.truth for item in slates[user][:10]}
    assert (rows[10]["cold_threshold"], rows[10]["n_cold_users"]) == (
        threshold,
        len(cold_users),
    )
    assert rows[10]["cold_ndcg"] == pytest.approx(
        exact.metrics(slates, 10, cold_users)["ndcg"], abs=1e-6
    )
    assert rows[10]["coverage"] == pytest.approx(
        len(recommended_items) / len(exact.items), abs=1e-6
    )
    assert rows[10]["ndcg"] == pytest.approx(
        exact.metrics(exact.slates(10), 10)["ndcg"], abs=0.01
    )


def test_nightly_slates_are_full_and_exclude_suppressed_users_and_ineligible_items(
    result, fitted
):
    now = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
    today = "DATE '2026-01-01'"
    suppressed = fitted.select(
        f"FROM suppressions WHERE starts_at <= {now} AND coalesce(ends_at > {now}, true)"
    )
    ineligible = fitted.select(
        f"FROM programs WHERE banned OR valid_from > {today} OR valid_to < {today}"
    )
    slates = group_slates(result("nightly_scoring_run"))
    assert set(slates) == set(fitted.users) - {row["user_id"] for row in suppressed}
    for user, slate in slates.items():
        fitted.assert_is_best(
            slate,
            fitted.scores(user),
            20,
            fitted.seen[user] | {row["item_id"] for row in ineligible},
        )


def test_each_valid_request_gets_one_response_with_expected_strategy(result, fitted):
    valid_requests = fitted.select(
        "FROM requests WHERE user_id IS NOT NULL AND coalesce(k, 10) BETWEEN 1 AND 50"
    )
    responses = group_slates(result("bulk_slate_lookup"), "request_id")
    assert set(responses) == {request["request_id"] for request in valid_requests}
    for request in valid_requests:
        user, response = request["user_id"], responses[request["request_id"]]
        fitted.assert_is_best(response, fitted.scores(user), request["k"] or 10)
        n_history = len(fitted.seen.get(user, ()))
        strategy = [
            "cold_start_popularity",
            "cold_start_blend",
            "cold_start_blend",
            "collaborative",
        ][min(n_history, 3)]
        labels = {
            (row["known_user"], row["strategy"], row["model_version"])
            for row in response
        }
        assert labels == {(n_history > 0, strategy, VERSION)}


def test_explanations_reference_most_similar_item_in_user_history(result, fitted):
    assert get_items_by_user(result("slate_explanations")) == get_items_by_user(
        result("generate_slates")
    )
    unit_vectors = dict(
        zip(
            fitted.items,
            fitted.factors / np.linalg.norm(fitted.factors, axis=1, keepdims=True),
        )
    )
    for row in result("slate_explanations").to_pylist():
        seen = fitted.seen[row["user_id"]]
        if len(seen) < 3:
            is_preferred = (
                fitted.items[row["item_id"]]["category"]
                == fitted.users[row["user_id"]]["preferred_category"]
            )
            reason = "preferred_category" if is_preferred else "popular"
            assert (row["reason"], row["because_item_id"], row["similarity"]) == (
                reason,
                None,
                None,
            )
        else:
            cosines = {
                item: unit_vectors[item] @ unit_vectors[row["item_id"]] for item in seen
            }
            assert row["reason"] == "similar_program"
            assert [
                row["similarity"],
                cosines[row["because_item_id"]],
            ] == pytest.approx([max(cosines.values())] * 2)


def test_persona_sheet_lists_top_items_with_names_and_reasons(result, fitted):
    item_names = {
        row["item_id"]: row["item_name"] for row in fitted.select("FROM programs")
    } | {None: None}
    explanations = group_slates(result("slate_explanations"))
    fallback_slate = [
        {"item_id": item, "reason": "popular"}
        for item in fitted.best(fitted.popularity, 5)
    ]
    expected = [
        (
            persona["persona"],
            persona["user_id"],
            rank,
            row["item_id"],
            item_names[row["item_id"]],
            row["reason"],
        )
        for persona in run_sql(REVIEW_PERSONAS, fitted.folder).to_pylist()
        for rank, row in enumerate(
            explanations.get(persona["user_id"], fallback_slate)[:5], start=1
        )
    ]
    rows = result("persona_slate_sheet").to_pylist()
    assert sorted(tuple(row.values())[:6] for row in rows) == sorted(expected)
    assert all(
        row["because_item_name"] == item_names[row["because_item_id"]] for row in rows
    )


def test_approximate_slates_have_exact_scores_and_high_recall(result, fitted):
    slates = group_slates(result("approx_slate_retrieval"))
    exact_slates = fitted.slates(20)
    assert set(slates) == {user for user in fitted.users if len(fitted.seen[user]) >= 3}
    recalls = []
    for user, slate in slates.items():
        retrieved = {row["item_id"] for row in slate}
        assert len(retrieved) == len(exact_slates[user])
        fitted.assert_is_best(
            slate,
            fitted.scores(user),
            20,
            fitted.seen[user] | (set(fitted.items) - retrieved),
        )
        recalls.append(len(retrieved & set(exact_slates[user])) / len(retrieved))
    assert np.mean(recalls) >= 0.95


def test_warm_start_converges_to_factors_of_current_matrix(result, exact, folder):
    rows = result("warm_start_refit").sort_by("item_id").to_pylist()
    factors = np.array([row["factors"] for row in rows])
    previous_model = DenseReferenceModel(folder, LAST_WEEK)
    assert [(row["item_id"], row["is_new"]) for row in rows] == [
        (i, i not in previous_model.items) for i in exact.items
    ]
    np.testing.assert_allclose(factors.T @ factors, np.eye(exact.k), atol=1e-9)
    assert exact.captured_share(factors) > 0.999


def test_fold_in_scores_new_history_with_previous_factors(
    spark, lake, result, exact, folder
):
    previous_model = DenseReferenceModel(folder, LAST_WEEK)
    previous_model.adopt_factors(
        dict(
            Inputs(spark, folder)
            .as_of(LAST_WEEK)
            .saved_model(lake)
            .item_factors.frame.collect()
        )
    )
    max_event_ts, max_rating = (
        max(entry[name] for entry in previous_model.entries)
        for name in ("event_ts", "rating")
    )
    recent_events_sql = f"FROM flagged WHERE NOT (no_id OR bad_rating OR bad_time OR orphan) AND dt >= DATE '{LAST_WEEK}'"
    histories = {}
    for pair in exact.select(
        f"FROM pairs SEMI JOIN ({recent_events_sql}) USING (user_id)"
    ):
        if pair["item_id"] in previous_model.items:
            recency = 0.5 ** (max(max_event_ts - pair["event_ts"], 0) / 86400 / 90)
            histories.setdefault(pair["user_id"], {})[pair["item_id"]] = (
                1 + (pair["rating"] / max_rating + recency) / 2
            )

    slates = group_slates(result("fold_in_slates"))
    histories = {
        user: history for user, history in histories.items() if len(history) >= 3
    }
    assert set(slates) == {
        user
        for user, history in histories.items()
        if set(previous_model.items) - set(history)
    }
    for user, slate in slates.items():
        vector = sum(
            weight * previous_model.factors[previous_model.column[item]]
            for item, weight in histories[user].items()
        )
        previous_model.assert_is_best(
            slate, previous_model.factors @ vector, 20, histories[user]
        )
        assert {row["n_history"] for row in slate} == {len(histories[user])}


def test_registration_appends_one_entry_and_model_reloads_unchanged(result, exact):
    *previous_entries, latest_entry = (
        result("register_and_reload_model").sort_by("entry_no").to_pylist()
    )
    default_columns_sql = (
        "false AS is_latest, NULL AS n_users, NULL AS n_items, NULL AS reload_matches"
    )
    assert previous_entries == exact.select(
        f"SELECT entry_no, model_version, data_fingerprint, {default_columns_sql} FROM model_versions ORDER BY entry_no"
    )
    assert (latest_entry["entry_no"], latest_entry["model_version"]) == (
        previous_entries[-1]["entry_no"] + 1,
        VERSION,
    )
    assert (latest_entry["n_users"], latest_entry["n_items"]) == exact.matrix.shape
    assert latest_entry["is_latest"] and latest_entry["reload_matches"]


def test_sweep_matches_reference_models_and_flags_best_trial(result, exact, folder):
    trials = result("hybrid_parameter_sweep").sort_by("trial").to_pylist()
    assert [tuple(trial.values())[:5] for trial in trials] == [
        (1, 64, 1, 90, 3),
        (2, 32, 1, 90, 3),
        (3, 128, 1, 90, 3),
        (4, 64, 4, 90, 3),
        (5, 64, 1, 30, 3),
        (6, 64, 1, 90, 5),
    ]
    for trial in (trials[0], trials[1], trials[2], trials[5]):
        slates = DenseReferenceModel(folder, n_factors=trial["n_factors"]).slates(
            10, trial["cold_start_min"]
        )
        assert trial["ndcg"] == pytest.approx(
            exact.metrics(slates, 10)["ndcg"], abs=0.01
        )
    qualifying = [
        trial for trial in trials if min(trial["ndcg"], trial["coverage"]) >= 0.05
    ]
    assert [trial for trial in trials if trial["qualifies"]] == qualifying
    assert [trial for trial in trials if trial["is_best"]] == sorted(
        qualifying, key=lambda t: -t["ndcg"]
    )[:1]
