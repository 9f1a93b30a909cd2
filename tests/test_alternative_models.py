"""Tests for the non-hybrid models: holdout accuracy, slate validity and numerical kernels."""

import itertools
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from slatemill.functions.arrays import SparseRows
from slatemill.limits import ROWS_PER_TASK
from slatemill.models.als import AlsParameters, fit_als, solve_users
from slatemill.models.side_features import RIDGE_PENALTY, fit_feature_vectors
from slatemill.models.two_tower import TwoTowerNetwork, TowerParameters, fit_two_towers
from slatemill.plans.tuning import MetricThresholds, select_next_point
from slatemill.queries.alternatives import learned_reranker
from slatemill.queries.inputs import Inputs
from tests.awkward import generate_edge_case_tables
from tests.brute_force import DenseReferenceModel, get_items_by_user, group_slates
from tests.support import (
    assert_same_rows,
    configured,
    override_limits,
    run_queries,
    write_tables,
)

RECOMMENDERS = ["two_tower_retrieval", "side_feature_slates", "implicit_als_slates"]


@pytest.fixture(scope="module")
def on_sample(spark, larger_dir):
    return run_queries(spark, larger_dir, [*RECOMMENDERS, "learned_reranker"])


@pytest.fixture(scope="module")
def on_awkward(spark, awkward_dir):
    return run_queries(
        spark,
        awkward_dir,
        [*RECOMMENDERS, "learned_reranker", "adaptive_parameter_search"],
    )


@pytest.fixture(scope="module")
def sample(larger_dir):
    return DenseReferenceModel(larger_dir)


@pytest.fixture(scope="module")
def awkward(awkward_dir):
    return DenseReferenceModel(awkward_dir)


@pytest.mark.parametrize("name", RECOMMENDERS)
def test_holdout_ndcg_beats_popularity_baseline(on_sample, sample, name):
    assert (
        sample.metrics(get_items_by_user(on_sample[name].result()), 10)["ndcg"]
        > 1.3 * sample.popularity_ndcg()
    )


@pytest.mark.parametrize("name", RECOMMENDERS)
def test_slates_are_full_sorted_and_exclude_seen_items(on_awkward, awkward, name):
    users = set(awkward.users)
    items = set(awkward.items)
    if name != "implicit_als_slates":
        users |= {row["user_id"] for row in awkward.select("FROM user_profiles")}
        items |= {row["item_id"] for row in awkward.select("FROM programs")}
    slates = group_slates(on_awkward[name].result())
    assert set(slates) == users
    for user, slate in slates.items():
        unseen = items - awkward.seen.get(user, set())
        sort_keys = [(-row["score"], row["item_id"]) for row in slate]
        assert [row["slate_rank"] for row in slate] == list(
            range(1, min(20, len(unseen)) + 1)
        )
        assert len({row["item_id"] for row in slate} & unseen) == len(slate)
        assert (
            sort_keys == sorted(sort_keys)
            and np.isfinite([row["score"] for row in slate]).all()
        )
        assert {row.get("known_user", True) for row in slate} == {user in awkward.users}


@pytest.mark.parametrize("name", RECOMMENDERS[:2])
def test_cold_start_users_with_same_attributes_get_same_slates(on_sample, sample, name):
    slates = get_items_by_user(on_sample[name].result())
    by_segment = {}
    for profile in sample.select("FROM user_profiles ANTI JOIN train USING (user_id)"):
        by_segment.setdefault((profile["district"], profile["age_band"]), set()).add(
            tuple(slates[profile["user_id"]])
        )
    assert all(len(distinct_slates) == 1 for distinct_slates in by_segment.values())
    assert len(set.union(*by_segment.values())) > 1


def test_user_solver_matches_dense_weighted_least_squares():
    rng = np.random.default_rng(0)
    items = rng.standard_normal((12, 4))
    extra_confidence = rng.uniform(1, 3, (5, 12)) * (
        np.arange(12) < [[0], [1], [3], [4], [12]]
    )
    rows, columns = np.nonzero(extra_confidence)
    user_factors = solve_users(
        SparseRows(
            np.searchsorted(rows, np.arange(6)),
            columns,
            extra_confidence[rows, columns],
        ),
        items,
        0.7,
    )
    for weights, factors in zip(extra_confidence, user_factors):
        gradient = items.T @ (
            (1 + weights) * (items @ factors - (weights > 0))
        ) + 0.7 * (factors - [0, 0, 0, 1])
        np.testing.assert_allclose(gradient, 0, atol=1e-9)


def test_low_rank_als_recovers_synthetic_preferences(spark, awkward_dir, awkward):
    model = fit_als(Inputs(spark, awkward_dir).training_set(), AlsParameters(rank=6))
    slates = dict(model.slates(10).select("user_id", "slate").collect())
    assert awkward.metrics(slates, 10)["ndcg"] > 2 * awkward.popularity_ndcg()


def test_feature_vectors_fit_rare_values_of_high_cardinality_feature(spark):
    venues_df = spark.range(6000).selectExpr("IF(id < 2, id, 2 + id % 1998) AS venue")
    training_df = venues_df.selectExpr(
        "array('venue=' || venue, 'season=winter') AS traits",
        "array(double(venue = 0), double(venue = 1)) AS factors",
    )
    vectors = dict(fit_feature_vectors(training_df, n_attributes=2, rank=2).collect())
    assert len(vectors) == 2001
    np.testing.assert_allclose(
        [vectors["venue=0"], vectors["venue=1"]],
        np.eye(2) / (1 + RIDGE_PENALTY),
        atol=1e-3,
    )


def test_two_tower_embeds_all_training_items_and_is_partition_invariant(
    spark, lake, awkward_dir
):
    inputs = Inputs(spark, awkward_dir)
    parameters = TowerParameters(8, n_passes=1, steps_between_averages=1)
    training, models = inputs.training_set(), []
    for n_tasks in (1, 4):
        conf = {
            "spark.sql.shuffle.partitions": n_tasks,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        repartitioned = replace(
            training, histories=training.histories.repartition(n_tasks)
        )
        with configured(spark, conf), override_limits(
            spark, {ROWS_PER_TASK: 2000 // n_tasks**2}
        ):
            models.append(
                fit_two_towers(
                    repartitioned,
                    inputs.table("user_profiles"),
                    parameters,
                    lake.zone(f"{n_tasks}"),
                )
            )
    assert_same_rows(
        *(model.slates_through_index(20) for model in models), tolerance=1e-6
    )
    id_embeddings_df = (
        lake.zone("4").latest().read("weights").filter("trait LIKE 'id=%'")
    )
    assert id_embeddings_df.select("factors").distinct().count() == training.n_items


def test_two_tower_gradients_match_finite_differences_and_skip_unused_rows():
    rng = np.random.default_rng(0)
    weight_keys = [*"abcdefg", *(f"layer={i:02d}" for i in range(12))]
    network = TwoTowerNetwork(
        pa.table(
            {
                "trait": weight_keys,
                "factors": (0.5 * rng.standard_normal((19, 3))).tolist(),
            }
        )
    )
    minibatch = (
        np.array([0, 1, 4, 6]),
        rng.integers(5, size=(6, 2)),
        rng.integers(5, size=(3, 2)),
    )
    gradient = np.zeros_like(network.weights)
    loss, rows, gradient[rows] = network.loss_and_gradient(*minibatch)
    assert loss > 0 and not {5, 6} & set(rows)
    for index, derivative in np.ndenumerate(gradient):
        network.weights[index] += 1e-7
        assert (
            network.loss_and_gradient(*minibatch)[0] - loss
        ) / 1e-7 == pytest.approx(derivative, abs=1e-4)
        network.weights[index] -= 1e-7


def test_in_batch_negatives_exclude_duplicates_of_positive_item():
    weight_keys = ["id=1", "user", *(f"layer={i}" for i in range(4))]
    network = TwoTowerNetwork(pa.table({"trait": weight_keys, "factors": [[0.5]] * 6}))
    assert (
        network.loss_and_gradient(
            np.arange(3), np.zeros((2, 1), int), np.full((2, 1), 5)
        )[0]
        == 0
    )


def test_reranker_holdout_auc_beats_served_score(on_sample, sample):
    scores = {
        tuple(row.values())[:3]: row["click_score"]
        for row in on_sample["learned_reranker"].result().to_pylist()
    }
    impressions = sample.select("""
        SELECT batch_id, user_id, item_id, score, bool_or(event_kind = 'click') AS clicked
        FROM entries JOIN feedback USING (batch_id, user_id, item_id) WHERE batch_id >= '20251215'
        GROUP BY ALL HAVING bool_or(event_kind = 'impression')
    """)
    clicked = np.array([row["clicked"] for row in impressions])

    def compute_roc_auc(values):
        return (
            1
            + np.sign(
                np.array(values)[clicked, None] - np.array(values)[~clicked]
            ).mean()
        ) / 2

    reranker_auc = compute_roc_auc(
        [scores[tuple(row.values())[:3]] for row in impressions]
    )
    assert reranker_auc > compute_roc_auc([row["score"] for row in impressions])


def test_reranker_ranks_all_holdout_entries(on_awkward, awkward):
    rows = on_awkward["learned_reranker"].result().to_pylist()
    holdout_rows = awkward.select(
        "SELECT batch_id, user_id, item_id FROM entries WHERE batch_id >= '20251215'"
    )
    assert sorted(tuple(row.values())[:3] for row in rows) == sorted(
        tuple(row.values()) for row in holdout_rows
    )
    assert all(0 <= row["click_score"] <= 1 for row in rows)
    rows.sort(
        key=lambda row: (
            row["batch_id"],
            row["user_id"],
            -row["click_score"],
            row["item_id"],
        )
    )
    for _, slate in itertools.groupby(
        rows, lambda row: (row["batch_id"], row["user_id"])
    ):
        assert all(row["slate_rank"] == rank for rank, row in enumerate(slate, start=1))


def test_reranker_does_not_train_on_holdout_feedback(spark, on_awkward, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    tables["slate_feedback"] = [
        event for event in tables["slate_feedback"] if event["batch_id"] < "20251215"
    ]
    without_holdout_df = learned_reranker(spark, write_tables(tmp_path, tables))
    assert_same_rows(
        without_holdout_df, on_awkward["learned_reranker"].result(), tolerance=1e-6
    )


def test_search_starts_at_defaults_and_never_repeats_a_trial(on_awkward):
    trials = (
        on_awkward["adaptive_parameter_search"].result().sort_by("trial").to_pylist()
    )
    points = [tuple(trial.values())[1:5] for trial in trials]
    assert points[0] == (64, 1, 90, 3) and len(set(points)) == len(points) == 7
    (best,) = [trial for trial in trials if trial["is_best"]]
    assert (
        best["ndcg"]
        == max(trial["ndcg"] for trial in trials if trial["qualifies"])
        > trials[0]["ndcg"]
    )


@pytest.mark.parametrize("peak", [(0.2, 0.9), (0.8, 0.3)])
def test_search_converges_near_optimum(peak):
    grid = np.array(list(itertools.product(np.linspace(0, 1, 11), repeat=2)))
    objective = -((grid - peak) ** 2).sum(axis=1)
    trial_indices = [60]
    while len(trial_indices) < 12:
        trial_indices.append(
            select_next_point(grid, trial_indices, objective[trial_indices])
        )
    assert objective[trial_indices].max() >= -0.011


def test_trial_below_metric_threshold_cannot_be_best():
    trials = [
        {"ndcg": ndcg, "coverage": coverage, "diversity": 1}
        for ndcg, coverage in [(0.9, 0.01), (0.05, 0.05)]
    ]
    assert [
        (t["qualifies"], t["is_best"]) for t in MetricThresholds().judge(trials)
    ] == [(False, False), (True, True)]
    assert not MetricThresholds().judge(trials[:1])[0]["is_best"]
