"""Tests that strategies for catalogues too large for memory produce the same models and slates as the defaults."""

from dataclasses import replace

import numpy as np
import pytest

from slatemill.errors import InsufficientDataError, ConvergenceError
from slatemill.limits import BROADCAST_BYTES, MATRIX_BYTES, ROWS_PER_TASK
from slatemill.models.als import AlsParameters, fit_als
from slatemill.models.approximate import approximate_slates
from slatemill.models.explanations import explain_slates
from slatemill.models.factorization import (
    cumulative_variance_ratios,
    factorize,
    project,
)
from slatemill.models.hybrid import HybridModel
from slatemill.operators.training_set import TrainingSet
from slatemill.queries.inputs import Inputs
from slatemill.settings import DEFAULTS
from slatemill.sources.zones import Lake
from tests.brute_force import DenseReferenceModel, group_slates
from tests.support import assert_same_rows, frame, override_limits

RANK = 8
BASIS_ONLY_LIMITS = {MATRIX_BYTES: 52_000, ROWS_PER_TASK: 100}
LOW_MEMORY_LIMITS = {MATRIX_BYTES: 2_000, ROWS_PER_TASK: 40}
STRATEGIES = pytest.mark.parametrize(
    "limits",
    [{}, BASIS_ONLY_LIMITS, LOW_MEMORY_LIMITS],
    ids=["gram", "passes", "joins"],
)


@pytest.fixture(scope="module")
def training(spark, awkward_dir):
    training = Inputs(spark, awkward_dir).training_set()
    return replace(training, histories=training.histories.repartition(3, "user_id"))


@pytest.fixture(scope="module")
def model(spark, training, tmp_path_factory):
    zone = Lake(spark, str(tmp_path_factory.mktemp("lake"))).zone("model")
    return HybridModel.fit(training, replace(DEFAULTS, n_factors=RANK)).save(zone)


def collect_factor_matrix(factorization):
    return np.array(
        factorization.item_factors.frame.toArrow()
        .sort_by("item_id")["factors"]
        .to_pylist()
    )


def make_identical_user_training_set(spark, n_users, n_items):
    rows = [(user, item, 5, 100) for user in range(n_users) for item in range(n_items)]
    pairs_df = frame(
        spark, "user_id BIGINT, item_id BIGINT, rating BIGINT, event_ts BIGINT", rows
    )
    programs_df = frame(
        spark,
        "item_id BIGINT, category STRING",
        [(item, "swim") for item in range(n_items)],
    )
    return TrainingSet.from_pairs(
        pairs_df, programs_df, replace(DEFAULTS, test_fraction=0.0)
    )


@STRATEGIES
def test_all_strategies_find_leading_singular_vectors(
    spark, training, model, awkward_dir, limits
):
    reference = DenseReferenceModel(awkward_dir, n_factors=RANK)
    partial_factors_df = model.items.filter("item_id < 140").selectExpr(
        "item_id", "slice(factors, 1, 3) AS factors"
    )
    with override_limits(spark, limits):
        factorization = factorize(training, RANK, seed=42, start=partial_factors_df)
    factors = collect_factor_matrix(factorization)
    np.testing.assert_allclose(factors.T @ factors, np.eye(RANK), atol=1e-8)
    np.testing.assert_allclose(
        factorization.singular_values, reference.singular_values, rtol=5e-3
    )
    assert reference.captured_share(factors) > 0.999
    baseline = collect_factor_matrix(
        factorize(training, RANK, seed=42, start=partial_factors_df)
    )
    np.testing.assert_allclose(
        reference.matrix @ factors @ factors.T,
        reference.matrix @ baseline @ baseline.T,
        atol=1e-6,
        rtol=0,
    )


@pytest.mark.parametrize(
    "limits", [BASIS_ONLY_LIMITS, LOW_MEMORY_LIMITS], ids=["passes", "joins"]
)
def test_all_strategies_produce_same_slates_and_scores(spark, training, model, limits):
    with override_limits(spark, limits):
        factorization = factorize(training, RANK, seed=42)
    low_memory_model = HybridModel.fit(
        training, replace(DEFAULTS, n_factors=RANK), factorization
    )
    assert factorization.n_refinements == model.facts["n_refinements"]
    assert_same_rows(low_memory_model.slates(20), model.slates(20), tolerance=1e-6)


def test_factorize_raises_when_not_converged(training, monkeypatch):
    monkeypatch.setattr("slatemill.models.factorization.MAX_REFINEMENTS", 1)
    with pytest.raises(ConvergenceError):
        factorize(training, RANK, seed=42)


def test_join_based_als_with_skewed_items_split_matches_default(spark, training, lake):
    baseline_model = fit_als(training, AlsParameters(rank=6))
    with override_limits(spark, {MATRIX_BYTES: 2_000, ROWS_PER_TASK: 10}):
        join_based_model = fit_als(training, AlsParameters(rank=6)).save(
            lake.zone("als")
        )
    assert_same_rows(
        join_based_model.slates(20), baseline_model.slates(20), tolerance=1e-6
    )


@pytest.mark.parametrize("limits", [{}, {MATRIX_BYTES: 8}], ids=["gram", "joins"])
def test_rank_one_matrix_yields_orthonormal_factors(spark, limits):
    training = make_identical_user_training_set(spark, n_users=6, n_items=5)
    with override_limits(spark, limits):
        factorization = factorize(training, 64, seed=42)
    factors = collect_factor_matrix(factorization)
    np.testing.assert_allclose(factors.T @ factors, np.eye(4), atol=1e-8)
    np.testing.assert_allclose(
        factorization.singular_values, [2 * 30**0.5, 0, 0, 0], atol=1e-5
    )
    assert cumulative_variance_ratios(factorization, training) is None


def test_factorize_raises_with_only_two_users(spark):
    with pytest.raises(InsufficientDataError):
        factorize(
            make_identical_user_training_set(spark, n_users=2, n_items=5), 64, seed=42
        )


def test_join_based_user_factors_match_default(spark, training, model):
    with override_limits(spark, {**LOW_MEMORY_LIMITS, BROADCAST_BYTES: 0}):
        assert model.item_factors.n_blocks > 1
        join_based_df = project(training.matrix_rows, model.item_factors, ["user_id"])
    assert_same_rows(join_based_df, model.users.select("user_id", "factors"))


def test_blockwise_slates_match_default(spark, model):
    with override_limits(spark, LOW_MEMORY_LIMITS):
        blockwise_df = model.recommend(DEFAULTS)
    assert_same_rows(blockwise_df, model.recommend(DEFAULTS))


def test_seen_items_are_eligible_when_exclude_seen_is_false(spark, model, awkward_dir):
    reference = DenseReferenceModel(awkward_dir)
    reference.adopt_factors(dict(model.item_factors.frame.collect()))
    with override_limits(spark, LOW_MEMORY_LIMITS):
        slates = group_slates(
            model.recommend(replace(DEFAULTS, exclude_seen=False, top_n=7)).toArrow()
        )
    for user in reference.users:
        reference.assert_is_best(slates[user], reference.scores(user), 7)


def test_blockwise_approximate_slates_are_full_and_match_default(spark, model):
    def get_low_recall_slates():
        return approximate_slates(
            model.warm_users, model.item_factors, 5, seed=42, reach=0
        )

    with override_limits(spark, LOW_MEMORY_LIMITS):
        blockwise_df = get_low_recall_slates()
    assert blockwise_df.filter("size(slate) = 5").count() == model.warm_users.count()
    assert_same_rows(blockwise_df, get_low_recall_slates())
    assert not blockwise_df.join(
        model.slates(5), ["user_id", "slate"], "left_anti"
    ).isEmpty()


def test_join_based_explanations_match_default(spark, model):
    with override_limits(spark, LOW_MEMORY_LIMITS):
        join_based_df = explain_slates(model, 5)
    assert_same_rows(
        join_based_df.drop("because_item_id"),
        explain_slates(model, 5).drop("because_item_id"),
    )
