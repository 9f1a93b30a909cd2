"""Tests that model versions and tuning trials from the same fit share one stored users table."""

from dataclasses import replace

import pytest

from slatemill.models.factorization import project
from slatemill.models.hybrid import HybridModel
from slatemill.models.registry import ModelRegistry
from slatemill.plans.tuning import HybridExperiment
from slatemill.queries.inputs import Inputs
from slatemill.settings import DEFAULTS
from slatemill.sources.zones import Zone
from tests.support import assert_same_rows

SMALL_MODEL_SETTINGS = replace(DEFAULTS, n_factors=6)


@pytest.fixture(scope="module")
def training(spark, awkward_dir):
    return Inputs(spark, awkward_dir).training_set()


def test_versions_share_user_files_and_reject_mismatched_fit(training, lake):
    registry = ModelRegistry(lake)
    model = HybridModel.fit(training, SMALL_MODEL_SETTINGS)
    first = registry.save(model, "first")
    third = registry.save(
        model, "third", twin=registry.save(model, "second", twin=first)
    )
    assert set(third.users.inputFiles()) == set(first.users.inputFiles())
    assert HybridModel.load(lake.zone("models/third")).equals(first)
    with pytest.raises(ValueError, match="another fit"):
        registry.save(
            HybridModel.fit(training, replace(SMALL_MODEL_SETTINGS, n_factors=7)),
            "wider",
            twin=first,
        )


def test_trials_with_same_weighting_share_user_files_and_load_own_factors(
    spark, training, lake
):
    experiment = HybridExperiment("sharing", training, lake, SMALL_MODEL_SETTINGS)
    experiment.run([{"n_factors": 3}, {}, {"alpha": 4.0}])
    low_rank, high_rank, reweighted = (
        HybridModel.load(Zone(spark, trial["model_path"]))
        for trial in experiment.trials
    )
    assert (
        set(low_rank.users.inputFiles())
        == set(high_rank.users.inputFiles())
        != set(reweighted.users.inputFiles())
    )
    assert (low_rank.facts["rank"], high_rank.facts["rank"]) == (3, 6)
    expected_factors = project(training.matrix_rows, low_rank.item_factors, ["user_id"])
    assert_same_rows(low_rank.users.select("user_id", "factors"), expected_factors)
