"""Test that two-tower training learns the same weights whether they are broadcast or joined."""

from slatemill.limits import MATRIX_BYTES
from slatemill.models import two_tower
from slatemill.queries.inputs import Inputs
from tests.support import assert_same_rows, override_limits, record_calls


def test_broadcast_weights_are_materialized_once_and_match_joined_weights(
    spark, lake, awkward_dir, monkeypatch
):
    inputs = Inputs(spark, awkward_dir)
    parameters = two_tower.TowerParameters(8, n_passes=3)
    fit_args = inputs.training_set(), inputs.table("user_profiles"), parameters
    materialize_calls = record_calls(monkeypatch, two_tower, "materialize")
    two_tower.fit_two_towers(*fit_args, lake.zone("broadcast"))
    assert sum(df.columns == ["trait", "factors"] for (df,) in materialize_calls) == 1
    with override_limits(spark, {MATRIX_BYTES: 2_000}):
        two_tower.fit_two_towers(*fit_args, lake.zone("joined"))
    assert_same_rows(
        *(lake.zone(name).latest().read("weights") for name in ("broadcast", "joined")),
        tolerance=1e-6,
    )
