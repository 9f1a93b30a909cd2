"""Tests that optimized slate ranking and evaluation agree with the baseline implementations."""

import random

import numpy as np
import pytest

from slatemill.limits import BROADCAST_BYTES, HEAD_HISTORY
from slatemill.models.retrieval import (
    EXCLUDED_SCORE,
    top_n_threshold,
    nth_highest_score,
)
from slatemill.operators.evaluation import judge
from slatemill.operators.popularity import with_blend_slate
from slatemill.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    frame,
    override_limits,
    get_physical_plan,
    record_calls,
    rows_of,
)


@pytest.mark.parametrize("n_listed", [0, 12])
def test_shuffle_free_evaluation_matches_join_strategy(spark, n_listed):
    rng = random.Random(0)

    def sample_items():
        return rng.choices(range(16), k=rng.randrange(9))

    rows = [
        ("m", user, 3, sample_items(), sample_items() if user else None)
        for user in range(200)
    ]
    slates_df = frame(
        spark,
        "model STRING, user_id LONG, n_history LONG, held_out ARRAY<LONG>, slate ARRAY<LONG>",
        rows,
    )
    items_df = frame(
        spark,
        "item_id BIGINT, category STRING",
        [(item, "abc"[item % 3]) for item in range(n_listed)],
    )
    shuffle_free_df = judge(slates_df, items_df, 5)
    with override_limits(spark, {BROADCAST_BYTES: -1}):
        join_based_df = judge(slates_df, items_df, 5)
    assert "Exchange" not in get_physical_plan(shuffle_free_df)
    columns = [
        name.replace("shown", "sort_array(shown)") for name in join_based_df.columns
    ]
    assert_same_rows(
        shuffle_free_df.selectExpr(*columns), join_based_df.selectExpr(*columns)
    )


@pytest.mark.parametrize("n_items", [3, 100, 2401])
def test_top_n_threshold_keeps_all_top_items_with_few_false_positives(n_items):
    scores = np.random.default_rng(0).standard_normal((50, n_items))
    scores[0, :-4] = EXCLUDED_SCORE
    thresholds = top_n_threshold(scores, 10)
    assert (thresholds <= nth_highest_score(scores, 10)).all()
    assert (scores[1:] >= thresholds[1:, None]).sum(axis=1).mean() < 12


def test_overall_top_items_are_not_carried_through_user_id_joins(spark, monkeypatch):
    score_exprs = "1 - id / 20 AS popularity", "1 - id / 40 AS preferred_score"
    items_df = spark.range(12).selectExpr(
        "1 AS model", "id AS item_id", "string(id % 2) AS category", *score_exprs
    )
    schema = "model INT, user_id BIGINT, preferred_category STRING, seen ARRAY<BIGINT>"
    users_df = frame(
        spark, schema, [(1, 1, "0", [0]), (1, 2, "1", [0, 1, 2, 3, 4, 5, 7, 9])]
    )
    join_calls = record_calls(monkeypatch, type(users_df), "join")
    with override_limits(spark, {HEAD_HISTORY: 2}):
        slates_df = with_blend_slate(
            users_df, materialize(items_df), 3, 8, within=["model"]
        )
    assert rows_of(slates_df.select("user_id", "slate")) == [
        (1, [2, 4, 6]),
        (2, [11, 6, 8]),
    ]
    assert not any(
        "overall" in left_df.columns
        for left_df, _, join_keys, *_ in join_calls
        if "user_id" in join_keys
    )
