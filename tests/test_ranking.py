"""Tests for ranking metrics and shared rankings, using small cases that can be verified by hand."""

import random
from dataclasses import replace
from math import log2

import pytest

from slatemill.functions import ranking
from slatemill.functions.numeric import stable_sum
from slatemill.limits import HEAD_HISTORY
from slatemill.operators.evaluation import judge, variety
from slatemill.operators.pairs import holdout_split
from slatemill.operators.popularity import (
    BLEND_SCORE_EXPR,
    compute_item_popularity,
    build_slate_rows,
    with_blend_slate,
    with_popular_slate,
)
from slatemill.queries.inputs import Inputs
from slatemill.settings import DEFAULTS, SPLIT_STRATEGIES
from tests.support import (
    assert_same_rows,
    frame,
    override_limits,
    get_physical_plan,
    rows_of,
)


@pytest.mark.parametrize(
    "slate, truth, k, expected",
    [
        ([7, 8, 9], [8, 7], 3, (2 / 3, 1, 1, 1)),
        (
            [5, 6, 7, 8],
            [6, 8, 1],
            4,
            (1 / 2, 2 / 3, 1 / 3, (1 / log2(3) + 1 / log2(5)) / (1.5 + 1 / log2(3))),
        ),
        (
            [5, 6, 7, 8],
            [6, 8, 1],
            2,
            (1 / 2, 1 / 3, 1 / 4, 1 / log2(3) / (1 + 1 / log2(3))),
        ),
        ([5], [5], 10, (1 / 10, 1, 1, 1)),
        ([5, 6], [6], 1, (0, 0, 0, 0)),
        ([5, 6], [], 2, (0, 0, 0, 0)),
        ([], [5], 2, (0, 0, 0, 0)),
    ],
)
def test_precision_recall_average_precision_and_ndcg(spark, slate, truth, k, expected):
    hits_df = frame(
        spark, "slate ARRAY<BIGINT>, truth ARRAY<BIGINT>", [(slate, truth)]
    ).selectExpr(
        f"{ranking.hit_ranks('slate', 'truth')} AS hit_ranks", "size(truth) AS n_truth"
    )
    assert tuple(
        hits_df.selectExpr(*ranking.per_user_metrics(k).values()).first()
    ) == pytest.approx(expected)


def test_coverage_and_diversity_include_short_and_empty_slates(spark):
    items = frame(spark, "item_id BIGINT, category STRING", enumerate("aabcdefghi"))
    slates = [("m", 1, [0, 1, 2, 9]), ("m", 2, [0, 1]), ("m", 3, [2]), ("m", 4, [])]
    slates = frame(spark, "model STRING, user_id BIGINT, slate ARRAY<BIGINT>", slates)
    evaluated_df = judge(
        slates.selectExpr("*", "array(5L) AS held_out", "1 AS n_history"), items, k=3
    )
    assert rows_of(variety(evaluated_df, n_items=10)) == [("m", 3, 0.3, 0.166667)]


@pytest.mark.parametrize(
    "categories, expected",
    [
        ("aab", [(1, 1, 2, 0.625, "b"), (1, 2, 0, 0.5, "a")]),
        ("bbb", [(1, 1, 0, 0.5, "b"), (1, 2, 2, 0.125, "b")]),
    ],
    ids=["affinity leads", "one category gives no affinity"],
)
def test_blend_slates(spark, categories, expected):
    matrix = frame(
        spark,
        "item_id BIGINT, confidence DOUBLE",
        [(0, 2.0), (0, 2.0), (1, 2.0), (2, 1.0)],
    )
    items = compute_item_popularity(
        matrix, frame(spark, "item_id BIGINT, category STRING", enumerate(categories))
    )
    users = [(1, "b", [1]), (2, "b", [0, 1, 2])]
    users = frame(
        spark, "user_id BIGINT, preferred_category STRING, seen ARRAY<BIGINT>", users
    )
    assert (
        rows_of(
            build_slate_rows(
                with_blend_slate(users, items, 20, 3), items, BLEND_SCORE_EXPR
            )
        )
        == expected
    )


@pytest.mark.parametrize("with_slate", [with_popular_slate, with_blend_slate])
def test_long_user_history_does_not_grow_shared_candidate_list(
    spark, awkward_dir, with_slate
):
    training = Inputs(spark, awkward_dir).training_set()
    with override_limits(spark, {HEAD_HISTORY: 9}):
        capped_df = with_slate(
            training.histories, training.items, 20, training.longest_history
        )
    assert training.longest_history > 60 and "Arguments: 29," in get_physical_plan(
        capped_df
    )
    assert_same_rows(
        capped_df,
        with_slate(training.histories, training.items, 20, training.longest_history),
    )


def test_holdout_split_sizes_and_tie_breaking(spark):
    rows = [
        (n_pairs, item, 100)
        for n_pairs in (1, 2, 3, 5, 6, 10)
        for item in range(n_pairs)
    ]
    pairs = frame(spark, "user_id BIGINT, item_id BIGINT, event_ts BIGINT", rows)
    holdout_df = (
        holdout_split(pairs, DEFAULTS)
        .filter("split = 'test'")
        .select("user_id", "item_id")
    )
    assert rows_of(holdout_df) == [(3, 2), (5, 4), (6, 4), (6, 5), (10, 8), (10, 9)]
    assert (
        holdout_split(pairs, replace(DEFAULTS, test_fraction=0.99))
        .filter("split = 'train'")
        .count()
        == 7
    )


@pytest.mark.parametrize("strategy", SPLIT_STRATEGIES)
def test_user_histories_match_split_and_are_sorted_by_time(
    spark, awkward_dir, strategy
):
    inputs = Inputs(spark, awkward_dir, replace(DEFAULTS, split_strategy=strategy))
    training = inputs.training_set()
    assert rows_of(training.train) == rows_of(
        inputs.train_rows().select(training.train.columns)
    )
    holdout_df = training.histories.selectExpr("user_id", "explode(held_out)")
    assert rows_of(holdout_df) == rows_of(
        inputs.split().filter("split = 'test'").select("user_id", "item_id")
    )
    assert training.histories.filter("times <> sort_array(times)").isEmpty()


def test_stable_sums_do_not_depend_on_row_order(spark):
    rng = random.Random(0)
    values = [1 + rng.random() for _ in range(500)]
    rows = [
        (permutation_id, value)
        for permutation_id in range(20)
        for value in rng.sample(values, len(values))
    ]
    permutations_df = frame(spark, "shuffle INT, value DOUBLE", rows)
    sums = spark.sql(
        f"SELECT sum(value), {stable_sum('value')} FROM {{rows}} GROUP BY shuffle",
        rows=permutations_df,
    )
    plain_sums, stable_sums = map(set, zip(*sums.collect()))
    assert len(stable_sums) == 1 < len(plain_sums)
