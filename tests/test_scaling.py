"""Tests for data skew handling and query plan properties that affect cluster performance."""

import random
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from slatemill.limits import BROADCAST_BYTES, ROWS_PER_TASK
from slatemill.models.explanations import count_cooccurrences
from slatemill.operators.groups import rebatch_by_group
from slatemill.operators.joins import lookup_join
from slatemill.operators.running import with_row_index, totals_as_of
from slatemill.operators.training_set import TrainingSet
from slatemill.queries.inputs import Inputs
from slatemill.settings import DEFAULTS
from tests.support import (
    assert_same_rows,
    configured,
    frame,
    override_limits,
    get_physical_plan,
    rows_of,
)

FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(scope="module")
def skewed(spark):
    keys = [1] * 2000 + [None] * 300 + [2] * 300 + list(range(3, 400))
    return frame(
        spark, "key BIGINT, value INT", [(key, index) for index, key in enumerate(keys)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = frame(
        spark,
        "key BIGINT, label STRING",
        [(1, "a"), (1, "b"), (5, "c"), (None, "d"), (999, "e")],
    )
    with override_limits(spark, {BROADCAST_BYTES: 0, ROWS_PER_TASK: 50}):
        salted_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(salted_df, skewed.join(lookup_df, ["key"], how))


def test_salting_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = frame(spark, "key BIGINT", [(key,) for key in range(400)])
    with configured(spark, FORCE_SHUFFLE_CONF), override_limits(
        spark, {BROADCAST_BYTES: 0, ROWS_PER_TASK: 50}
    ):
        assert get_max_partition_fraction(skewed.join(lookup_df, "key")) > 0.7
        assert get_max_partition_fraction(lookup_join(skewed, lookup_df, ["key"])) < 0.3


@pytest.mark.parametrize("period", [1, 7, 10**6])
def test_totals_as_of_matches_brute_force_scan(spark, period):
    rng = random.Random(period)
    events = [
        (rng.choice([1, 1, 2]), rng.randint(-30, 30), *[rng.randint(-5, 5)] * 2)
        for _ in range(80)
    ]
    probes = [
        (rng.choice([1, 2, 3, None]), rng.randint(-40, 60)) for _ in range(80)
    ] * 2
    expected = []
    for key, as_of_ts in probes:
        values = [
            value
            for event_key, event_ts, value, _ in events
            if event_key == key and event_ts <= as_of_ts
        ]
        expected.append(
            (key, as_of_ts, sum(values) if values else None, min(values, default=None))
        )

    schema = "key BIGINT, at BIGINT, total BIGINT, lowest BIGINT"
    input_dfs = frame(spark, "key BIGINT, at BIGINT", probes), frame(
        spark, schema, events
    )
    actual = totals_as_of(
        *input_dfs, ["key"], {"total": "sum", "lowest": "min"}, period
    )
    assert_same_rows(actual, frame(spark, schema, expected))


def test_totals_as_of_distributes_single_key_across_partitions(spark):
    events = spark.range(5000).selectExpr("id div 5000 AS key", "id AS at")
    with configured(spark, FORCE_SHUFFLE_CONF):
        totals = totals_as_of(
            events, events.selectExpr("*", "1L AS n"), ["key"], {"n": "sum"}, period=50
        )
        assert get_max_partition_fraction(totals.filter("n = at + 1")) < 0.3
        assert totals.filter("n = at + 1").count() == 5000


def test_rows_are_numbered_across_partitions(spark, skewed):
    with configured(spark, FORCE_SHUFFLE_CONF):
        indexed_df = with_row_index(skewed, [desc("value")], "place")
    assert rows_of(indexed_df.select("place", "value")) == list(
        enumerate(reversed(range(skewed.count())))
    )


def test_user_histories_plan_has_two_shuffles_and_predicate_pushdown(spark, sample_dir):
    inputs = Inputs(spark, sample_dir, DEFAULTS.updated({"history_days": 180}))
    plan = get_physical_plan(inputs.histories())
    assert plan.count("hashpartitioning(") == 2
    assert (
        "GreaterThanOrEqual(event_ts,1751673600)" in plan
        and "LessThanOrEqual(rating,5.0)" in plan
    )
    assert "source_system" not in plan and "item_name" not in plan


@pytest.mark.parametrize("seed", range(20))
def test_rebatching_preserves_groups_across_batch_boundaries(seed):
    rng = random.Random(seed)
    keys = sorted(rng.choices(range(6), k=seed))
    boundaries = sorted(rng.choices(range(20), k=seed % 9))
    record_batch = pa.record_batch({"group": pa.array(keys, pa.int64())})
    batches = [
        record_batch[start:stop] for start, stop in pairwise([0, *boundaries, 20])
    ]
    groups = [
        batch["group"][span].to_pylist()
        for batch, spans in rebatch_by_group(batches)
        for span in spans
    ]
    assert groups == [list(group) for _, group in groupby(keys)]


def test_hot_item_cooccurrence_counting_is_balanced_across_tasks(spark, monkeypatch):
    histories = spark.range(8000, numPartitions=8).selectExpr(
        "id AS user_id", "array(1 + id % 40, 0L) AS seen"
    )
    training = TrainingSet(
        histories, None, None, n_users=8000, n_entries=16_000, longest_history=2
    )
    partial_counts = []
    original_map_in_arrow = type(histories).mapInArrow

    def spy_map_in_arrow(*args):
        partial_counts.append(original_map_in_arrow(*args))
        task_totals = [
            row[1]
            for row in partial_counts[-1]
            .groupBy(spark_partition_id())
            .sum("n_shared")
            .collect()
        ]
        assert max(task_totals) <= 2 * sum(task_totals) / min(
            8, spark.sparkContext.defaultParallelism
        )
        return partial_counts[-1]

    monkeypatch.setattr(type(histories), "mapInArrow", spy_map_in_arrow)
    with override_limits(spark, {ROWS_PER_TASK: 100}):
        cooccurrences = count_cooccurrences(
            spark.range(1, 50).selectExpr("0L AS low", "id AS high"), training
        )
    assert rows_of(cooccurrences) == [(0, item, 200) for item in range(1, 41)]
    assert partial_counts and "Exchange" not in get_physical_plan(partial_counts[0])
