"""Test source mixing targets against a reference allocation, and training order against schedule integrals."""

from dataclasses import replace

import numpy as np
import pytest

from slatemill.llm.mixing import Curriculum, WeightSchedule, mix_sources, plan_mix
from slatemill.llm.queries import CURRICULUM, curriculum_mix
from tests.llm.corpus import documents, make_edge_case_rows, select
from tests.support import assert_same_rows, get_physical_plan


def compute_expected_targets(sizes):
    weights = {
        name: (3, 1, 2)[n % 3]
        for n, name in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        if not (
            over_cap := [
                name for name in weights if scale * weights[name] > 2 * sizes[name]
            ]
        ):
            return capped | {name: scale * weight for name, weight in weights.items()}
        for name in over_cap:
            capped[name], _ = 2 * sizes[name], weights.pop(name)


def assert_on_target(plan, rows):
    """Check ``plan`` (source, size, source size, target, sampled words) against targets for ``rows`` (source, text)."""
    sizes = {}
    for source, text in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").encode().split())
    assert len(plan) == len(rows)
    for source, target in compute_expected_targets(sizes).items():
        _, doc_sizes, source_sizes, targets, sampled_words = zip(
            *(row for row in plan if row[0] == source)
        )
        assert set(source_sizes) == {sizes[source]} and list(set(targets)) == [
            pytest.approx(target)
        ]
        assert abs(sum(sampled_words) - target) <= max(doc_sizes) / 2 + 1e-6
        assert all(
            n_words in (0, size, 2 * size)
            for size, n_words in zip(doc_sizes, sampled_words)
        )


def test_edge_case_inputs_meet_targets_regardless_of_partitioning(spark):
    sources = ["hot"] * 6 + ["", "Z", "a", "é", "￿", "🙂", None]
    rows = [(n, "word " * (n % 17), "en", sources[n % 13]) for n in range(400)]
    rows += [(*row, None, "odd") for row in make_edge_case_rows(500)]
    rows += [(None, "a b", None, "hot")] * 3 + [(7, None, None, "void")]
    plan_df = plan_mix(documents(spark, rows), CURRICULUM)
    plan_rows = plan_df.selectExpr(
        "source", "size", "source_size", "target", "size * size(positions)"
    ).collect()
    assert_on_target(plan_rows, [(row[3], row[1]) for row in rows])

    mixed_df = mix_sources(documents(spark, reversed(rows)), CURRICULUM)
    assert_same_rows(
        mixed_df.select("doc_id", "position"),
        plan_df.selectExpr("doc_id", "explode(positions) AS position"),
    )
    assert mixed_df.first()["size"] == "extra" and not any(
        op in get_physical_plan(mixed_df) for op in ("Python", "Arrow")
    )


def test_cumulative_source_counts_match_schedule_integrals(spark):
    schedules = {
        "fading": WeightSchedule.ramp(2, 0),
        "late": WeightSchedule(((0, 0), (0.5, 0), (0.5, 1), (1, 3))),
        None: WeightSchedule(((0, 0), (0.25, 4), (1, 0))),
    }
    rows = [(n, "one two", "en", list(schedules)[n % 3]) for n in range(900)]
    mixed = mix_sources(
        documents(spark, rows), Curriculum(named=schedules, budget=1.2, max_epochs=3)
    ).collect()
    assert [row.position for row in mixed] == sorted(
        row.position for row in mixed
    ) and len(mixed) == 1080
    for source, schedule in schedules.items():
        for progress in (0.1, 0.3, 0.5, 0.8, 1):
            times = np.linspace(0, progress, 20_001)
            area = np.trapezoid(np.interp(times, *zip(*schedule.knots)), times)
            cumulative_count = sum(
                row.source == source and row.position <= progress for row in mixed
            )
            assert cumulative_count == pytest.approx(1080 * area / 4, abs=0.6)


def test_excess_budget_is_unused_and_zero_weight_or_empty_sources_are_not_sampled(
    spark,
):
    rows = [(1, "a b c", "en", "x"), (2, "d", "en", "y"), (3, "e", "en", "muted")]
    curriculum = replace(
        CURRICULUM, budget=9, named={"muted": WeightSchedule.ramp(0, 0)}
    )
    assert sorted(
        row.doc_id for row in mix_sources(documents(spark, rows), curriculum).collect()
    ) == [1, 1, 2, 2]
    assert [
        tuple(row) for row in plan_mix(documents(spark, [(1,)]), CURRICULUM).collect()
    ] == [(1, None, 0, 0, 0, [])]


@pytest.mark.parametrize(
    "knots", [((0, 1),), ((0, 1), (1, -1)), ((0, 1), (0.6, 1), (0.4, 1), (1, 1))]
)
def test_schedule_rejects_incomplete_negative_or_unsorted_knots(knots):
    with pytest.raises(ValueError):
        WeightSchedule(knots)


def test_query_meets_targets_on_sample_data(spark, sample_dir):
    plan = (
        curriculum_mix(spark, sample_dir)
        .select("source", "size", "source_size", "target", "taken")
        .collect()
    )
    assert_on_target(
        plan,
        [
            (row["source"], row["text"])
            for row in select("FROM documents", sample_dir).to_pylist()
        ],
    )
