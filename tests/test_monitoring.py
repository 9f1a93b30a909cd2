"""Tests for retraining triggers, slate guardrails and the incident log."""

from datetime import date, timedelta

import pytest

from slatemill.functions.clock import epoch_seconds
from slatemill.monitoring.incidents import AlertConfig, record_alerts
from slatemill.monitoring.retraining import compute_catalogue_turnover, quality_drop
from slatemill.queries.inputs import Inputs
from slatemill.queries.monitoring import compute_alerts, slate_guardrail_report
from slatemill.settings import DEFAULTS
from slatemill.sources.tables import SCHEMAS, records_to_dataframe
from tests.support import frame, rows_of, utc, write_tables

PROGRAMS = [
    {"item_id": item_id, "item_name": "yoga", "category": f"kind {item_id}"}
    for item_id in range(10)
]


def make_program_changes(items, changed_at, **overrides):
    record = {"item_name": "yoga", "changed_at": utc(changed_at), "is_removal": False}
    return [
        {"item_id": item_id, "category": f"kind {item_id}", **record, **overrides}
        for item_id in items
    ]


def slate(batch_id, user_id, items, generated_at, **overrides):
    record = {
        "batch_id": batch_id,
        "user_id": user_id,
        "generated_at": utc(generated_at),
        "model_path": "m",
    }
    return [
        {
            **record,
            "slate_rank": rank,
            "item_id": item_id,
            "category": f"kind {item_id}",
            **overrides,
        }
        for rank, item_id in enumerate(items, start=1)
    ]


@pytest.mark.parametrize(
    "feed, expected",
    [
        (make_program_changes(range(10, 40), "2025-12-30"), (0.75, 0)),
        (make_program_changes(range(4), "2025-12-30", is_removal=True), (0.4, 0)),
        (
            make_program_changes(
                range(8, 20), "2025-11-01", valid_from=date(2025, 12, 31)
            ),
            (0, 0.6),
        ),
        (
            make_program_changes(
                range(10), "2026-04-01", venue="pool", valid_from=date(2025, 12, 31)
            ),
            (0, 0),
        ),
        (
            make_program_changes(range(10), "2025-12-26", venue="pool")
            + make_program_changes(range(2, 10), "2025-12-27"),
            (0.2, 0),
        ),
    ],
    ids=[
        "mass additions",
        "mass removals",
        "a launch in the feed",
        "edits after the run",
        "edits undone",
    ],
)
def test_catalogue_turnover_since_last_training(spark, feed, expected):
    programs = records_to_dataframe(spark, PROGRAMS, SCHEMAS["programs"])
    feed = records_to_dataframe(spark, feed, SCHEMAS["program_changes"])
    turnover = compute_catalogue_turnover(
        programs, feed, epoch_seconds("2025-12-25"), DEFAULTS.run_ts
    )
    assert tuple(turnover.first()) == pytest.approx(expected)


@pytest.mark.parametrize(
    "ranks_of_the_hit, expected",
    [([1, 1, 3, 3, 1], 0.5), ([1, 1, 1, 3, 3], 0), ([1, 3], None)],
    ids=["a lasting drop", "one bad batch and an unripe one", "too few batches"],
)
def test_quality_drop_reports_only_sustained_degradation(
    spark, ranks_of_the_hit, expected
):
    days = [
        (date(2025, 11, 28) + timedelta(weeks=week)).isoformat()
        for week in range(len(ranks_of_the_hit))
    ]
    served = [
        row
        for day, rank in zip(days, ranks_of_the_hit)
        for row in slate(day, 1, range(rank)[::-1], day)
    ]
    clean_df = frame(
        spark,
        "user_id BIGINT, item_id BIGINT, event_ts BIGINT",
        [(1, 0, epoch_seconds(d)) for d in days],
    )
    drop_df = quality_drop(
        records_to_dataframe(spark, served, SCHEMAS["served_slates"]),
        clean_df,
        DEFAULTS,
    )
    assert drop_df.first()[0] == pytest.approx(expected)


def test_each_guardrail_flags_only_its_own_violations(spark, tmp_path):
    today, earlier = "2025-12-20", utc("2025-12-01")
    served = [
        *slate("acceptable", 1, [0, 1], today),
        *slate("repeating", 2, [0, 1, 0], today),
        *slate("repeating", 3, [0], today) * 2,
        *slate("ineligible", 4, [404], today),
        *slate("ineligible", 5, [10], today),
        *slate("one_sided", 6, range(4), today, category="swim"),
        *slate("already_engaged", 7, [3], today),
        *slate("acceptable", 8, [2], "2025-12-06"),
        *slate("stale", 8, [2], today),
        *slate("suppressed", 9, [0], today),
    ]
    tables = {
        "served_slates": served,
        "programs": [*PROGRAMS, {"item_id": 10, "category": "swim", "banned": True}],
        "interactions": [
            {
                "user_id": 7,
                "item_id": 3,
                "rating": 5.0,
                "event_ts": 1000,
                "landed_at": earlier,
            }
        ],
        "suppressions": [
            {"user_id": 9, "starts_at": earlier},
            {"user_id": 1, "starts_at": utc("2025-12-21")},
        ],
    }
    report = [
        row.asDict()
        for row in slate_guardrail_report(
            spark, write_tables(tmp_path, tables)
        ).collect()
    ]
    assert len(report) == 7
    for counts in report:
        rule = counts.pop("batch_id")
        n_slates = counts.pop("n_slates")
        assert {name: n for name, n in counts.items() if n} == {f"n_{rule}": n_slates}


def test_alerts_are_deduplicated_across_overlapping_date_ranges(
    spark, lake, awkward_dir
):
    configs = AlertConfig("2025-11-17", "2025-11-30"), AlertConfig(
        "2025-11-25", "2025-12-10"
    )
    first_df, second_df = (
        compute_alerts(Inputs(spark, awkward_dir), config) for config in configs
    )
    first_rows = rows_of(record_alerts(first_df, lake))
    log = rows_of(record_alerts(second_df, lake))
    second_rows = rows_of(second_df)
    assert set(log) == {*first_rows, *second_rows} and len(log) == len(set(log)) < len(
        first_rows
    ) + len(second_rows)
