"""Tests for the input data quality gate, using handcrafted invalid records."""

from dataclasses import replace

import pytest

from slatemill.errors import QualityGateError
from slatemill.plans.gates import enforce_input_gate
from slatemill.plans.ingestion import run_delivery_gate
from slatemill.settings import DEFAULTS
from slatemill.sources.tables import SCHEMAS
from tests.support import frame, rows_of, utc

EVENT_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, event_ts BIGINT"
VALID_ROWS = [
    (10, 1, 5.0, 1),
    (10, 2, 1.0, 500),
    (11, 2, 4.7, DEFAULTS.latest_valid_ts),
]
STRICT_SETTINGS = replace(DEFAULTS, min_rows=3)
LENIENT_SETTINGS = replace(
    STRICT_SETTINGS,
    max_missing_id_fraction=0.25,
    max_bad_rating_fraction=0.25,
    max_orphan_fraction=0.25,
)


@pytest.fixture
def programs(spark):
    return frame(spark, "item_id BIGINT", [(1,), (2,)])


def get_violation_counts(lake):
    checks = lake.report("input_quality").latest()["checks"]
    return {
        check["check_name"]: check["n_violations"]
        for check in checks
        if check["n_violations"]
    }


@pytest.mark.parametrize(
    "defect, check",
    [
        ((None, 1, 3.0, 9), "missing_identifiers"),
        ((12, 1, 5.5, 9), "invalid_interaction_values"),
        ((12, 1, float("nan"), 9), "invalid_interaction_values"),
        ((12, 3, 3.0, 9), "reference_integrity"),
    ],
)
def test_blocking_check_fails_only_above_threshold(
    spark, lake, programs, defect, check
):
    input_df = frame(spark, EVENT_SCHEMA, [*VALID_ROWS, defect])
    with pytest.raises(QualityGateError) as exc_info:
        enforce_input_gate(input_df, programs, lake, STRICT_SETTINGS)
    assert exc_info.value.failed_checks == [check]
    assert get_violation_counts(lake) == {check: 1}
    assert enforce_input_gate(
        input_df, programs, lake, LENIENT_SETTINGS
    ).count() == len(VALID_ROWS)


@pytest.mark.parametrize(
    "defect, check",
    [
        (VALID_ROWS[0], "duplicate_records"),
        ((12, 1, 3.0, 0), "invalid_timestamps"),
        ((12, 1, 3.0, DEFAULTS.latest_valid_ts + 1), "invalid_timestamps"),
    ],
)
def test_warning_check_quarantines_row_without_failing(
    spark, lake, programs, defect, check
):
    clean_df = enforce_input_gate(
        frame(spark, EVENT_SCHEMA, [*VALID_ROWS, defect]),
        programs,
        lake,
        STRICT_SETTINGS,
    )
    assert rows_of(clean_df) == [
        (user, item, int(rating), event_ts)
        for user, item, rating, event_ts in VALID_ROWS
    ]
    assert rows_of(lake.zone("quarantine").latest().read("interactions")) == [
        (*defect, [check], 1)
    ]


def test_gate_fails_below_minimum_row_count(spark, lake, programs):
    with pytest.raises(QualityGateError):
        enforce_input_gate(
            frame(spark, EVENT_SCHEMA, VALID_ROWS), programs, lake, DEFAULTS
        )
    assert get_violation_counts(lake) == {"minimum_volume": 997}


def test_schema_mismatch_is_reported_and_skips_remaining_checks(spark, lake, programs):
    input_df = frame(spark, EVENT_SCHEMA, VALID_ROWS).selectExpr(
        "user_id", "item_id", "array(event_ts) AS event_ts"
    )
    with pytest.raises(QualityGateError, match="schema_validation"):
        enforce_input_gate(input_df, programs, lake, STRICT_SETTINGS)
    report = lake.report("input_quality").latest()
    assert (
        report["rows_in"],
        [check["violation_fraction"] for check in report["checks"]],
    ) == (3, [0.5])


def test_string_columns_are_cast_and_unparseable_ids_count_as_missing(
    spark, lake, programs
):
    rows = [tuple(map(str, row)) for row in [*VALID_ROWS, ("guest", 1, 3.0, 9)]]
    input_df = frame(
        spark, "user_id STRING, item_id STRING, rating STRING, event_ts STRING", rows
    )
    assert enforce_input_gate(
        input_df, programs, lake, LENIENT_SETTINGS
    ).count() == len(VALID_ROWS)
    assert get_violation_counts(lake) == {"missing_identifiers": 1}


def test_failed_delivery_is_quarantined_in_full(spark, lake, programs):
    valid_delivery = [(*row, "desk", utc("2025-12-01T23:59:59")) for row in VALID_ROWS]
    invalid_delivery = [
        (*row, "desk", utc("2025-12-02")) for row in [*VALID_ROWS, (None, 1, 3.0, 9)]
    ]
    run_delivery_gate(
        frame(spark, SCHEMAS["interactions"], valid_delivery + invalid_delivery),
        programs,
        lake,
        DEFAULTS,
    )
    zone = lake.zone("deliveries").latest()
    assert (zone.read("accepted").count(), zone.read("blocked").count()) == (
        len(valid_delivery),
        len(invalid_delivery),
    )
