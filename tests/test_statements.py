"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

import pytest

from slatemill.limits import BROADCAST_BYTES, HEAD_HISTORY, MATRIX_BYTES, ROWS_PER_TASK
from slatemill.queries.catalog import discover_statements
from tests.support import assert_same_rows, override_limits, run_queries, run_sql

STATEMENTS = discover_statements()
LOW_MEMORY_LIMITS = {
    BROADCAST_BYTES: 0,
    MATRIX_BYTES: 200,
    ROWS_PER_TASK: 40,
    HEAD_HISTORY: 9,
}
# Together, these queries cover every fallback strategy used when a table is too large to broadcast.
SIZE_SENSITIVE_QUERIES = [
    "already_engaged_audit",
    "blend_parameter_sweep",
    "co_engagement_reasons",
    "cold_start_slates",
    "extract_quality_gate",
    "feedback_loop_share",
    "interleaving_outcome",
    "new_program_slates",
    "point_in_time_catalogue",
    "quarantine_interactions",
]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    tests = [
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_its_statement"
    ]
    return run_queries(
        spark, folder, dict.fromkeys(test.callspec.params["name"] for test in tests)
    )


@pytest.fixture(scope="module")
def results_beyond_limits(spark, awkward_dir):
    with override_limits(spark, LOW_MEMORY_LIMITS):
        return run_queries(spark, awkward_dir, SIZE_SENSITIVE_QUERIES)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_its_statement(results, folder, name):
    assert_same_rows(results[name].result(), run_sql(STATEMENTS[name], folder))


@pytest.mark.parametrize("name", SIZE_SENSITIVE_QUERIES)
def test_results_match_sql_with_broadcast_disabled(
    results_beyond_limits, awkward_dir, name
):
    assert_same_rows(
        results_beyond_limits[name].result(), run_sql(STATEMENTS[name], awkward_dir)
    )
