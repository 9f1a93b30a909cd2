"""Input and post-scoring quality gates. Each persists its report before failing the run."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from slatemill.errors import QualityGateError
from slatemill.functions.text import safe_folder_name
from slatemill.operators import quality
from slatemill.operators.post_scoring import build_batch_reports
from slatemill.session import run_concurrently
from slatemill.settings import Settings
from slatemill.sources.files import Document
from slatemill.sources.scratch import materialize_with_metrics
from slatemill.sources.zones import Lake

log = logging.getLogger(__name__)

INPUT_GATE = "input_quality"
POST_SCORING_GATE = "post_scoring_quality"


def enforce_input_gate[T](
    interactions: DataFrame,
    programs: DataFrame,
    lake: Lake,
    settings: Settings,
    quarantine: bool = True,
    then: Callable[[DataFrame], T] = lambda clean: clean,
) -> T:
    """Validate interactions, persist the report and quarantined rows, and pass the clean rows to ``then``.

    Raises QualityGateError without calling ``then`` if a blocking check fails. A schema failure skips all other checks.
    """
    checks = [quality.build_schema_check(quality.find_invalid_columns(interactions))]
    if not checks[0].passed:
        _finalize_input_gate(checks, interactions.count(), 0, lake, settings)

    validated = quality.validate_interactions(
        quality.cast_to_event_schema(interactions), programs, settings
    )
    if quarantine:
        validated, counts = materialize_with_metrics(
            validated, *quality.VIOLATION_COUNT_EXPRS
        )
    else:
        counts = quality.count_violations(validated).first().asDict()
    checks += quality.build_content_checks(counts, settings)

    def finalize_and_continue() -> T:
        _finalize_input_gate(
            checks, counts["n_rows"], counts["n_clean"], lake, settings
        )
        return then(quality.get_clean_rows(validated))

    return run_concurrently(
        lake.spark,
        finalize_and_continue,
        lambda: quarantine and store_quarantine(validated, lake),
    )[0]


def get_input_gate_summary(lake: Lake) -> Document:
    """Return the fields of the latest input gate report that are recorded in model lineage."""
    report = lake.report(INPUT_GATE).latest()
    return {
        "rows_in": report["rows_in"],
        "rows_clean": report["rows_out"],
        "input_quality_passed": report["passed"],
    }


def store_quarantine(validated: DataFrame, lake: Lake) -> DataFrame:
    """Quarantine the rows dropped by cleaning, with their rejection reasons, and return the persisted rows."""
    return (
        lake.zone("quarantine")
        .commit({"interactions": quality.get_dropped_rows(validated)})
        .read("interactions")
    )


def report_scored_batches(
    slates: DataFrame,
    programs: DataFrame,
    n_eligible_users: int,
    lake: Lake,
    settings: Settings,
    expected_batches: Sequence[str] = (),
) -> list[Document]:
    """Run the post-scoring checks, persist one report per batch and return the reports sorted by batch ID."""
    batch_reports = build_batch_reports(
        slates, programs, n_eligible_users, settings, expected_batches
    )
    reports = sorted(
        (row.asDict(recursive=True) for row in batch_reports.collect()),
        key=lambda r: r["batch_id"],
    )
    for report in reports:
        lake.report(
            f"{POST_SCORING_GATE}/{safe_folder_name(report['batch_id'])}"
        ).append(report)
        if not report["batch_passed"]:
            log.warning(
                "batch %s is blocked by: %s",
                report["batch_id"],
                ", ".join(report["failed_checks"]),
            )
    return reports


def enforce_post_scoring_gate(
    slates: DataFrame,
    programs: DataFrame,
    n_eligible_users: int,
    lake: Lake,
    settings: Settings,
) -> Document:
    """Validate the current batch and return its persisted report. Raises QualityGateError if the batch fails."""
    (report,) = report_scored_batches(
        slates, programs, n_eligible_users, lake, settings, [settings.batch_id]
    )
    if not report["batch_passed"]:
        raise QualityGateError(POST_SCORING_GATE, report["failed_checks"])
    return report


def _finalize_input_gate(
    checks: Sequence[quality.CheckResult],
    rows_in: int,
    rows_out: int,
    lake: Lake,
    settings: Settings,
) -> None:
    failed_checks = [
        check.check_name
        for check in checks
        if check.severity == quality.BLOCK and not check.passed
    ]
    lake.report(INPUT_GATE).append(
        {
            "batch_id": settings.batch_id,
            "rows_in": rows_in,
            "rows_out": rows_out,
            "rows_dropped": rows_in - rows_out,
            "passed": not failed_checks,
            "failed_checks": failed_checks,
            "checks": [
                {**asdict(check), "violation_fraction": check.violation_fraction}
                for check in checks
            ],
        }
    )
    if failed_checks:
        raise QualityGateError(INPUT_GATE, failed_checks)
