"""End-to-end tests for the seven-stage batch pipeline and the scheduled jobs."""

import csv
import json
from dataclasses import replace
from pathlib import Path

import pytest

from slatemill.cli import EXIT_BLOCKED, EXIT_FAILED, main
from slatemill.errors import (
    ArtifactExistsError,
    QualityGateError,
    ArtifactNotFoundError,
)
from slatemill.models.hybrid import HybridModel
from slatemill.models.registry import ModelRegistry
from slatemill.plans.batch import STAGES, BatchRun
from slatemill.plans.drills import SimulatedFailure, FailingBatchRun
from slatemill.plans.ingestion import Source
from slatemill.plans.publishing import PublishedSlates
from slatemill.plans.serving import score_nightly
from slatemill.queries.governance_sql import PROMOTION_GATE
from slatemill.queries.inputs import Inputs
from slatemill.queries.runs import full_batch_run
from slatemill.queries.runs_sql import EXPORT_TO_FEATURES
from slatemill.settings import DEFAULTS
from tests.awkward import generate_edge_case_tables
from tests.brute_force import DenseReferenceModel, get_items_by_user
from tests.support import run_queries, run_sql, write_tables

BATCH = "20260101-000000"
END_TO_END_QUERIES = [
    "full_batch_run",
    "resume_batch_run",
    "weekly_retrain_run",
    "export_batch_run",
]


@pytest.fixture(scope="module")
def exact(awkward_dir):
    return DenseReferenceModel(awkward_dir)


@pytest.fixture(scope="module")
def passing(spark, awkward_dir):
    return run_queries(spark, awkward_dir, END_TO_END_QUERIES)


@pytest.fixture(scope="module")
def too_small_dir(tmp_path_factory):
    tables = {
        name: rows[:999] for name, rows in generate_edge_case_tables(seed=1).items()
    }
    return write_tables(tmp_path_factory.mktemp("too-small"), tables)


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_full_run_manifest_matches_reference(passing, exact):
    (manifest,) = passing["full_batch_run"].result().to_pylist()
    ndcg = exact.metrics(exact.slates(10), 10)["ndcg"]
    assert len(manifest.pop("data_fingerprint")) == 16
    assert manifest == {
        "batch_id": BATCH,
        "model_version": BATCH,
        "rows_in": len(exact.select("FROM interactions")),
        "rows_clean": len(exact.select("FROM clean")),
        "n_users_scored": len(exact.users),
        "n_recommendation_rows": sum(map(len, exact.slates(20).values())),
        "ndcg_at_k": pytest.approx(ndcg, abs=0.005),
        "promote": ndcg >= 0.05,
        "input_quality_passed": True,
        "post_scoring_quality_passed": True,
    }


def test_batch_scores_users_once_with_bounded_spark_job_count(
    spark, awkward_dir, monkeypatch
):
    calls = []
    original_slates = HybridModel.slates
    sc = spark.sparkContext
    monkeypatch.setattr(
        HybridModel,
        "slates",
        lambda *args: calls.append(args) or original_slates(*args),
    )
    sc.setJobGroup("counted", "one whole batch")
    try:
        full_batch_run(spark, awkward_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(calls) == 1
        and 20 < len(sc.statusTracker().getJobIdsForGroup("counted")) <= 75
    )


def test_resumed_batch_row_counts_match_uninterrupted_run(passing, exact):
    n_slate_rows = sum(map(len, exact.slates(20).values()))
    counts = [
        len(exact.select(f"FROM {table}"))
        for table in ("interactions", "pairs", "train")
    ]
    counts += [
        len(exact.users) + len(exact.items),
        len(exact.truth),
        n_slate_rows,
        n_slate_rows,
    ]
    rows = passing["resume_batch_run"].result().sort_by("stage_no").to_pylist()
    assert [tuple(row.values()) for row in rows] == list(
        zip(range(1, 8), STAGES, [1, 1, 1, 1, 1, 2, 2], counts)
    )


def test_retrained_model_is_evaluated_against_incumbent(passing, exact):
    (row,) = passing["weekly_retrain_run"].result().to_pylist()
    incumbent = exact.select(f"""
        SELECT model_version, g.ndcg FROM ({PROMOTION_GATE}) g JOIN versions USING (model_version)
        WHERE g.env = 'prod' AND decision = 'promoted' ORDER BY entry_no DESC
    """)[0]
    assert (row["n_users"], row["n_items"]) == exact.matrix.shape
    assert (row["incumbent_version"], row["incumbent_ndcg"]) == tuple(
        incumbent.values()
    )
    assert row["promote"] == (row["ndcg_at_k"] >= incumbent["ndcg"])
    assert row["serving_version"] == (
        BATCH if row["promote"] else incumbent["model_version"]
    )


def test_export_batch_publishes_slates_of_unseen_items(passing, awkward_dir):
    train = run_sql(EXPORT_TO_FEATURES, awkward_dir).to_pylist()
    slates = get_items_by_user(passing["export_batch_run"].result())
    assert set(slates) == {row["user_id"] for row in train} != set()
    for user, slate in slates.items():
        unseen = {row["item_id"] for row in train} - {
            row["item_id"] for row in train if row["user_id"] == user
        }
        assert len(set(slate) & unseen) == len(slate) == min(20, len(unseen))


def test_blocked_runs_report_quality_gate_failure_and_skip_downstream_stages(
    spark, too_small_dir
):
    results = run_queries(spark, too_small_dir, END_TO_END_QUERIES).values()
    manifest, stages, retrain, slates = (
        result.result().to_pylist() for result in results
    )
    assert (manifest[0]["rows_in"], manifest[0]["input_quality_passed"]) == (999, False)
    assert {
        manifest[0][name]
        for name in ("n_users_scored", "promote", "post_scoring_quality_passed")
    } == {None}
    assert [tuple(row.values()) for row in stages] == [(1, "load_data", 1, 999)]
    assert (retrain[0]["promote"], retrain[0]["n_users"], retrain[0]["ndcg_at_k"]) == (
        False,
        None,
        None,
    )
    assert retrain[0]["serving_version"] == retrain[0]["incumbent_version"] is not None
    assert slates == []


def test_blocked_batch_keeps_diagnostics_and_can_be_retried_with_valid_input(
    lake, too_small_dir, awkward_dir
):
    with pytest.raises(QualityGateError, match="minimum_volume"):
        BatchRun(Source(too_small_dir), lake).run()
    assert lake.report("input_quality").latest()["failed_checks"] == ["minimum_volume"]
    assert lake.zone("quarantine").exists() and not lake.zone("standard").exists()

    assert (
        BatchRun(Source(awkward_dir), lake).run(until="validate_data")["attempt"] == 2
    )
    with pytest.raises(ArtifactExistsError):
        BatchRun(Source(awkward_dir), lake, replace(DEFAULTS, n_factors=8))


def test_failed_evaluation_defers_publishing_until_resumed(lake, awkward_dir):
    class FailingEvaluationRun(BatchRun):
        def evaluate_model(self):
            raise SimulatedFailure

    with pytest.raises(SimulatedFailure):
        FailingEvaluationRun(Source(awkward_dir), lake).run()
    resumed = BatchRun.resume(lake)
    assert (
        tuple(resumed.finished) == STAGES[:4]
        and resumed.published.live_batch_id() is None
    )
    manifest = resumed.run()["manifest"]
    assert tuple(timing["stage"] for timing in manifest["timings"]) == STAGES
    assert resumed.published.live().count() == manifest["n_recommendation_rows"] > 0


def test_stage_cannot_run_before_upstream_stages(lake, awkward_dir):
    with pytest.raises(ArtifactNotFoundError, match="load_data"):
        BatchRun(Source(awkward_dir), lake).run_stage("train_model")
    with pytest.raises(ArtifactNotFoundError):
        BatchRun.resume(lake)


def test_deployment_lifecycle(spark, lake, awkward_dir, capsys):
    def run_cli(*args):
        exit_code = main([*args, "--lake", lake.root])
        return exit_code or json.loads(capsys.readouterr().out)

    published = PublishedSlates(lake)
    registry = ModelRegistry(lake)
    settings = replace(DEFAULTS, n_factors=6, top_n=5, promote_floor=0.99)
    with pytest.raises(SimulatedFailure):
        FailingBatchRun(Source(awkward_dir), lake, settings).run()
    assert published.live().isEmpty() and published.all_batches().isEmpty()

    BatchRun.resume(lake).run_stage("generate_recommendations")
    assert published.live().isEmpty()
    manifest = run_cli("resume")["manifest"]
    assert not manifest["promotion_decision"]["promote"]
    assert (
        published.live().count()
        == manifest["n_recommendation_rows"]
        == 5 * manifest["n_users_scored"]
    )
    part_files = sorted(Path(manifest["previews"]).glob("*.csv"))
    preview = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    sort_keys = [(int(row["user_id"]), int(row["slate_rank"])) for row in preview]
    assert (
        sort_keys == sorted(sort_keys)
        and len(sort_keys) == manifest["n_recommendation_rows"]
    )

    mtimes_before = get_file_mtimes(lake.root)
    run_cli("resume")
    assert get_file_mtimes(lake.root) == mtimes_before
    assert run_cli("describe")["parameters"]["n_factors"] == 6

    def run_job(name, day, *extra_args):
        return run_cli(
            name,
            "--input",
            awkward_dir,
            "--set",
            f"run_time=2026-01-0{day}",
            *extra_args,
        )

    assert run_job("score", 2) == EXIT_FAILED
    assert run_job("retrain", 2, "--set", "min_rows=1000000") == EXIT_BLOCKED
    # With future_grace_days=0, this retrain uses the same rows as the batch, so both models have equal metrics.
    assert run_job(
        "retrain", 2, "--set", "n_factors=6", "--set", "future_grace_days=0"
    )["promote"]
    assert "incumbent" in run_job("retrain", 3, "--set", "promote_floor=0")["reason"]
    assert (registry.serving_version("prod"), registry.latest_version()) == (
        "20260102-000000",
        "20260103-000000",
    )

    assert run_job("score", 4)["model_version"] == "20260102-000000"
    assert (
        run_job("score", 5, "--model", BATCH)["batch_id"]
        == published.live_batch_id()
        == "20260105-000000"
    )
    assert run_cli("rollback", "20260105-000000")["live_batch_id"] == "20260104-000000"

    inputs = Inputs(spark, awkward_dir)
    all_banned_df = inputs.programs.drop("banned").selectExpr("*", "true AS banned")
    with pytest.raises(QualityGateError, match="scoring_completeness"):
        score_nightly(
            all_banned_df,
            inputs.table("suppressions"),
            lake,
            replace(DEFAULTS, run_time="2026-01-06"),
        )
    assert not lake.report("post_scoring_quality/20260106-000000").latest()[
        "batch_passed"
    ]
    assert published.live_batch_id() == "20260104-000000"

    assert run_cli("approve", "unknown") == EXIT_FAILED
    assert (
        run_cli("approve", BATCH, "--set", "promote_floor=0.99")["decision"]
        == "below_floor"
    )
    assert registry.serving_version("prod") == "20260102-000000"
    assert (
        run_cli("approve", BATCH)["decision"] == "promoted"
        and registry.serving_version("prod") == BATCH
    )

    assert spark.read.parquet(*run_job("lookup", 7)["answers"]).count() > 0
    reasons_df = (
        lake.zone("lookups").latest().read("rejected").select("reason").distinct()
    )
    assert {row.reason for row in reasons_df.collect()} == {
        "missing_user",
        "k_out_of_range",
    }
