"""Tests for environment promotion, audit trails, rollbacks and batch reproduction."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from slatemill.cli import EXIT_FAILED, main
from slatemill.errors import QualityGateError, ArtifactNotFoundError
from slatemill.models.hybrid import HybridModel
from slatemill.models.registry import ModelRegistry
from slatemill.plans.batch import STAGES, BatchRun
from slatemill.plans.ingestion import Source
from slatemill.plans.publishing import PublishedSlates
from slatemill.plans.recovery import reproduce, withdraw_model
from slatemill.plans.serving import score_nightly
from slatemill.queries.inputs import LAST_WEEK, Inputs
from slatemill.settings import DEFAULTS
from slatemill.sources.tables import SCHEMAS
from tests.awkward import USERS
from tests.brute_force import DenseReferenceModel, group_slates
from tests.support import frame, run_queries, utc

SMALL_MODEL_SETTINGS = replace(DEFAULTS, n_factors=4, top_n=3)
OLD, NEW = "20251231-000000", "20260101-000000"


@pytest.fixture(scope="module")
def result(spark, awkward_dir):
    results = run_queries(
        spark,
        awkward_dir,
        ["model_rollback_run", "environment_promotion_run", "batch_audit_trail"],
    )
    return lambda name: results[name].result()


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_next_day_scoring_uses_restored_model_after_rollback(
    spark, lake, result, awkward_dir
):
    reference = DenseReferenceModel(awkward_dir, LAST_WEEK)
    saved_model = Inputs(spark, awkward_dir).as_of(LAST_WEEK).saved_model(lake)
    reference.adopt_factors(dict(saved_model.item_factors.frame.collect()))
    now = "TIMESTAMPTZ '2026-01-02 00:00:00+00'"
    today = "DATE '2026-01-02'"
    suppressed = reference.select(
        f"FROM suppressions WHERE starts_at <= {now} AND coalesce(ends_at > {now}, true)"
    )
    ineligible = reference.select(
        f"FROM programs WHERE banned OR valid_from > {today} OR valid_to < {today}"
    )

    slates = group_slates(result("model_rollback_run"))
    assert set(slates) == set(reference.users) - {row["user_id"] for row in suppressed}
    for user, slate in slates.items():
        reference.assert_is_best(
            slate,
            reference.scores(user),
            20,
            reference.seen[user] | {r["item_id"] for r in ineligible},
        )
        assert {tuple(row.values())[5:] for row in slate} == {
            ("20260102-000000", "20251225-000000", NEW)
        }


def test_models_are_promoted_one_environment_at_a_time(result):
    serving_versions = dict.fromkeys(["dev", "test", "prod"])
    metrics = {None: 0}
    steps = result("environment_promotion_run").sort_by("step_no").to_pylist()
    assert [step["model_version"] for step in steps] == [OLD] * 3 + [NEW] * 4
    assert [step["env"] for step in steps] == [
        "dev",
        "test",
        "prod",
        "dev",
        "prod",
        "test",
        "prod",
    ]
    for step_no, version, env, metrics[version], decision, *actual_versions in (
        step.values() for step in steps
    ):
        rejection_reasons = {
            "out_of_order": serving_versions.get(
                {"test": "dev", "prod": "test"}.get(env), version
            )
            != version,
            "below_floor": metrics[version] < 0.05,
            "below_incumbent": metrics[version] < metrics[serving_versions[env]],
            "not_approved": step_no == 7,
        }
        assert decision == next(
            (reason for reason, applies in rejection_reasons.items() if applies),
            "promoted",
        )
        serving_versions[env] = (
            version if decision == "promoted" else serving_versions[env]
        )
        assert actual_versions == list(serving_versions.values())


def test_full_and_nightly_manifests_have_same_lineage(result):
    full, nightly = result("batch_audit_trail").sort_by("batch_id").to_pylist()
    lineage_fields = [
        "env",
        "git_sha",
        "model_version",
        "data_fingerprint",
        "model_path",
        "ndcg_at_k",
        "promote",
    ]
    assert (
        None not in [*full.values(), *nightly.values()]
        and full["published_at"] <= nightly["published_at"]
    )
    assert [full[name] for name in lineage_fields] == [
        nightly[name] for name in lineage_fields
    ]
    assert (full["git_sha"], full["timed_stages"], full["is_latest"]) == (
        "a1b2c3d",
        list(STAGES),
        False,
    )
    assert (nightly["batch_id"], nightly["timed_stages"]) == (
        "20260102-000000",
        list(STAGES[-2:]),
    )


def test_rollback_affects_scoring_and_lookups_in_target_environment_only(
    spark, lake, awkward_dir, capsys
):
    def run_cli(*args, day=1):
        exit_code = main(
            [
                *args,
                "--lake",
                lake.root,
                "--set",
                f"run_time=2026-01-0{day}",
                "--set",
                "top_n=3",
            ]
        )
        return exit_code or json.loads(capsys.readouterr().out)

    registry = ModelRegistry(lake)
    published = PublishedSlates(lake)
    input_args = ("--input", awkward_dir)
    model = HybridModel.fit(
        Inputs(spark, awkward_dir).training_set(), SMALL_MODEL_SETTINGS
    )
    for day, version in enumerate([OLD, NEW], start=1):
        registry.register(registry.save(model, version), {"ndcg_at_k": 0.2}, DEFAULTS)
        assert run_cli("approve", version)["promote"]
        assert run_cli("score", *input_args, day=day)["model_version"] == version

    dev_args = ("--set", "env=dev", "--set", "n_factors=6")
    assert run_cli("retrain", *input_args, *dev_args, day=3)["promote"]
    assert (
        run_cli("score", *input_args, *dev_args, day=3)["model_version"]
        == "20260103-000000"
    )
    assert run_cli("approve", "20260103-000000")["decision"] == "out_of_order"
    assert (registry.serving_version("prod"), published.live_batch_id()) == (
        NEW,
        "20260102-000000",
    )

    assert run_cli("rollback", "20260102-000000")["serving_version"] == OLD
    mtimes_before = get_file_mtimes(lake.root)
    assert run_cli("withdraw", NEW)["restored_version"] == OLD
    with pytest.raises(ArtifactNotFoundError, match="no approved version"):
        withdraw_model(OLD, lake, "prod")
    assert (
        get_file_mtimes(lake.root) == mtimes_before
        and not published.batch("20260102-000000").isEmpty()
    )

    requests = [
        (request_id, user, 3, utc("2026-01-03"))
        for request_id, user in enumerate(USERS)
    ]
    frame(spark, SCHEMAS["slate_requests"], requests).write.parquet(lake.path("asked"))
    run_cli("stream", "lookup", *input_args, "--landing", lake.path("asked"))
    responses = lake.zone("streams/prod/lookup").latest().read("answers")
    assert {row.batch_id for row in responses.collect()} == {"20260101-000000", None}
    assert run_cli("score", *input_args, day=4)["model_version"] == OLD
    assert run_cli("lookup", *input_args, "--model", NEW) == EXIT_FAILED
    assert run_cli("approve", NEW)["decision"] == "withdrawn"
    assert registry.serving_version("dev") == "20260103-000000"


def test_reproduce_detects_mismatch_without_modifying_artifacts(
    spark, lake, awkward_dir, monkeypatch
):
    inputs = Inputs(spark, awkward_dir)
    manifest = BatchRun(Source(awkward_dir), lake, SMALL_MODEL_SETTINGS).run()[
        "manifest"
    ]
    nightly_settings = replace(SMALL_MODEL_SETTINGS, run_time="2026-01-02")
    assert (
        score_nightly(
            inputs.programs, inputs.table("suppressions"), lake, nightly_settings, NEW
        ).keys()
        == manifest.keys()
    )

    mtimes_before = [
        get_file_mtimes(lake.path(name)) for name in ("published", "registry", "models")
    ]
    report = reproduce(NEW, lake)
    assert (report["n_differing"], report["n_recommendation_rows"]) == (
        0,
        manifest["n_recommendation_rows"],
    )

    monkeypatch.setattr("slatemill.models.factorization.OVERSAMPLING", 0)
    with pytest.raises(QualityGateError, match="slates"):
        reproduce(NEW, lake)
    assert lake.report("reproduction").latest()["n_differing"] > 0
    assert [
        get_file_mtimes(lake.path(name)) for name in ("published", "registry", "models")
    ] == mtimes_before
