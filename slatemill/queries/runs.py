"""Queries that run jobs end to end."""

from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from slatemill.errors import QualityGateError
from slatemill.functions.text import last_path_segment
from slatemill.models.hybrid import HybridModel
from slatemill.models.registry import ModelRegistry
from slatemill.operators.joins import lookup_join
from slatemill.plans.batch import STAGES, BatchRun
from slatemill.plans.drills import run_restart_drill, count_stored_records
from slatemill.plans.gates import get_input_gate_summary
from slatemill.plans.ingestion import Source
from slatemill.plans.publishing import PublishedSlates
from slatemill.plans.recovery import withdraw_model
from slatemill.plans.serving import score_nightly
from slatemill.plans.training import (
    evaluate_hybrid,
    find_incumbent,
    request_promotion,
    retrain,
)
from slatemill.queries.inputs import LAST_WEEK, TODAY, TOMORROW, YESTERDAY, Inputs
from slatemill.session import run_concurrently
from slatemill.settings import DEFAULTS, ENVIRONMENTS, Settings
from slatemill.sources.tables import records_to_dataframe, read_with_schema_fallback
from slatemill.sources.zones import Lake


def full_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven stages and return the manifest as one row, partially populated if a quality gate fails."""
    lake = Lake.scratch(spark, "batch")
    run = BatchRun(Source(data_dir), lake)
    try:
        manifest = run.run()["manifest"]
    except QualityGateError as error:
        manifest = {
            **run.facts(),
            "batch_id": DEFAULTS.batch_id,
            "model_version": DEFAULTS.batch_id,
            **get_input_gate_summary(lake),
            f"{error.gate}_passed": False,
        }
    return records_to_dataframe(
        spark,
        [
            {
                **manifest,
                **manifest.get("metrics", {}),
                **manifest.get("promotion_decision", {}),
            }
        ],
        "batch_id STRING, model_version STRING, rows_in BIGINT, rows_clean BIGINT, n_users_scored BIGINT, "
        "n_recommendation_rows BIGINT, ndcg_at_k DOUBLE, promote BOOLEAN, data_fingerprint STRING, "
        "input_quality_passed BOOLEAN, post_scoring_quality_passed BOOLEAN",
    )


def export_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven stages on the archived export and return the published slates (empty if a quality gate fails)."""
    run = _create_export_run(spark, data_dir)
    with suppress(QualityGateError):
        run.run()
    return run.published.live()


def export_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Features zone from the archived export and return its matrix (empty if the quality gate fails)."""
    run = _create_export_run(spark, data_dir)
    empty_df = records_to_dataframe(
        spark,
        [],
        "user_id BIGINT, item_id BIGINT, user_index BIGINT, item_index BIGINT, category STRING, "
        "confidence DOUBLE",
    )
    try:
        run.run(until="generate_features")
    except QualityGateError:
        return empty_df
    snapshot = run.stored("features")
    matrix = lookup_join(
        snapshot.read("matrix"),
        snapshot.read("item_content").drop("content"),
        ["item_id"],
    )
    for entity in ("item", "user"):
        id_map = snapshot.read("id_maps").filter(f"entity = '{entity}'")
        id_map = id_map.selectExpr(
            f"entity_id AS {entity}_id", f"dense_index AS {entity}_index"
        )
        matrix = lookup_join(matrix, id_map, [f"{entity}_id"])
    return matrix.select(empty_df.columns)


def resume_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a batch during scoring, resume it, and return each stage's attempt number and stored record count."""
    run = run_restart_drill(Source(data_dir), Lake.scratch(spark, "restart"), DEFAULTS)
    stages = [
        {
            "stage_no": STAGES.index(stage) + 1,
            "stage": stage,
            "n_records": n_records,
            **run.finished[stage],
        }
        for stage, n_records in count_stored_records(run).items()
    ]
    return records_to_dataframe(
        spark, stages, "stage_no INT, stage STRING, attempt INT, n_records BIGINT"
    )


def weekly_retrain_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain against the existing registry and return the promotion decision and resulting serving version."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark, "retrain")
    registry = ModelRegistry(lake)
    registry.adopt(inputs.table("model_versions"))
    try:
        decision = retrain(
            read_with_schema_fallback(spark, data_dir, "interactions"),
            inputs.programs,
            lake,
            DEFAULTS,
        )
    except QualityGateError:
        decision = {
            "promote": False,
            "value": None,
            **find_incumbent(registry, DEFAULTS),
        }
    summary = {
        **decision,
        "model_version": DEFAULTS.batch_id,
        "ndcg_at_k": decision["value"],
        "incumbent_ndcg": decision["incumbent_value"],
        "serving_version": registry.serving_version(DEFAULTS.env)
        or decision["incumbent_version"],
    }
    return records_to_dataframe(
        spark,
        [summary],
        "model_version STRING, n_users BIGINT, n_items BIGINT, ndcg_at_k DOUBLE, incumbent_version STRING, "
        "incumbent_ndcg DOUBLE, promote BOOLEAN, serving_version STRING",
    )


def nightly_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slates the nightly job publishes from a saved model, honouring opt-outs and program validity."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark, "nightly")
    version = inputs.saved_model(lake).version
    with suppress(QualityGateError):
        score_nightly(
            inputs.programs, inputs.table("suppressions"), lake, DEFAULTS, version
        )
    return PublishedSlates(lake).live().drop("model_path", "generated_at")


def model_rollback_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back today's model to the previous approved version and return the next day's live slates."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark, "model-rollback")
    registry = ModelRegistry(lake)
    suppressions = inputs.table("suppressions")
    last_week_model, current_model = run_concurrently(
        spark,
        lambda: HybridModel.fit(inputs.as_of(LAST_WEEK).training_set(), DEFAULTS),
        lambda: HybridModel.fit(inputs.training_set(), DEFAULTS),
    )

    def register_model(
        model: HybridModel,
        run_time: str,
        approval: str,
        saved_copy: HybridModel | None = None,
    ) -> HybridModel:
        settings = replace(DEFAULTS, run_time=run_time)
        saved_model = registry.save(model, settings.batch_id, saved_copy)
        registry.register(saved_model, None, settings, approval)
        return saved_model

    register_model(last_week_model, LAST_WEEK, "approved")
    pending_model = register_model(current_model, YESTERDAY, "pending")
    register_model(current_model, TODAY, "approved", saved_copy=pending_model)
    registry.promote(DEFAULTS.batch_id, DEFAULTS.env, "approved last")

    with suppress(QualityGateError):
        score_nightly(inputs.programs, suppressions, lake, DEFAULTS)
    withdrawn_version = withdraw_model(DEFAULTS.batch_id, lake, DEFAULTS.env)[
        "withdrawn_version"
    ]
    with suppress(QualityGateError):
        score_nightly(
            inputs.programs, suppressions, lake, replace(DEFAULTS, run_time=TOMORROW)
        )
    version_cols = {
        "model_version": expr(last_path_segment("model_path")),
        "withdrawn_version": lit(withdrawn_version),
    }
    return (
        PublishedSlates(lake)
        .live()
        .withColumns(version_cols)
        .drop("model_path", "generated_at")
    )


def environment_promotion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request promotion from dev to prod for a small model, then a full model.

    Return one row per request with the decision and each environment's resulting serving version.
    """
    lake = Lake.scratch(spark, "environments")
    training = Inputs(spark, data_dir).training_set()
    registry = ModelRegistry(lake)

    def fit_and_save(settings: Settings) -> HybridModel:
        return registry.save(HybridModel.fit(training, settings), settings.batch_id)

    small = replace(DEFAULTS, env="dev", run_time=YESTERDAY, n_factors=16)
    full = replace(DEFAULTS, env="dev")
    for settings, model in zip(
        (small, full),
        run_concurrently(
            spark, partial(fit_and_save, small), partial(fit_and_save, full)
        ),
    ):
        registry.register(
            model, evaluate_hybrid(model, training, lake, settings)["metrics"], settings
        )

    # The full model first requests prod before passing through test, and its final request lacks approval.
    requests = [(small, env, True) for env in ENVIRONMENTS]
    requests += [
        (full, "dev", True),
        (full, "prod", True),
        (full, "test", True),
        (full, "prod", False),
    ]
    steps = []
    for step_no, (model_settings, env, is_approved) in enumerate(requests, start=1):
        decision = request_promotion(
            model_settings.batch_id, is_approved, lake, replace(DEFAULTS, env=env)
        )
        serving_versions = {
            f"{env_name}_version": registry.serving_version(env_name)
            for env_name in ENVIRONMENTS
        }
        steps.append(
            {
                "step_no": step_no,
                "ndcg": decision["value"],
                **decision,
                **serving_versions,
            }
        )
    return records_to_dataframe(
        spark,
        steps,
        "step_no INT, model_version STRING, env STRING, ndcg DOUBLE, decision STRING, dev_version STRING, "
        "test_version STRING, prod_version STRING",
    )


def batch_audit_trail(
    spark: SparkSession, data_dir: str, git_sha: str = "a1b2c3d"
) -> DataFrame:
    """Return the stored manifests for a full batch and the next day's nightly batch, scored with the same model."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark, "audit")
    run = BatchRun(Source(data_dir), lake, replace(DEFAULTS, git_sha=git_sha))
    with suppress(QualityGateError):
        run.run()
    if "evaluate_model" in run.finished:
        nightly_settings = replace(DEFAULTS, run_time=TOMORROW)
        with suppress(QualityGateError):
            score_nightly(
                inputs.programs,
                inputs.table("suppressions"),
                lake,
                nightly_settings,
                run.settings.batch_id,
            )

    manifests = run.published.manifests().withColumn(
        "live_batch_id", lit(run.published.live_batch_id())
    )
    return manifests.selectExpr(
        *manifests.columns[: manifests.columns.index("metrics")],
        "metrics.ndcg_at_k",
        "promotion_decision.promote",
        "input_quality_passed",
        "post_scoring_quality_passed",
        "timings.stage AS timed_stages",
        "batch_id <=> live_batch_id AS is_latest",
    )


def _create_export_run(spark: SparkSession, data_dir: str) -> BatchRun:
    export_source = Source(Inputs(spark, data_dir).restored_export(), is_export=True)
    return BatchRun(export_source, Lake.scratch(spark, "export-batch"))
