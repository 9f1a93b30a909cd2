"""Rollback of faulty models and batches, and reproduction of published batches from their run metadata."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.errors import QualityGateError, ArtifactNotFoundError
from slatemill.models.registry import ModelRegistry
from slatemill.operators.joins import lookup_join
from slatemill.plans.batch import BatchRun
from slatemill.plans.publishing import PublishedSlates, roll_back
from slatemill.sources.files import Document
from slatemill.sources.scratch import materialize_with_metrics
from slatemill.sources.zones import Lake, Snapshot

REPRODUCTION = "reproduction"
# Published scores have 6 decimal places, so equivalent fits can differ by a few units in the last place.
SCORE_TOLERANCE = 3e-6


def withdraw_model(version: str, lake: Lake, env: str) -> Document:
    """Withdraw a model and all its batches in ``env``. If it was serving, restore the previous approved version.

    Nothing is retrained or deleted. The operation is idempotent, and a retry completes an interrupted withdrawal.
    Raises ArtifactNotFoundError without making changes if there is no model to roll back to.
    """
    registry = ModelRegistry(lake)
    published = PublishedSlates(lake, env)
    if not registry.is_stored(version):
        raise ArtifactNotFoundError(
            f"version {version} is not registered in {lake.root}"
        )
    if version not in registry.withdrawals(env):
        serving_version = registry.serving_version(env)
        target_version = (
            _find_previous_approved_version(version, registry, env)
            if serving_version in (version, None)
            else serving_version
        )
        registry.set_approval(version, "rejected", env)
        registry.promote(
            target_version, env, f"{version} was withdrawn", withdrawn=version
        )

    version_by_batch = dict(
        published.in_service().select("batch_id", "model_version").collect()
    )
    if affected_ids := [
        batch_id
        for batch_id, model_version in version_by_batch.items()
        if model_version == version
    ]:
        live_id = published.live_batch_id()
        published.withdraw(
            affected_ids,
            (
                max(version_by_batch.keys() - affected_ids, default=None)
                if live_id in affected_ids
                else live_id
            ),
        )
    return {
        "withdrawn_version": version,
        "restored_version": registry.withdrawals(env)[version],
        "live_batch_id": published.live_batch_id(),
    }


def withdraw_batch(batch_id: str, lake: Lake, env: str) -> Document:
    """Roll back the live batch to the last known good batch from an approved model.

    If the serving model produced the withdrawn batch and the restored batch uses a different model, the serving
    model is withdrawn too. Otherwise, the next nightly run would publish from it again.
    """
    registry = ModelRegistry(lake)
    published = PublishedSlates(lake, env)
    restored_id = roll_back(batch_id, _get_env_entries(registry, env), published)
    if restored_id is not None:
        faulty_version, restored_version = (
            published.manifest(batch)["model_version"]
            for batch in (batch_id, restored_id)
        )
        if restored_version != faulty_version == registry.serving_version(env):
            withdraw_model(faulty_version, lake, env)
    result = {
        "restored_batch_id": restored_id,
        "live_batch_id": published.live_batch_id(),
    }
    return {**result, "serving_version": registry.serving_version(env)}


def reproduce(batch_id: str, lake: Lake) -> Document:
    """Retrain and rescore a published batch from its raw snapshot and settings, and return a comparison report.

    The rebuild runs in an isolated lake under ``rebuilds``. On a mismatch, raises QualityGateError after
    persisting the report.
    """
    original = BatchRun.resume(lake, batch_id)
    manifest = original.published.manifest(batch_id)
    rebuild = _RebuildRun(
        original,
        Lake(lake.spark, lake.path(f"rebuilds/{batch_id}-{uuid.uuid4().hex[:8]}")),
    )
    rebuild.run(until="generate_recommendations")

    results = rebuild.facts()
    matrix = rebuild.stored("features").read("matrix")
    report = {
        "batch_id": batch_id,
        "rebuilt_in": rebuild.lake.root,
        "parameters": rebuild.registry.metadata(batch_id)["parameters"],
        **results["input"],
        **matrix.selectExpr(
            "count(*) AS n_entries", "sum(confidence) AS confidence_sum"
        )
        .first()
        .asDict(),
        "n_recommendation_rows": results["post_scoring_report"]["n_rows"],
        "fingerprint_matches": results["data_fingerprint"]
        == manifest["data_fingerprint"],
        "n_differing": _count_mismatches(
            original.published.batch(batch_id),
            rebuild.published.staged(results["staging"]),
        ),
    }
    lake.report(REPRODUCTION).append(report)
    checks = {
        "data_fingerprint": report["fingerprint_matches"],
        "slates": report["n_differing"] == 0,
    }
    if not all(checks.values()):
        raise QualityGateError(
            REPRODUCTION, [name for name, passed in checks.items() if not passed]
        )
    return report


class _RebuildRun(BatchRun):
    """A batch run that reuses only the raw snapshot and settings of the ``original`` run."""

    def __init__(self, original: BatchRun, lake: Lake):
        super().__init__(original.source, lake, original.settings)
        self._raw = original.stored("raw")

    def load_data(self) -> Document:
        return {"raw": self._raw.version}

    def stored(self, zone_name: str) -> Snapshot:
        return self._raw if zone_name == "raw" else super().stored(zone_name)


def _count_mismatches(published: DataFrame, rebuilt: DataFrame) -> int:
    """Count slate positions that are missing from either side or whose scores differ beyond the tolerance.

    Only slates with mismatched digests are joined row by row.
    """
    digest_expr = "struct(count(*), bit_xor(xxhash64(slate_rank, score)), bit_xor(xxhash64(score, slate_rank)))"
    # A null, NaN or infinite score always counts as a mismatch, so its slate gets a NULL digest.
    digest_expr = (
        f"IF(count_if(abs(score) < double('inf')) = count(*), {digest_expr}, NULL)"
    )
    published_digests = published.groupBy("user_id").agg(
        expr(f"{digest_expr} AS digest")
    )
    rebuilt_digests = rebuilt.groupBy("user_id").agg(expr(f"{digest_expr} AS again"))
    mismatched_users = (
        published_digests.join(rebuilt_digests, "user_id", "full")
        .filter("(digest = again) IS NOT TRUE")
        .select("user_id")
    )
    mismatched_users, metrics = materialize_with_metrics(
        mismatched_users, "count(*) AS n_users"
    )
    if not metrics["n_users"]:
        return 0
    published, rebuilt = (
        lookup_join(df, mismatched_users, ["user_id"], "left_semi")
        for df in (published, rebuilt)
    )
    join_keys = ["user_id", "slate_rank"]
    joined = published.select(*join_keys, "score").join(
        rebuilt.selectExpr(*join_keys, "score AS again"), join_keys, "full"
    )
    return joined.filter(
        f"(abs(score - again) <= {SCORE_TOLERANCE}D) IS NOT TRUE"
    ).count()


def _get_env_entries(registry: ModelRegistry, env: str) -> DataFrame:
    entries = registry.entries()
    return entries.filter(entries.env == env)


def _find_previous_approved_version(
    version: str, registry: ModelRegistry, env: str
) -> str:
    agg_exprs = expr("min(entry_no) AS first_entry_no"), expr(
        "max_by(approval, entry_no) AS approval"
    )
    versions = (
        _get_env_entries(registry, env)
        .groupBy("model_version")
        .agg(*agg_exprs)
        .orderBy("first_entry_no")
        .collect()
    )
    version_names = [row.model_version for row in versions]
    for candidate in reversed(
        versions[: version_names.index(version) if version in version_names else 0]
    ):
        if candidate.approval == "approved" and registry.is_stored(
            candidate.model_version
        ):
            return candidate.model_version
    raise ArtifactNotFoundError(
        f"no approved version before {version} is stored for {env}"
    )
