"""The published recommendations table.

Slates are first written to a staging location that consumers do not read. A batch is committed to the table when
its manifest is written, and goes live when the latest pointer moves to it, so readers never see a partial batch.
Each environment has its own table and pointer.
"""

import logging
import time
import uuid
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from slatemill.errors import ArtifactNotFoundError
from slatemill.functions.text import safe_folder_name_sql, safe_folder_name
from slatemill.limits import PLAIN_PREVIEW_BYTES
from slatemill.operators.lineage import trace_batch_lineage
from slatemill.operators.post_scoring import build_batch_reports
from slatemill.operators.sizing import get_input_bytes, sort_by_range
from slatemill.plans.gates import enforce_post_scoring_gate, report_scored_batches
from slatemill.session import run_concurrently
from slatemill.settings import DEFAULTS, Settings
from slatemill.sources.files import (
    Document,
    VersionLog,
    count_glob_matches,
    exists,
    read_document,
    write_document,
)
from slatemill.sources.tables import SCHEMAS, records_to_dataframe
from slatemill.sources.zones import FORMAT_OPTIONS, Lake

log = logging.getLogger(__name__)

SLATE_SCHEMA = SCHEMAS["served_slates"]
# Fields copied from the model's registry metadata into the manifest.
_LINEAGE_FIELDS = (
    "model_version",
    "git_sha",
    "data_fingerprint",
    "rows_in",
    "rows_clean",
    "input_quality_passed",
    "metrics",
    "metrics_by_k",
    "promotion_decision",
)
_MANIFEST_SCHEMA = (
    "batch_id STRING, published_at TIMESTAMP, env STRING, model_version STRING, git_sha STRING, "
    "data_fingerprint STRING, model_path STRING, n_users_scored BIGINT, n_recommendation_rows BIGINT, "
    "metrics STRUCT<ndcg_at_k: DOUBLE>, promotion_decision STRUCT<promote: BOOLEAN>, input_quality_passed BOOLEAN, "
    "post_scoring_quality_passed BOOLEAN, timings ARRAY<STRUCT<stage: STRING, seconds: DOUBLE>>, slates STRING"
)


def build_manifest(report: Document, **lineage: object) -> Document:
    """Build a batch manifest from its post-scoring report and any additional lineage fields."""
    return {
        "batch_id": report["batch_id"],
        "model_version": report["model_version"],
        "n_users_scored": report["n_users"],
        "n_recommendation_rows": report["n_rows"],
        "post_scoring_quality_passed": report["batch_passed"],
        **lineage,
    }


def build_audit_manifest(
    report: Document,
    model_path: str,
    metadata: Document,
    settings: Settings,
    **seconds: float,
) -> Document:
    """Build the manifest for a batch scored by this pipeline, with model lineage and stage durations (``seconds``)."""
    timings = [
        {"stage": stage, "seconds": round(duration, 3)}
        for stage, duration in seconds.items()
    ]
    run_metadata = {
        "env": settings.env,
        "generated_at": settings.run_time,
        "settings": asdict(settings),
        "timings": timings,
    }
    return build_manifest(
        report,
        model_path=model_path,
        **{name: metadata.get(name) for name in _LINEAGE_FIELDS},
        **run_metadata,
    )


class PublishedSlates:
    """One environment's published batches: written by the scoring jobs, read by consumers."""

    def __init__(self, lake: Lake, env: str = DEFAULTS.env):
        self.spark = lake.spark
        self.folder = lake.path(f"published/{safe_folder_name(env)}")
        self._pointer = VersionLog(self.spark, f"{self.folder}/latest")

    def stage(self, slates: DataFrame) -> str:
        """Write slates to a new staging folder as Parquet partitioned by batch, and return the staging ID."""
        staging_id = uuid.uuid4().hex[:12]
        writer = slates.selectExpr(
            "*", f"{safe_folder_name_sql('batch_id')} AS batch"
        ).write.partitionBy("batch")
        writer.options(**FORMAT_OPTIONS["parquet"]).parquet(
            self._slates_folder(staging_id)
        )
        return staging_id

    def staged(self, staging_id: str) -> DataFrame:
        return self.spark.read.schema(f"{SLATE_SCHEMA}, batch STRING").parquet(
            self._slates_folder(staging_id)
        )

    def stage_previews(self, staging_id: str) -> str:
        """Write staged slates to a new folder as CSV sorted by user and rank, and return that folder.

        Every row repeats its batch's lineage, so CSV is twenty times the size of Parquet. Large previews are gzipped.
        """
        folder = f"{self.folder}/previews/{uuid.uuid4().hex[:12]}"
        staged_slates = self.staged(staging_id)
        compression = (
            "gzip"
            if get_input_bytes(staged_slates) > PLAIN_PREVIEW_BYTES.of(self.spark)
            else "none"
        )
        sorted_slates = sort_by_range(staged_slates, "batch", "user_id", "slate_rank")
        sorted_slates.write.partitionBy("batch").options(**FORMAT_OPTIONS["csv"]).csv(
            folder, compression=compression
        )
        return folder

    def publish(
        self,
        staging_id: str,
        manifests: Sequence[Document],
        previews: str | None = None,
    ) -> None:
        """Publish staged batches: write each manifest, including any ``previews`` path, then update the pointer.

        Already published batches are left unchanged. The pointer only advances to a batch ID above its
        high-water mark, so neither a backfill nor a withdrawn batch can replace the live one.
        """
        start_time = time.monotonic()
        new_manifests = [m for m in manifests if not self.is_published(m["batch_id"])]
        output_roots = {
            "slates": self._slates_folder(staging_id),
            **({"previews": previews} if previews else {}),
        }
        for manifest in new_manifests:
            folders = {
                kind: f"{root}/batch={safe_folder_name(manifest['batch_id'])}"
                for kind, root in output_roots.items()
            }
            final_manifest = {
                **manifest,
                **folders,
                **_finalize_timings(manifest, time.monotonic() - start_time),
            }
            write_document(
                self.spark, self._manifest_path(manifest["batch_id"]), final_manifest
            )

        latest_batch_id = max(
            (manifest["batch_id"] for manifest in manifests), default=None
        )
        pointer = self._pointer.latest()
        if latest_batch_id is not None and (
            pointer is None or latest_batch_id > pointer["newest_batch_id"]
        ):
            self._pointer.append(
                {
                    "batch_id": latest_batch_id,
                    "newest_batch_id": latest_batch_id,
                    "withdrawn": self.withdrawn(),
                }
            )
            log.info("batch %s is live", latest_batch_id)

    def withdraw(self, batch_ids: Sequence[str], live_id: str | None) -> None:
        """Withdraw batches and point consumers at ``live_id``. Their data is retained and the change is logged."""
        pointer = self._pointer.latest()
        replaced_id = pointer["batch_id"] if pointer["batch_id"] in batch_ids else None
        withdrawn_ids = sorted({*pointer["withdrawn"], *batch_ids})
        self._pointer.append(
            {
                **pointer,
                "batch_id": live_id,
                "withdrawn_batch_id": replaced_id,
                "withdrawn": withdrawn_ids,
            }
        )
        log.warning("withdrew %s; the live batch is %s", ", ".join(batch_ids), live_id)

    def withdrawn(self) -> list[str]:
        return (self._pointer.latest() or {}).get("withdrawn", [])

    def is_published(self, batch_id: str) -> bool:
        return exists(self.spark, self._manifest_path(batch_id))

    def manifest(self, batch_id: str) -> Document:
        if not self.is_published(batch_id):
            raise ArtifactNotFoundError(
                f"batch {batch_id} is not published in {self.folder}"
            )
        return read_document(self.spark, self._manifest_path(batch_id))

    def manifests(self) -> DataFrame:
        """Return one row per published batch with its lineage, size, gate results, timings and ``slates`` folder."""
        if not count_glob_matches(self.spark, f"{self.folder}/manifests/*.json"):
            return records_to_dataframe(self.spark, [], _MANIFEST_SCHEMA)
        options = {"multiLine": True, "pathGlobFilter": "*.json"}
        return self.spark.read.json(
            f"{self.folder}/manifests", _MANIFEST_SCHEMA, **options
        )

    def in_service(self) -> DataFrame:
        """Return the manifests of batches that passed the post-scoring gate and have not been withdrawn."""
        manifests = self.manifests().filter("post_scoring_quality_passed")
        return manifests.filter(~manifests.batch_id.isin(self.withdrawn()))

    def live_batch_id(self) -> str | None:
        return (self._pointer.latest() or {}).get("batch_id")

    def live(self) -> DataFrame:
        """Return the slates referenced by the latest pointer, or an empty DataFrame if no batch is live."""
        batch_id = self.live_batch_id()
        return self._read([]) if batch_id is None else self.batch(batch_id)

    def batch(self, batch_id: str) -> DataFrame:
        return self._read([self.manifest(batch_id)])

    def all_batches(self) -> DataFrame:
        return self._read(self.manifests().collect())

    def servable_batches(self) -> DataFrame:
        """Return the slates eligible for serving, from the batches listed by :meth:`in_service`."""
        return self._read(self.in_service().collect())

    def _read(self, manifests: Sequence[Document]) -> DataFrame:
        folders = [
            manifest["slates"]
            for manifest in manifests
            if manifest["n_recommendation_rows"]
        ]
        if not folders:
            return records_to_dataframe(self.spark, [], SLATE_SCHEMA)
        return self.spark.read.schema(SLATE_SCHEMA).parquet(*folders)

    def _slates_folder(self, staging_id: str) -> str:
        return f"{self.folder}/slates/{staging_id}"

    def _manifest_path(self, batch_id: str) -> str:
        return f"{self.folder}/manifests/{safe_folder_name(batch_id)}.json"


def stage_and_validate_batch(
    slates: DataFrame,
    programs: DataFrame,
    n_eligible_users: int,
    lake: Lake,
    settings: Settings,
) -> tuple[str, str, Document]:
    """Stage the current batch and return its staging ID, previews folder and post-scoring report.

    Raises QualityGateError if the batch fails the post-scoring gate.
    """
    published = PublishedSlates(lake, settings.env)
    staging_id = published.stage(slates)
    previews, report = run_concurrently(
        lake.spark,
        lambda: published.stage_previews(staging_id),
        lambda: enforce_post_scoring_gate(
            published.staged(staging_id), programs, n_eligible_users, lake, settings
        ),
    )
    return staging_id, previews, report


def publish_passing_batches(
    slates: DataFrame,
    programs: DataFrame,
    n_eligible_users: int,
    lake: Lake,
    settings: Settings,
) -> list[Document]:
    """Validate scored batches, publish those that pass, and return the reports for all batches."""
    reports = report_scored_batches(slates, programs, n_eligible_users, lake, settings)
    manifests = [build_manifest(report) for report in reports if report["batch_passed"]]
    published = PublishedSlates(lake, settings.env)
    unpublished_ids = [
        m["batch_id"] for m in manifests if not published.is_published(m["batch_id"])
    ]
    staging_id = published.stage(slates.filter(slates.batch_id.isin(unpublished_ids)))
    published.publish(staging_id, manifests, published.stage_previews(staging_id))
    return reports


def import_historical_batches(
    slates: DataFrame,
    programs: DataFrame,
    n_eligible_users: int,
    lake: Lake,
    settings: Settings,
) -> None:
    """Import batches published elsewhere, even if they fail validation. Each manifest records the outcome."""
    published = PublishedSlates(lake, settings.env)
    reports = build_batch_reports(
        slates, programs, n_eligible_users, settings
    ).collect()
    published.publish(
        published.stage(slates), [build_manifest(report) for report in reports]
    )


def roll_back(
    batch_id: str, registry_entries: DataFrame, published: PublishedSlates
) -> str | None:
    """Roll back the live batch to the most recent earlier batch that is in service and uses only approved models.

    Returns the restored batch ID. This is a no-op if no batch qualifies or ``batch_id`` is not live.
    """
    if published.live_batch_id() != batch_id:
        return None
    manifests = published.in_service()
    lineage = trace_batch_lineage(published.servable_batches(), registry_entries)
    candidates = manifests.join(
        lineage.filter("approval IS DISTINCT FROM 'approved'"), "batch_id", "left_anti"
    )
    (restored_id,) = (
        candidates.filter(candidates.batch_id < batch_id)
        .selectExpr("max(batch_id)")
        .first()
    )
    if restored_id is not None:
        published.withdraw([batch_id], restored_id)
    return restored_id


def _finalize_timings(manifest: Document, seconds: float) -> Document:
    """Return the publish timestamp and the manifest's timings with the publish duration, ``seconds``, appended.

    The total is the sum over all stages, so it exceeds wall-clock time when stages run concurrently.
    """
    timings = [
        *manifest.get("timings", []),
        {"stage": "publish_results", "seconds": round(seconds, 3)},
    ]
    total_seconds = round(sum(timing["seconds"] for timing in timings), 3)
    return {
        "published_at": datetime.now(UTC).isoformat(),
        "timings": timings,
        "total_seconds": total_seconds,
    }
