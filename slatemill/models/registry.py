"""Model registry: immutable version directories, an append-only index, and version pointers.

``latest`` is the most recently registered version, promoted or not. Each environment has its own ``serving``
pointer, which changes only on a promotion or rollback in that environment and records its withdrawn versions.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from slatemill.errors import ArtifactNotFoundError
from slatemill.functions.text import safe_folder_name
from slatemill.models.hybrid import HybridModel
from slatemill.settings import Settings
from slatemill.sources.files import (
    Document,
    VersionLog,
    exists,
    read_document,
    write_document,
)
from slatemill.sources.tables import SCHEMAS, records_to_dataframe
from slatemill.sources.zones import Append, Lake


class ModelRegistry:
    """Manages the model versions in a data lake."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self._index = lake.zone("registry/index")

    def adopt(self, entries: DataFrame) -> None:
        """Initialise the index with entries imported from a previous registry."""
        latest_df = entries.selectExpr(
            "coalesce(max(entry_no), 0)", "max_by(model_version, entry_no)"
        )
        entry_no, version = latest_df.first()
        self._index.commit(
            {"entries": entries}, {"last_entry_no": entry_no, "latest": version}
        )

    def entries(self) -> DataFrame:
        index = self._index.latest()
        return index.read("entries") if "entries" in index else self._as_entries([])

    def save(
        self,
        model: HybridModel,
        version: str,
        twin: HybridModel | None = None,
        **extra_tables: DataFrame,
    ) -> HybridModel:
        """Save a model to its version directory. It is not added to the index until it is registered."""
        return model.save(self.lake.zone(f"models/{version}"), twin, **extra_tables)

    def register(
        self,
        model: HybridModel,
        metrics: Document | None,
        settings: Settings,
        approval: str = "pending",
        **extra_metadata: object,
    ) -> None:
        """Write a saved model's metadata and any ``extra_metadata``, add it to the index and mark it as latest.

        This operation is idempotent.
        """
        created_at = datetime.fromtimestamp(settings.run_ts, UTC)
        lineage = {
            "model_version": model.version,
            "env": settings.env,
            "git_sha": settings.git_sha,
            "data_fingerprint": model.facts["data_fingerprint"],
            "metrics": metrics,
        }
        if not exists(self.lake.spark, self._metadata_path(model.version)):
            metadata = {
                **lineage,
                "created_at": created_at.isoformat(),
                **model.facts,
                **extra_metadata,
            }
            write_document(
                self.lake.spark, self._metadata_path(model.version), metadata
            )

        index_metadata = self._index.latest().facts
        if index_metadata.get("latest_path") == model.path:
            return
        parameters = model.facts["parameters"]
        entry = {
            **lineage,
            "entry_no": index_metadata.get("last_entry_no", 0) + 1,
            "created_at": created_at,
            "approval": approval,
            "model_config": {
                "n_factors": parameters["n_factors"],
                "random_state": parameters["seed"],
                "cold_start_min_interactions": parameters["cold_start_min"],
            },
        }
        pointer = {
            "last_entry_no": entry["entry_no"],
            "latest": model.version,
            "latest_path": model.path,
        }
        self._index.commit({"entries": Append(self._as_entries([entry]))}, pointer)

    def set_approval(self, version: str, approval: str, env: str) -> None:
        """Append an entry with a registered version's approval status for ``env``, preserving earlier entries."""
        entries = self.entries()
        latest_df = (
            entries.filter(entries.model_version == version)
            .orderBy(desc("entry_no"))
            .limit(1)
        )
        if latest_df.isEmpty():
            raise ArtifactNotFoundError(
                f"version {version} is not registered in {self.lake.root}"
            )
        entry_no = self._index.latest().facts["last_entry_no"] + 1
        entry = latest_df.withColumns(
            {
                "entry_no": lit(entry_no).cast("bigint"),
                "approval": lit(approval),
                "env": lit(env),
            }
        )
        self._index.commit({"entries": Append(entry)}, {"last_entry_no": entry_no})

    def promote(
        self, version: str, env: str, reason: str, withdrawn: str | None = None
    ) -> None:
        """Make ``version`` the serving version in ``env``, recording any ``withdrawn`` version in the same write."""
        withdrawals = {
            **self.withdrawals(env),
            **({withdrawn: version} if withdrawn else {}),
        }
        self._serving(env).append(
            {"model_version": version, "reason": reason, "withdrawals": withdrawals}
        )

    def latest_version(self) -> str | None:
        return self._index.latest().facts.get("latest")

    def serving_version(self, env: str) -> str | None:
        return (self._serving(env).latest() or {}).get("model_version")

    def withdrawals(self, env: str) -> dict[str, str]:
        """Map each version withdrawn in ``env`` to the version that replaced it."""
        return (self._serving(env).latest() or {}).get("withdrawals", {})

    def is_stored(self, version: str) -> bool:
        """Return whether the model artifacts exist; versions imported from another registry only have index entries."""
        return exists(self.lake.spark, self._metadata_path(version))

    def load_for(self, env: str, version: str | None = None) -> HybridModel:
        """Load ``version``, defaulting to the serving version in ``env``. Versions withdrawn there are rejected."""
        version = version or self.serving_version(env)
        if version is None:
            raise ArtifactNotFoundError(
                f"no model serves in {env}; retrain, approve a version or name one"
            )
        if version in self.withdrawals(env):
            raise ArtifactNotFoundError(
                f"version {version} has been withdrawn in {env}"
            )
        return self.load(version)

    def load(self, version: str | None = None) -> HybridModel:
        """Load ``version`` from storage, defaulting to the latest version."""
        return HybridModel.load(self.lake.zone(f"models/{self._resolve(version)}"))

    def metadata(self, version: str | None = None) -> Document:
        """Return a registered version's creation time, code revision, parameters, fingerprint, sizes and metrics."""
        path = self._metadata_path(self._resolve(version))
        if not exists(self.lake.spark, path):
            raise ArtifactNotFoundError(f"no metadata is stored at {path}")
        return read_document(self.lake.spark, path)

    def _serving(self, env: str) -> VersionLog:
        return self.lake.journal(f"registry/serving/{safe_folder_name(env)}")

    def _resolve(self, version: str | None) -> str:
        version = version or self.latest_version()
        if version is None:
            raise ArtifactNotFoundError(f"the registry in {self.lake.root} is empty")
        return version

    def _metadata_path(self, version: str) -> str:
        return self.lake.path(f"models/{version}/metadata.json")

    def _as_entries(self, records: list[Document]) -> DataFrame:
        return records_to_dataframe(self.lake.spark, records, SCHEMAS["model_versions"])
