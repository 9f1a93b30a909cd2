"""Seven-stage batch pipeline, from raw interactions to published slates with an audit manifest.

Each stage reads the persisted output of upstream stages, writes its own output and then checkpoints its progress.
A batch can therefore be resumed after an interruption at any point, or run one stage at a time by a scheduler.
"""

from __future__ import annotations

import logging
import time
from dataclasses import asdict, replace
from functools import partial
from itertools import groupby, takewhile
from threading import Lock

from slatemill.errors import (
    ArtifactExistsError,
    QualityGateError,
    ArtifactNotFoundError,
)
from slatemill.models.hybrid import HybridModel
from slatemill.models.registry import ModelRegistry
from slatemill.operators.lineage import evaluate_promotion
from slatemill.operators.training_set import HOLDOUT_COLUMNS, TrainingSet
from slatemill.plans.gates import INPUT_GATE, get_input_gate_summary, enforce_input_gate
from slatemill.plans.ingestion import Source, load_raw, store_profile_report
from slatemill.plans.preparation import (
    store_features,
    store_standard,
    load_training_set,
)
from slatemill.plans.publishing import (
    PublishedSlates,
    build_audit_manifest,
    stage_and_validate_batch,
)
from slatemill.plans.training import evaluate_hybrid, register_evaluated_model
from slatemill.session import run_concurrently
from slatemill.settings import DEFAULTS, Settings
from slatemill.sources.files import Document, to_absolute_path
from slatemill.sources.zones import Lake, Snapshot

log = logging.getLogger(__name__)

STAGES = (
    "load_data",
    "validate_data",
    "generate_features",
    "train_model",
    "evaluate_model",
    "generate_recommendations",
    "publish_results",
)
# These stages both read the scored lists but do not depend on each other, so they run concurrently.
_PARALLEL_STAGES = ("evaluate_model", "generate_recommendations")


class BatchRun:
    """A batch run, identified by its run time. Each stage is a method of the same name that returns its result."""

    def __init__(self, source: Source, lake: Lake, settings: Settings = DEFAULTS):
        self.source = replace(
            source, folder=to_absolute_path(lake.spark, source.folder)
        )
        self.lake = lake
        self.settings = settings
        self.registry = ModelRegistry(lake)
        self.published = PublishedSlates(lake, settings.env)
        self._progress = lake.journal(f"runs/{settings.batch_id}")
        checkpoint = self._progress.latest() or {
            "attempt": 0,
            "finished": {},
            "input_blocked": False,
        }
        self._attempt: int = checkpoint["attempt"]
        self._input_blocked: bool = checkpoint["input_blocked"]
        self.finished: dict[str, Document] = checkpoint["finished"]
        self._lists: Snapshot | None = None
        self._lock = Lock()
        if (
            self.finished
            and not self._input_blocked
            and (self.source, settings) != _parse_run_config(checkpoint)
        ):
            raise ArtifactExistsError(
                f"batch {settings.batch_id} was begun with another source or other settings"
            )

    @classmethod
    def resume(cls, lake: Lake, batch_id: str | None = None) -> BatchRun:
        """Load batch ``batch_id``, or the most recently started batch, with its original source and settings."""
        batch_id = batch_id or (lake.journal("runs/started").latest() or {}).get(
            "batch_id"
        )
        checkpoint = batch_id and lake.journal(f"runs/{batch_id}").latest()
        if not checkpoint:
            raise ArtifactNotFoundError(f"there is no batch to resume in {lake.root}")
        source, settings = _parse_run_config(checkpoint)
        return cls(source, lake, settings)

    def run(self, until: str = STAGES[-1]) -> Document:
        """Run the pending stages up to and including ``until`` and return that stage's result.

        Raises QualityGateError if a quality gate fails. This is a no-op if all those stages have finished.
        Input that failed the input gate is reloaded, since it may have been fixed in the meantime.
        """
        reusable_stages = {} if self._input_blocked else self.finished
        self._start(
            [
                stage
                for stage in STAGES[: STAGES.index(until) + 1]
                if stage not in reusable_stages
            ]
        )
        return self.finished[until]

    def run_stage(self, stage: str) -> Document:
        """Run one stage from persisted upstream output and mark all downstream stages as pending."""
        missing_stages = [
            upstream
            for upstream in STAGES[: STAGES.index(stage)]
            if upstream not in self.finished
        ]
        if missing_stages:
            raise ArtifactNotFoundError(
                f"{stage} needs the output of {', '.join(missing_stages)}"
            )
        self._start([stage])
        return self.finished[stage]

    def load_data(self) -> Document:
        return {"raw": load_raw(self.source, self.lake).version}

    def validate_data(self) -> Document:
        raw = self.stored("raw")
        interactions = raw.read("interactions")
        programs = raw.read("programs")
        standardize = partial(
            store_standard, programs=programs, lake=self.lake, settings=self.settings
        )
        standard, _ = run_concurrently(
            self.lake.spark,
            lambda: enforce_input_gate(
                interactions, programs, self.lake, self.settings, then=standardize
            ),
            lambda: store_profile_report(interactions, programs, self.lake),
        )
        return {
            "standard": standard.version,
            "input": get_input_gate_summary(self.lake),
        }

    def generate_features(self) -> Document:
        standard = self.stored("standard")
        features = store_features(
            standard.read("pairs"), standard.read("programs"), self.lake, self.settings
        )
        return {"features": features.version}

    def train_model(self) -> Document:
        model = self.registry.save(
            HybridModel.fit(self._training_set(), self.settings), self.settings.batch_id
        )
        return {
            "model_path": model.path,
            "data_fingerprint": model.facts["data_fingerprint"],
        }

    def evaluate_model(self) -> Document:
        model = self.registry.load(self.settings.batch_id)
        scored = self._scored(model)
        report = evaluate_hybrid(
            model, self._training_set(), self.lake, self.settings, scored.read("lists")
        )
        decision = evaluate_promotion(report["metrics"], self.settings)
        lineage = {
            **self.facts()["input"],
            "id_maps": self.stored("features").folders("id_maps"),
        }
        register_evaluated_model(
            model, report, decision, self.lake, self.settings, **lineage
        )
        return {
            "scored": scored.version,
            "metrics": report["metrics"],
            "promotion_decision": decision,
        }

    def generate_recommendations(self) -> Document:
        model = self.registry.load(self.settings.batch_id)
        slates = model.recommend(self.settings, self._scored(model).read("lists"))
        programs = self.stored("standard").read("programs")
        staging_id, previews, report = stage_and_validate_batch(
            slates, programs, model.facts["n_users"], self.lake, self.settings
        )
        return {
            "staging": staging_id,
            "previews": previews,
            "post_scoring_report": report,
        }

    def publish_results(self) -> Document:
        results = self.facts()
        metadata = self.registry.metadata(self.settings.batch_id)
        durations = {
            stage: result["seconds"] for stage, result in self.finished.items()
        }
        manifest = build_audit_manifest(
            results["post_scoring_report"],
            results["model_path"],
            metadata,
            self.settings,
            **durations,
        )
        self.published.publish(results["staging"], [manifest], results["previews"])
        return {"manifest": self.published.manifest(self.settings.batch_id)}

    def facts(self) -> Document:
        """Return the merged results of all finished stages."""
        return {
            name: value
            for result in self.finished.values()
            for name, value in result.items()
        }

    def stored(self, zone_name: str) -> Snapshot:
        """Return the zone snapshot this batch committed, even if another batch has since superseded it."""
        return self.lake.zone(zone_name).at(self.facts()[zone_name])

    def _training_set(self) -> TrainingSet:
        return load_training_set(
            self.stored("features"), self.stored("standard").read("programs")
        )

    def _scored(self, model: HybridModel) -> Snapshot:
        """Return the snapshot of all users' ranked ``lists``, persisted on first use to avoid scoring twice."""
        with self._lock:
            if self._lists is None:
                ranked_lists = model.slates(
                    max(self.settings.top_n, *self.settings.evaluated_ks),
                    HOLDOUT_COLUMNS,
                )
                self._lists = self.lake.zone("scored").commit({"lists": ranked_lists})
            return self._lists

    def _start(self, stages: list[str]) -> None:
        if not stages:
            return
        self._attempt += 1
        self.finished = {
            stage: self.finished[stage] for stage in STAGES[: STAGES.index(stages[0])]
        }
        self._record_progress()
        self.lake.journal("runs/started").append({"batch_id": self.settings.batch_id})
        self._lists = self.stored("scored") if "scored" in self.facts() else None
        stage_results = dict(self.finished)
        try:
            for _, stage_group in groupby(
                stages,
                lambda stage: _PARALLEL_STAGES if stage in _PARALLEL_STAGES else stage,
            ):
                run_concurrently(
                    self.lake.spark,
                    *[
                        partial(self._perform, stage, stage_results)
                        for stage in stage_group
                    ],
                )
        except QualityGateError as error:
            self._record_progress(input_blocked=error.gate == INPUT_GATE)
            raise

    def _perform(self, stage: str, stage_results: dict[str, Document]) -> None:
        """Run a stage and update ``stage_results``. It is marked finished only once all earlier stages are."""
        start_time = time.monotonic()
        result = {
            **getattr(self, stage)(),
            "attempt": self._attempt,
            "seconds": time.monotonic() - start_time,
        }
        log.info(
            "batch %s: %s took %.1f s", self.settings.batch_id, stage, result["seconds"]
        )
        with self._lock:
            stage_results[stage] = result
            self.finished = {
                name: stage_results[name]
                for name in takewhile(stage_results.__contains__, STAGES)
            }
            self._record_progress()

    def _record_progress(self, input_blocked: bool = False) -> None:
        self._input_blocked = input_blocked
        self._progress.append(
            {
                "attempt": self._attempt,
                "source": asdict(self.source),
                "settings": asdict(self.settings),
                "finished": self.finished,
                "input_blocked": input_blocked,
            }
        )


def _parse_run_config(checkpoint: Document) -> tuple[Source, Settings]:
    return Source(**checkpoint["source"]), DEFAULTS.updated(checkpoint["settings"])
