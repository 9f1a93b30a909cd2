"""Recovery drill that verifies an interrupted batch restarts cleanly on a deployment's own storage."""

from contextlib import suppress

from slatemill.errors import QualityGateError, SlatemillError
from slatemill.plans.batch import BatchRun
from slatemill.plans.ingestion import Source
from slatemill.session import run_concurrently
from slatemill.settings import Settings
from slatemill.sources.files import Document
from slatemill.sources.zones import Lake


class SimulatedFailure(SlatemillError):
    """Failure injected by the recovery drill."""


class FailingBatchRun(BatchRun):
    """A batch that simulates the worst case, a partial write, by failing after staging only each slate's top item."""

    def generate_recommendations(self) -> Document:
        model = self.registry.load(self.settings.batch_id)
        self.published.stage(
            model.recommend(
                self.settings.updated({"top_n": 1}), self._scored(model).read("lists")
            )
        )
        raise SimulatedFailure


def run_restart_drill(source: Source, lake: Lake, settings: Settings) -> BatchRun:
    """Interrupt a batch while it writes slates, then resume it from persisted state alone."""
    try:
        FailingBatchRun(source, lake, settings).run()
    except SimulatedFailure:
        with suppress(QualityGateError):
            BatchRun.resume(lake).run()
    except QualityGateError:
        pass
    return BatchRun.resume(lake)


def count_stored_records(run: BatchRun) -> dict[str, int]:
    """Return the number of records in each finished stage's persisted output."""

    def count_users_and_items() -> int:
        model = run.registry.load(run.settings.batch_id)
        return model.users.count() + model.items.count()

    counters = {
        "load_data": lambda: run.stored("raw").read("interactions").count(),
        "validate_data": lambda: run.stored("standard").read("pairs").count(),
        "generate_features": lambda: run.stored("features").read("matrix").count(),
        "train_model": count_users_and_items,
        "evaluate_model": lambda: run.lake.report("evaluation").latest()["metrics"][
            "n_eval_users"
        ],
        "generate_recommendations": lambda: run.published.staged(
            run.facts()["staging"]
        ).count(),
        "publish_results": lambda: run.published.batch(run.settings.batch_id).count(),
    }
    return dict(
        zip(
            run.finished,
            run_concurrently(
                run.lake.spark, *(counters[stage] for stage in run.finished)
            ),
        )
    )
