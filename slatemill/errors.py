"""Exceptions raised by Slatemill jobs."""

from collections.abc import Sequence


class SlatemillError(Exception):
    """Base class for errors caused by data or stored state rather than a bug."""


class QualityGateError(SlatemillError):
    """A blocking quality check failed. The gate's report is saved before this is raised."""

    def __init__(self, gate: str, failed_checks: Sequence[str]):
        super().__init__(f"{gate} blocked by: {', '.join(failed_checks)}")
        self.gate = gate
        self.failed_checks = list(failed_checks)


class InsufficientDataError(SlatemillError):
    """The input is too small to train or evaluate a model."""


class ConvergenceError(SlatemillError):
    """An iterative fit did not converge."""


class ArtifactNotFoundError(SlatemillError):
    """A required model, table, batch or upstream stage output is missing from storage."""


class ArtifactExistsError(SlatemillError):
    """An immutable artifact, such as a model version, already exists with different content."""
