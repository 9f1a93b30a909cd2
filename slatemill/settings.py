"""Configuration for every parameter that affects job output."""

from __future__ import annotations

import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, fields, replace
from datetime import UTC, datetime
from typing import Any

from slatemill.functions.clock import SECONDS_PER_DAY, epoch_seconds

# Environments in model promotion order.
ENVIRONMENTS = ("dev", "test", "prod")
SPLIT_STRATEGIES = ("temporal", "random")
RANKING_METRICS = ("precision", "recall", "map", "ndcg")


@dataclass(frozen=True)
class Settings:
    """Parameters for a single run. Results depend on these and on the input, never on the wall clock."""

    # Run metadata. run_time is ISO 8601 (UTC unless it has an offset) and determines the batch ID.
    run_time: str = "2026-01-01T00:00:00"
    env: str = "prod"
    git_sha: str = "unknown"

    # Input validation thresholds.
    min_rows: int = 1000
    max_missing_id_fraction: float = 0.01
    max_bad_rating_fraction: float = 0.02
    max_orphan_fraction: float = 0.05
    future_grace_days: int = 1
    lowest_rating: int = 1
    highest_rating: int = 5

    # Training window (0 keeps all history) and holdout.
    history_days: int = 0
    split_strategy: str = "temporal"
    test_fraction: float = 0.2
    min_pairs_for_holdout: int = 3
    seed: int = 42

    # Features.
    alpha: float = 1.0
    half_life_days: int = 90
    min_item_interactions: int = 2

    # Hybrid model. Users with fewer than cold_start_min training rows get the popularity and category blend.
    n_factors: int = 64
    cold_start_min: int = 3

    # Evaluation and promotion.
    k: int = 10
    k_sweep: tuple[int, ...] = (5, 10, 20)
    promote_metric: str = "ndcg"
    promote_floor: float = 0.05

    # Slates and lookups.
    top_n: int = 20
    exclude_seen: bool = True
    min_catalogue_coverage: float = 0.05
    default_request_k: int = 10
    max_request_k: int = 50

    def __post_init__(self) -> None:
        epoch_seconds(self.run_time)
        if self.split_strategy not in SPLIT_STRATEGIES:
            raise ValueError(f"split_strategy must be one of {SPLIT_STRATEGIES}")
        if self.promote_metric not in RANKING_METRICS:
            raise ValueError(f"promote_metric must be one of {RANKING_METRICS}")
        if not 0 <= self.test_fraction < 1:
            raise ValueError("test_fraction must be at least 0 and below 1")
        if min(self.half_life_days, self.top_n, *self.evaluated_ks) < 1:
            raise ValueError("half_life_days, top_n, k and k_sweep must be positive")

    @property
    def run_ts(self) -> int:
        """The run time in Unix epoch seconds."""
        return epoch_seconds(self.run_time)

    @property
    def latest_valid_ts(self) -> int:
        """The latest interaction timestamp, in epoch seconds, that is not considered future-dated."""
        return self.run_ts + self.future_grace_days * SECONDS_PER_DAY

    @property
    def batch_id(self) -> str:
        """The run's batch ID, also used as the version of the model it trains. IDs sort chronologically."""
        return datetime.fromtimestamp(self.run_ts, UTC).strftime("%Y%m%d-%H%M%S")

    @property
    def evaluated_ks(self) -> list[int]:
        """All top-k cutoffs at which a model is evaluated."""
        return sorted({self.k, *self.k_sweep})

    def updated(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with ``overrides`` applied, after validating their names and types."""
        field_types = {field.name: type(field.default) for field in fields(self)}
        accepted_types = {float: (int, float), tuple: (list, tuple)}
        for name, value in overrides.items():
            if name not in field_types:
                raise ValueError(f"unknown setting {name!r}")
            if type(value) not in accepted_types.get(
                field_types[name], (field_types[name],)
            ):
                raise ValueError(
                    f"setting {name!r} takes {field_types[name].__name__} values, not {value!r}"
                )
        return replace(
            self,
            **{name: field_types[name](value) for name, value in overrides.items()},
        )

    def with_overrides(self, assignments: Iterable[str]) -> Settings:
        """Return a copy with ``name=value`` assignments applied. Values are TOML; strings need no quotes."""
        overrides = {}
        for assignment in assignments:
            name, separator, raw_value = (
                part.strip() for part in assignment.partition("=")
            )
            if not separator:
                raise ValueError(f"expected name=value, got {assignment!r}")
            is_string = isinstance(getattr(self, name, ""), str)
            overrides[name] = (
                raw_value
                if is_string
                else tomllib.loads(f"value = {raw_value}")["value"]
            )
        return self.updated(overrides)


DEFAULTS = Settings()
