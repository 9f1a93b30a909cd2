"""Hyperparameter tuning. All trials share one split and seed, and each is recorded with its lineage."""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame

from slatemill.errors import InsufficientDataError
from slatemill.models.factorization import Factorization, factorize
from slatemill.models.hybrid import HybridModel
from slatemill.operators.features import compute_matrix_fingerprint
from slatemill.operators.popularity import compute_item_popularity, with_blend_slate
from slatemill.operators.training_set import HOLDOUT_COLUMNS, TrainingSet
from slatemill.plans.training import evaluate_models
from slatemill.session import run_concurrently
from slatemill.settings import Settings
from slatemill.sources.files import Document
from slatemill.sources.scratch import materialize
from slatemill.sources.zones import Lake

HYPERPARAMETERS = ("n_factors", "alpha", "half_life_days", "cold_start_min")


@dataclass(frozen=True)
class MetricThresholds:
    """Minimum metrics for a trial to qualify, so that tuning cannot trade coverage and diversity for accuracy."""

    ndcg: float = 0.05
    coverage: float = 0.05
    diversity: float = 0.0

    def shortfall(self, trial: Document) -> float:
        return sum(
            max(0.0, threshold - trial[metric])
            for metric, threshold in vars(self).items()
        )

    def judge(self, trials: Sequence[Document]) -> list[Document]:
        """Flag trials with ``qualifies`` and ``is_best`` (highest qualifying NDCG, earliest trial on ties)."""
        qualifying = [trial for trial in trials if not self.shortfall(trial)]
        best = max(qualifying, key=lambda trial: trial["ndcg"], default=None)
        return [
            {**trial, "qualifies": trial in qualifying, "is_best": trial is best}
            for trial in trials
        ]


def sweep_blend(
    training: TrainingSet,
    alphas: Sequence[float],
    half_lives: Sequence[int],
    lake: Lake,
    settings: Settings,
) -> list[Document]:
    """Grid-search alpha and half-life for the popularity and category blend, sharing data passes across trials."""
    grid = dict(
        enumerate(itertools.product(sorted(alphas), sorted(half_lives)), start=1)
    )
    stack_args = [
        f"{trial_id}, {training.reweighted(*params).scale.confidence()}"
        for trial_id, params in grid.items()
    ]
    matrices = training.train.selectExpr(
        "user_id",
        "item_id",
        f"stack({len(grid)}, {', '.join(stack_args)}) AS (model, confidence)",
    )

    def evaluate_grid() -> dict[int, Document]:
        items = materialize(
            compute_item_popularity(matrices, training.programs, ["model"])
        )
        users = training.histories.selectExpr(
            "*", f"explode(sequence(1, {len(grid)})) AS model"
        )
        slates = with_blend_slate(
            users, items, settings.k, training.longest_history, within=["model"]
        )
        return evaluate_models(slates, training, replace(settings, k_sweep=()))

    reports, fingerprints = run_concurrently(
        lake.spark,
        evaluate_grid,
        compute_matrix_fingerprint(matrices, ["model"]).collect,
    )
    trials = [
        _build_trial_record(
            trial_id,
            {"alpha": alpha, "half_life_days": days},
            dict(fingerprints)[trial_id],
            reports[trial_id],
        )
        for trial_id, (alpha, days) in grid.items()
        if trial_id in reports
    ]
    for trial in trials:
        lake.journal("experiments/blend/trials").append(trial)
    return trials


class HybridExperiment:
    """A series of hybrid-model trials. Trials with the same confidence weighting share one factorization.

    They also share the user table saved by the highest-rank trial, each reading only the leading factors it needs.
    """

    def __init__(
        self, name: str, training: TrainingSet, lake: Lake, settings: Settings
    ):
        self.folder = f"experiments/{name}"
        self.training = training
        self.lake = lake
        self.settings = replace(settings, k_sweep=())
        self.trials: list[Document] = []
        self._fits: dict[tuple[float, int], tuple[int, TrainingSet, Factorization]] = {}
        self._widest: dict[tuple[float, int], HybridModel] = {}

    def run(self, overrides: Sequence[Mapping[str, float]]) -> None:
        """Fit, save, evaluate and record one trial per set of settings overrides."""
        planned = dict(
            enumerate(map(self.settings.updated, overrides), start=len(self.trials) + 1)
        )
        max_rank_trials: dict[tuple[float, int], tuple[int, Settings]] = {}
        for trial_id, trial_settings in sorted(
            planned.items(), key=lambda entry: -entry[1].n_factors
        ):
            max_rank_trials.setdefault(
                _get_weighting_key(trial_settings), (trial_id, trial_settings)
            )
        run_concurrently(
            self.lake.spark,
            *[partial(self._factorize, *trial) for trial in max_rank_trials.values()],
        )

        results = run_concurrently(
            self.lake.spark,
            *[partial(self._score, *trial) for trial in planned.items()],
        )
        slates = reduce(DataFrame.union, [slates for _, slates in results])
        reports = evaluate_models(slates, self.training, self.settings)
        if not reports:
            raise InsufficientDataError(
                "no user has a test item that occurs in the train rows"
            )
        for (trial_id, trial_settings), (model, _) in zip(planned.items(), results):
            params = {name: getattr(trial_settings, name) for name in HYPERPARAMETERS}
            record = _build_trial_record(
                trial_id, params, model.facts["data_fingerprint"], reports[trial_id]
            )
            self.trials.append({**record, "model_path": model.path})
            self.lake.journal(f"{self.folder}/trials").append(self.trials[-1])

    def _factorize(self, trial_id: int, trial_settings: Settings) -> None:
        weighting = _get_weighting_key(trial_settings)
        rank = trial_settings.n_factors
        if weighting not in self._fits or self._fits[weighting][0] < rank:
            training = (
                self._fits[weighting][1]
                if weighting in self._fits
                else self.training.reweighted(*weighting)
            )
            self._fits[weighting] = (
                rank,
                training,
                factorize(training, rank, self.settings.seed),
            )
            self._widest[weighting] = self._save(trial_id, trial_settings)

    def _save(
        self,
        trial_id: int,
        trial_settings: Settings,
        base_model: HybridModel | None = None,
    ) -> HybridModel:
        zone = self.lake.zone(f"{self.folder}/models/trial-{trial_id}")
        if base_model and base_model.path == zone.path:
            return base_model
        _, training, factorization = self._fits[_get_weighting_key(trial_settings)]
        return HybridModel.fit(
            training, trial_settings, factorization.leading(trial_settings.n_factors)
        ).save(zone, base_model)

    def _score(
        self, trial_id: int, trial_settings: Settings
    ) -> tuple[HybridModel, DataFrame]:
        model = self._save(
            trial_id, trial_settings, self._widest[_get_weighting_key(trial_settings)]
        )
        eval_model = replace(model, users=model.users.filter("size(held_out) > 0"))
        return model, eval_model.slates(trial_settings.k, HOLDOUT_COLUMNS).selectExpr(
            f"{trial_id} AS model", "user_id", "slate", *HOLDOUT_COLUMNS
        )


def run_bayesian_search(
    experiment: HybridExperiment,
    space: Mapping[str, Sequence[float]],
    thresholds: MetricThresholds,
    steps: Sequence[int],
) -> None:
    """Run Bayesian optimization of NDCG over the ordered values in ``space``, penalizing missed ``thresholds``.

    Each entry of ``steps`` is the number of trials to run in one batch. The first trial is the point nearest the
    current settings; later trials are selected based on the results so far.
    """
    points = [dict(zip(space, values)) for values in itertools.product(*space.values())]
    coordinates = np.array(
        list(
            itertools.product(
                *(np.linspace(0, 1, len(values)) for values in space.values())
            )
        )
    )
    distances = [
        sum(
            abs(value - getattr(experiment.settings, name)) for name, value in p.items()
        )
        for p in points
    ]
    sampled, scores = [int(np.argmin(distances))], []
    for n_trials in steps:
        while len(sampled) < min(len(scores) + n_trials, len(points)):
            sampled.append(select_next_point(coordinates, sampled, scores))
        if len(sampled) > len(scores):
            experiment.run([points[index] for index in sampled[len(scores) :]])
            scores = [
                trial["ndcg"] - thresholds.shortfall(trial)
                for trial in experiment.trials[-len(sampled) :]
            ]


def select_next_point(
    coordinates: np.ndarray, sampled: Sequence[int], scores: Sequence[float]
) -> int:
    """Return the index of the unsampled point with the highest Gaussian process upper confidence bound (UCB).

    ``scores`` covers a prefix of ``sampled``. The remaining points are pending: they only reduce the
    uncertainty around them, which spreads out the trials within a batch.
    """

    def compute_kernel_and_precision(
        indices: Sequence[int],
    ) -> tuple[np.ndarray, np.ndarray]:
        kernel = np.exp(
            -((coordinates[:, None] - coordinates[list(indices)]) ** 2).sum(axis=2)
        )
        return kernel, np.linalg.inv(
            kernel[list(indices)] + 0.01 * np.eye(len(indices))
        )

    sampled_kernel, precision = compute_kernel_and_precision(sampled)
    ucb = np.sqrt(
        np.maximum(1 - (sampled_kernel @ precision * sampled_kernel).sum(axis=1), 0)
    )
    if len(scores) > 1 and np.std(scores) > 0:
        completed_kernel, precision = compute_kernel_and_precision(
            sampled[: len(scores)]
        )
        ucb += (
            completed_kernel
            @ precision
            @ ((np.array(scores) - np.mean(scores)) / np.std(scores))
        )
    ucb[list(sampled)] = -np.inf
    return int(ucb.round(9).argmax())


def _get_weighting_key(settings: Settings) -> tuple[float, int]:
    return settings.alpha, settings.half_life_days


def _build_trial_record(
    trial_id: int, params: Document, fingerprint: str, report: Document
) -> Document:
    (metrics,) = report["by_k"]
    return {"trial": trial_id, **params, "data_fingerprint": fingerprint, **metrics}
