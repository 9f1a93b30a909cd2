"""Queries for offline baseline evaluation and hyperparameter tuning."""

from pyspark.sql import DataFrame, SparkSession

from slatemill.functions.clock import epoch_seconds
from slatemill.operators import evaluation
from slatemill.operators.audience import assign_personas
from slatemill.operators.popularity import with_popular_slate
from slatemill.operators.training_set import TrainingSet
from slatemill.plans.tuning import (
    MetricThresholds,
    HybridExperiment,
    run_bayesian_search,
    sweep_blend,
)
from slatemill.queries.inputs import LAST_MONTH, Inputs
from slatemill.settings import DEFAULTS
from slatemill.sources.tables import records_to_dataframe, read_table
from slatemill.sources.zones import Lake

SINGLE_PARAMETER_TRIALS = (
    {},
    {"n_factors": 32},
    {"n_factors": 128},
    {"alpha": 4.0},
    {"half_life_days": 30},
    {"cold_start_min": 5},
)
SEARCH_SPACE = {
    "n_factors": (16, 32, 48, 64, 80, 96, 128),
    "alpha": (0.25, 1.0, 4.0),
    "half_life_days": (30, 90, 270),
    "cold_start_min": (1, 2, 3, 5, 8),
}

_TRIAL_METRICS_SCHEMA = "ndcg DOUBLE, recall DOUBLE, coverage DOUBLE, diversity DOUBLE"
_HYBRID_TRIAL_SCHEMA = (
    "trial INT, n_factors INT, alpha DOUBLE, half_life_days INT, cold_start_min INT, n_eval_users BIGINT, "
    f"{_TRIAL_METRICS_SCHEMA}, qualifies BOOLEAN, is_best BOOLEAN"
)


def holdout_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground truth: each user's held-out programs that also occur in the training data."""
    return Inputs(spark, data_dir).training_set().truth_rows


def user_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, average precision and NDCG of the popularity baseline per evaluated user."""
    training = Inputs(spark, data_dir).training_set()
    slates = with_popular_slate(
        training.histories, training.items, DEFAULTS.k, training.longest_history
    )
    evaluated = evaluation.judge(
        slates.selectExpr("*", "'popularity' AS model"), training.items, DEFAULTS.k
    )
    return evaluation.compute_user_metrics(evaluated, DEFAULTS.k)


def ranking_metrics_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean ranking metrics of the popularity and blend baselines at each cutoff k."""
    ks = DEFAULTS.evaluated_ks
    evaluated = _evaluate_baselines(Inputs(spark, data_dir).training_set(), max(ks))
    return evaluation.compute_ranking_metrics(evaluated, ks).select(
        "model", "k", *evaluation.OVERALL_COLUMNS
    )


def coverage_and_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each baseline's coverage of the training items and its intra-list diversity."""
    training = Inputs(spark, data_dir).training_set()
    return evaluation.variety(
        _evaluate_baselines(training, DEFAULTS.k), training.n_items
    )


def low_history_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each baseline's metrics for the least active quartile of users, which overall means can mask."""
    evaluated = _evaluate_baselines(Inputs(spark, data_dir).training_set(), DEFAULTS.k)
    return evaluation.compute_ranking_metrics(evaluated, [DEFAULTS.k]).select(
        "model", *evaluation.COLD_COLUMNS
    )


def equity_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the popularity baseline's metrics per district and per age band, compared with all users."""
    profiles = read_table(spark, data_dir, "user_profiles")
    return evaluation.compute_metrics_by_slice(
        user_ranking_metrics(spark, data_dir), profiles, ["district", "age_band"]
    )


def review_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify cold-start, power, niche and shifting-interest users for manual slate review."""
    inputs = Inputs(spark, data_dir)
    return assign_personas(
        inputs.pairs(),
        inputs.programs,
        inputs.table("user_profiles"),
        epoch_seconds(LAST_MONTH),
    )


def blend_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the blend baseline over three alphas and three half-lives, and flag the best trial."""
    training = Inputs(spark, data_dir).training_set()
    trials = sweep_blend(
        training,
        (0.5, 1.0, 4.0),
        (30, 90, 180),
        Lake.scratch(spark, "blend-sweep"),
        DEFAULTS,
    )
    schema = (
        f"alpha DOUBLE, half_life_days INT, {_TRIAL_METRICS_SCHEMA}, is_best BOOLEAN"
    )
    return records_to_dataframe(spark, MetricThresholds().judge(trials), schema)


def hybrid_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the default hybrid model and five single-hyperparameter variants, and flag the best trial."""
    experiment = _create_experiment(spark, data_dir, "one-lever")
    experiment.run(SINGLE_PARAMETER_TRIALS)
    return records_to_dataframe(
        spark, MetricThresholds().judge(experiment.trials), _HYBRID_TRIAL_SCHEMA
    )


def adaptive_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trials of a Bayesian search that maximizes NDCG subject to coverage and diversity thresholds."""
    experiment = _create_experiment(spark, data_dir, "adaptive")
    thresholds = MetricThresholds(coverage=0.1, diversity=0.3)
    run_bayesian_search(experiment, SEARCH_SPACE, thresholds, steps=(3, 2, 2))
    return records_to_dataframe(
        spark, thresholds.judge(experiment.trials), _HYBRID_TRIAL_SCHEMA
    )


def _create_experiment(
    spark: SparkSession, data_dir: str, name: str
) -> HybridExperiment:
    return HybridExperiment(
        name,
        Inputs(spark, data_dir).training_set(),
        Lake.scratch(spark, name),
        DEFAULTS,
    )


def _evaluate_baselines(training: TrainingSet, slate_size: int) -> DataFrame:
    unpivot_expr = (
        "stack(2, 'popularity', popularity, 'blend', blend) AS (model, slate)"
    )
    return evaluation.judge(
        training.baseline_slates(slate_size).selectExpr("*", unpivot_expr),
        training.items,
        DEFAULTS.k,
    )
