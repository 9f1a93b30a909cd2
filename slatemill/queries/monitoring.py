"""Queries for drift monitoring, served slate audits and online experiments."""

from pyspark.sql import DataFrame, SparkSession

from slatemill.functions.clock import epoch_seconds
from slatemill.monitoring import (
    drift,
    experiments,
    incidents,
    outcomes,
    retraining,
    slates,
)
from slatemill.operators.features import build_user_features, with_category
from slatemill.operators.post_scoring import build_batch_reports
from slatemill.operators.quality import validate_deliveries
from slatemill.queries.inputs import LAST_MONTH, YESTERDAY, Inputs
from slatemill.session import run_concurrently
from slatemill.settings import DEFAULTS
from slatemill.sources.tables import read_table
from slatemill.sources.zones import Lake

DRIFT_FEATURES = ("n_interactions", "avg_rating", "category_breadth", "days_since_last")
TRIAL_ALERT_CONFIG = incidents.AlertConfig("2025-11-17", YESTERDAY)


def interaction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly rating and category drift (PSI) for the last month, with all earlier interactions as baseline."""
    inputs = Inputs(spark, data_dir)
    interactions = with_category(inputs.clean_rows(), inputs.programs)
    return drift.compute_weekly_psi(
        interactions, ["rating", "category"], epoch_seconds(LAST_MONTH)
    )


def user_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user feature's Kolmogorov-Smirnov distance between the current snapshot and last month's."""
    inputs = Inputs(spark, data_dir)
    snapshots = run_concurrently(
        spark, inputs.as_of(LAST_MONTH).training_set, inputs.training_set
    )
    baseline, current = (
        build_user_features(snapshot.histories, snapshot.scale)
        for snapshot in snapshots
    )
    return drift.compute_ks_distance(baseline, current, DRIFT_FEATURES)


def retrain_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the schedule, catalogue edits, a new season, drift or a lasting drop in quality call for a retrain."""
    inputs = Inputs(spark, data_dir)
    trained_ts = retraining.get_last_training_ts(
        inputs.table("model_versions"), DEFAULTS
    )
    changes = inputs.table("program_changes")
    served_slates = inputs.table("served_slates")
    return retraining.evaluate_retraining_triggers(
        trained_ts,
        inputs.clean_rows(),
        inputs.programs,
        changes,
        served_slates,
        DEFAULTS,
    )


def incident_log(
    spark: SparkSession,
    data_dir: str,
    config: incidents.AlertConfig = TRIAL_ALERT_CONFIG,
) -> DataFrame:
    """Store and return the delivery, batch, drift and lookup service alerts for each day of the experiment."""
    return incidents.record_alerts(
        compute_alerts(Inputs(spark, data_dir), config),
        Lake.scratch(spark, "incidents"),
    )


def compute_alerts(inputs: Inputs, config: incidents.AlertConfig) -> DataFrame:
    """Run the quality gates and drift monitor on the input tables and return alerts for the configured date range."""
    served_slates = inputs.table("served_slates")
    weekly_drift = interaction_drift(inputs.spark, inputs.folder)
    deliveries = validate_deliveries(
        inputs.interactions, inputs.programs, inputs.settings
    )
    reports = build_batch_reports(
        served_slates, inputs.programs, inputs.n_pilot_users(), inputs.settings
    )
    return incidents.detect_alerts(
        deliveries,
        reports,
        served_slates,
        inputs.table("slate_requests"),
        weekly_drift,
        config,
    )


def served_slate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each served batch against its users' interactions in the following week."""
    inputs = Inputs(spark, data_dir)
    return outcomes.compute_online_metrics(
        inputs.table("served_slates"), inputs.clean_rows(), DEFAULTS.k
    )


def feedback_loop_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of new training interactions attributed to served recommendations."""
    inputs = Inputs(spark, data_dir)
    return outcomes.prompted_share(inputs.table("served_slates"), inputs.clean_rows())


def popularity_bias_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how heavily each served batch concentrates on the most popular programs."""
    inputs = Inputs(spark, data_dir)
    return slates.compute_popularity_bias(
        inputs.table("served_slates"), inputs.popularity()
    )


def slate_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served slate's overlap with the user's previous slate and flag those unchanged for two weeks."""
    return slates.compute_staleness(read_table(spark, data_dir, "served_slates"))


def already_engaged_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find served programs the user had already attended and flag whether that data was available at scoring time."""
    inputs = Inputs(spark, data_dir)
    return slates.already_engaged(inputs.table("served_slates"), inputs.valid_rows())


def slate_guardrail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the slates that violate each business rule per served batch, to support release decisions."""
    inputs = Inputs(spark, data_dir)
    served_slates = inputs.table("served_slates")
    suppressions = inputs.table("suppressions")
    return slates.count_guardrail_violations(
        served_slates, inputs.valid_rows(), inputs.programs, suppressions
    )


def slate_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests per day whose slate was missing or more than 24 hours old."""
    inputs = Inputs(spark, data_dir)
    return slates.compute_freshness(
        inputs.table("slate_requests"), inputs.table("served_slates")
    )


def exposure_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute program coverage and exposure inequality per batch and category."""
    inputs = Inputs(spark, data_dir)
    return slates.compute_exposure_by_category(
        inputs.table("served_slates"), inputs.programs
    )


def ab_test_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare click-through rate and registrations between treatment and control, reporting lift and z-score."""
    inputs = Inputs(spark, data_dir)
    return experiments.compute_ab_lift(
        inputs.table("slate_feedback"), inputs.table("user_profiles")
    )


def interleaving_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ranker's attributed clicks and user-level wins, and the overall winner, per interleaving trial."""
    inputs = Inputs(spark, data_dir)
    return experiments.evaluate_interleaving_trials(
        inputs.table("interleaving_lists"), inputs.table("interleaving_feedback")
    )


def session_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session length, session size and return rate for each experiment arm."""
    inputs = Inputs(spark, data_dir)
    return experiments.compute_session_metrics(
        inputs.table("slate_feedback"), inputs.table("user_profiles")
    )


def propensity_weighted_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each program's click-through rate, propensity-weighted to correct for position bias."""
    return experiments.compute_propensity_weighted_ctr(
        read_table(spark, data_dir, "slate_feedback")
    )
