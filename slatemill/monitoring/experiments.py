"""Online experiment metrics from the feedback log. Redelivered events are deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    period_number,
)
from slatemill.functions.numeric import double_literal
from slatemill.operators.joins import lookup_join
from slatemill.sources.scratch import materialize

ARMS = ("control", "treatment")
TEAMS = ("incumbent", "challenger")


def compute_ab_lift(feedback: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compare per-user click rate and registrations between the arms, reporting the lift and Welch's z-score."""
    events = (
        feedback.filter("user_id IS NOT NULL")
        .select("event_id", "user_id", "event_kind")
        .distinct()
    )
    per_user = events.groupBy("user_id").agg(
        expr(
            "try_divide(count_if(event_kind = 'click'), count_if(event_kind = 'impression')) AS click_rate"
        ),
        expr("count_if(event_kind = 'registration') AS registrations"),
    )
    participants = profiles.filter(f"pilot_arm IN {ARMS}").join(
        per_user, "user_id", "left"
    )

    def arm_stats_sql(metric: str, value_sql: str) -> str:
        arm_values = [
            (arm, f"IF(pilot_arm = '{arm}', {value_sql}, NULL)") for arm in ARMS
        ]
        arm_stats = [
            f"struct(count({v}) n, avg({v}) mean, var_samp({v}) variance) AS {arm}"
            for arm, v in arm_values
        ]
        return f"struct('{metric}' AS metric, {', '.join(arm_stats)})"

    metrics = [
        arm_stats_sql("click_rate", "click_rate"),
        arm_stats_sql("registrations", "coalesce(registrations, 0)"),
    ]
    standard_error = "sqrt(try_divide(control.variance, control.n) + try_divide(treatment.variance, treatment.n))"
    return (
        participants.selectExpr(f"array({', '.join(metrics)}) AS comparisons")
        .selectExpr("inline(comparisons)")
        .selectExpr(
            "metric",
            "control.n AS n_control",
            "treatment.n AS n_treatment",
            "control.mean AS control_mean",
            "treatment.mean AS treatment_mean",
            "try_divide(treatment.mean, control.mean) - 1 AS lift",
            f"try_divide(treatment.mean - control.mean, {standard_error}) AS z_score",
        )
    )


def compute_session_metrics(
    feedback: DataFrame, profiles: DataFrame, gap_minutes: int = 30
) -> DataFrame:
    """Compute each arm's session count, mean session duration and size, and share of users returning on another day.

    Events in the same time bucket of ``gap_minutes`` always share a session, so they are pre-aggregated before
    sorting. This limits skew: a user's window partition holds at most one row per bucket.
    """
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    events = feedback.filter("user_id IS NOT NULL")
    buckets = (
        events.selectExpr("event_id", "user_id", "unix_micros(occurred_at) AS at")
        .distinct()
        .groupBy("user_id", expr(f"{period_number('at', gap_micros)} AS slot"))
        .agg(
            expr("min(at) AS first_at"),
            expr("max(at) AS last_at"),
            expr("count(*) AS n_events"),
        )
        .selectExpr(
            "*", "lag(last_at) OVER (PARTITION BY user_id ORDER BY slot) AS previous_at"
        )
        .selectExpr(
            "*",
            f"(first_at - previous_at <= {gap_micros}L) IS NOT TRUE AS starts_session",
        )
    )
    start_day = f"IF(starts_session, {period_number('first_at', MICROS_PER_DAY)}, NULL)"
    per_user = buckets.groupBy("user_id").agg(
        expr("count_if(starts_session) AS n_sessions"),
        expr("sum(n_events) AS n_events"),
        expr(
            f"sum(last_at - IF(starts_session, first_at, previous_at)) / {MICROS_PER_SECOND} AS seconds"
        ),
        expr(f"min({start_day}) < max({start_day}) AS has_returned"),
    )
    return (
        per_user.join(profiles.filter("pilot_arm IS NOT NULL"), "user_id")
        .groupBy("pilot_arm")
        .agg(
            expr("count(*) AS n_users"),
            expr("sum(n_sessions) AS n_sessions"),
            expr("sum(seconds) / sum(n_sessions) AS mean_session_seconds"),
            expr("sum(n_events) / sum(n_sessions) AS mean_session_events"),
            expr("count_if(has_returned) / count(*) AS return_rate"),
        )
    )


def compute_propensity_weighted_ctr(
    feedback: DataFrame, min_propensity: float = 0.05
) -> DataFrame:
    """Compute each item's click rate, both raw and with clicks weighted by the inverse propensity of their rank.

    A rank's propensity is its click rate relative to rank 1, clipped to ``[min_propensity, 1]``.
    """
    events = feedback.filter(
        "event_kind IN ('impression', 'click') AND slate_rank IS NOT NULL"
    )
    item_rank_counts = materialize(
        events.select("event_id", "item_id", "slate_rank", "event_kind")
        .distinct()
        .groupBy("item_id", "slate_rank")
        .agg(
            expr("count_if(event_kind = 'impression') AS shown"),
            expr("count_if(event_kind = 'click') AS clicked"),
        )
    )
    ctr = "try_divide(sum(clicked), sum(shown))"
    clipped = f"least(greatest(coalesce(try_divide(rate, top_rate), 1D), {double_literal(min_propensity)}), 1D)"
    propensities = (
        item_rank_counts.groupBy("slate_rank")
        .agg(expr(f"{ctr} AS rate"))
        .withColumn(
            "top_rate",
            item_rank_counts.filter("slate_rank = 1").selectExpr(ctr).scalar(),
        )
        .selectExpr("slate_rank", f"{clipped} AS propensity")
    )
    return (
        lookup_join(item_rank_counts, propensities, ["slate_rank"])
        .groupBy("item_id")
        .agg(
            expr("sum(shown) AS n_impressions"),
            expr("sum(clicked) AS n_clicks"),
            expr("sum(clicked / propensity) AS weighted_clicks"),
            expr(f"{ctr} AS click_rate"),
            expr("try_divide(sum(clicked / propensity), sum(shown)) AS corrected_rate"),
        )
    )


def evaluate_interleaving_trials(
    slates: DataFrame, feedback: DataFrame, z_critical: float = 1.96
) -> DataFrame:
    """Compute each team's credits and wins per interleaving trial, and pick the winner by a sign test over users.

    An entry earns its team one credit if it was clicked at least once since being served, and each user counts as a
    win for the team with more credits. This prevents repeated clicks or one heavy user from deciding a trial.
    """
    entry_keys = ["trial_id", "user_id", "item_id"]
    entries = slates.groupBy(entry_keys).agg(
        expr("min_by(struct(team, served_at), slate_rank) AS first")
    )
    entries = materialize(entries.select(*entry_keys, "first.*"))
    clicks = (
        feedback.filter("event_kind = 'click'")
        .select("event_id", *entry_keys, "occurred_at")
        .distinct()
    )
    credited_team = (
        f"IF(team IN {TEAMS} AND served_at <= occurred_at, team, 'nobody') AS credited"
    )
    attributed_clicks = lookup_join(clicks, entries, entry_keys, "left").selectExpr(
        *entry_keys, credited_team
    )
    per_user = (
        attributed_clicks.union(entries.selectExpr(*entry_keys, "NULL"))
        .groupBy(*entry_keys, "credited")
        .count()
        .groupBy("trial_id", "user_id")
        .agg(
            expr("bool_or(credited IS NULL) AS is_listed"),
            expr("sum(IF(credited = 'nobody', count, 0)) AS n_uncredited"),
            *[expr(f"count_if(credited = '{team}') AS {team}") for team in TEAMS],
        )
    )
    trials = per_user.groupBy("trial_id").agg(
        expr("count_if(is_listed) AS n_users"),
        expr("sum(n_uncredited) AS n_uncredited"),
        *[expr(f"sum({team}) AS {team}_credits") for team in TEAMS],
        expr("count_if(incumbent > challenger) AS incumbent_wins"),
        expr("count_if(challenger > incumbent) AS challenger_wins"),
        expr("count_if(incumbent = challenger AND incumbent > 0) AS n_ties"),
    )
    z_score = "try_divide(challenger_wins - incumbent_wins, sqrt(challenger_wins + incumbent_wins)) AS z_score"
    winner = f"IF(abs(z_score) >= {double_literal(z_critical)}, IF(z_score > 0, 'challenger', 'incumbent'), 'undecided')"
    return (
        trials.filter("n_users > 0")
        .selectExpr("*", z_score)
        .selectExpr("*", f"{winner} AS winner")
    )
