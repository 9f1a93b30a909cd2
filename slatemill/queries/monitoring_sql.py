"""SQL statements for the monitoring queries."""

from slatemill.queries.governance_sql import POST_SCORING_GATE
from slatemill.queries.ingestion_sql import EXTRACT_QUALITY_GATE
from slatemill.queries.inputs_sql import landed_before, build_statement
from slatemill.queries.slates_sql import (
    CATEGORY_CAPPED_SLATES,
    DROP_INELIGIBLE_PROGRAMS,
    SUPPRESS_OPTED_OUT,
)

_WEEK_US = 7 * 86_400_000_000

INTERACTION_DRIFT = build_statement(
    """
    SELECT week_start, feature, n_baseline, n_current, sum((c - b) * ln(c / b)) AS psi, psi >= 0.2 AS drifted
    FROM (SELECT *, CAST(sum(n_before) OVER side AS BIGINT) AS n_baseline,
                 CAST(sum(n_during) OVER side AS BIGINT) AS n_current,
                 greatest(n_before / n_baseline, 0.0001) AS b, greatest(n_during / n_current, 0.0001) AS c
          FROM bins WINDOW side AS (PARTITION BY week_start, feature))
    WHERE n_baseline > 0 GROUP BY week_start, feature, n_baseline, n_current
    """,
    observed="""
        SELECT IF(event_ts < 1764547200, NULL, CAST(date_trunc('week', make_timestamp(event_us)) AS DATE)) AS monday,
               unnest(['rating', 'category']) AS feature, unnest([CAST(rating AS VARCHAR), category]) AS bin
        FROM clean JOIN programs USING (item_id)
    """,
    bins="""
        SELECT week_start, feature, bin, count(*) FILTER (monday IS NULL) AS n_before,
               count(*) FILTER (monday = week_start) AS n_during
        FROM observed, (SELECT DISTINCT monday AS week_start FROM observed WHERE monday IS NOT NULL)
        GROUP BY week_start, feature, bin
    """,
)

_FEATURES = "['n_interactions', 'avg_rating', 'category_breadth', 'days_since_last']"
USER_FEATURE_DRIFT = build_statement(
    f"""
    SELECT feature, count(*) FILTER (is_old) AS n_baseline, count(*) FILTER (NOT is_old) AS n_current,
           avg(v) FILTER (is_old) AS baseline_mean, avg(v) FILTER (NOT is_old) AS current_mean,
           max(abs(gap)) AS ks_distance
    FROM (SELECT unnest({_FEATURES}) AS feature) LEFT JOIN gaps USING (feature) GROUP BY feature
    """,
    month_ago=build_statement(
        "FROM trained_users", flagged=landed_before("2025-12-01")
    ),
    observed=f"""
        SELECT is_old, unnest({_FEATURES}) AS feature, unnest({_FEATURES.replace("'", "")}) AS v
        FROM (SELECT *, true AS is_old FROM month_ago UNION ALL SELECT *, false FROM trained_users)
    """,
    gaps="""
        SELECT *, count(*) FILTER (is_old) OVER upto / nullif(count(*) FILTER (is_old) OVER whole, 0)
                - count(*) FILTER (NOT is_old) OVER upto / nullif(count(*) FILTER (NOT is_old) OVER whole, 0) AS gap
        FROM observed WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY v)
    """,
)

SERVED_SLATE_METRICS = build_statement(
    """
    SELECT batch_id, count(*) AS n_slates, count(n) AS n_eval_users, round(avg(len(found) / 10), 6) AS "precision",
           round(avg(len(found) / n), 6) AS recall,
           round(avg(coalesce(list_sum([list_position(found, r) / r FOR r IN found]), 0) / m), 6) AS "map",
           round(avg(coalesce(list_sum([1 / log2(r + 1) FOR r IN found]), 0)
                     / list_sum([1 / log2(r + 2) FOR r IN range(m)])), 6) AS ndcg
    FROM lists LEFT JOIN followed USING (batch_id, user_id) GROUP BY batch_id
    """,
    followed=f"""
        SELECT batch_id, user_id, len(done) AS n, least(len(done), 10) AS m,
               [r FOR r IN range(1, 11) IF list_contains(done, items[r])] AS found
        FROM (SELECT batch_id, user_id, items, list(DISTINCT item_id) AS done
              FROM lists JOIN clean USING (user_id)
              WHERE event_us >= slate_us AND event_us < slate_us + {_WEEK_US} GROUP BY ALL)
    """,
)

FEEDBACK_LOOP_SHARE = build_statement(
    """
    SELECT CAST(make_timestamp(event_us) AS DATE) AS event_day, count(*) AS n_interactions,
           count(same_item) AS n_exposed, count(*) FILTER (same_item) AS n_prompted,
           n_prompted / n_exposed AS prompted_share
    FROM marked GROUP BY event_day HAVING n_exposed > 0
    """,
    marked=f"""
        SELECT event_us,
               (SELECT bool_or(s.item_id = c.item_id) FROM served_slates s
                WHERE s.user_id = c.user_id AND event_us - epoch_us(generated_at) BETWEEN 0 AND {_WEEK_US} - 1)
                   AS same_item
        FROM clean c
    """,
)

POPULARITY_BIAS_CHECK = build_statement("""
    SELECT batch_id, count(DISTINCT user_id) AS n_users, count(*) AS n_entries, avg(in_head) AS head_share,
           avg(coalesce(popularity, 0)) AS mean_popularity,
           count(DISTINCT user_id) FILTER (own_share > 0.5) AS n_head_heavy_users
    FROM (SELECT batch_id, user_id, popularity, IF(popularity_rank <= 20, 1, 0) AS in_head,
                 avg(in_head) OVER (PARTITION BY batch_id, user_id) AS own_share
          FROM entries LEFT JOIN popular USING (item_id))
    GROUP BY batch_id
""")

SLATE_STALENESS = build_statement(
    f"""
    SELECT batch_id, user_id, CAST(len(items) AS INT) AS n_items, previous_batch_id,
           IF(earlier IS NULL, NULL, CAST(len(list_intersect(items, earlier)) AS INT)) AS n_repeated,
           first(batch_id) OVER streak AS unchanged_since,
           slate_us - first(slate_us) OVER streak >= {2 * _WEEK_US} AS stale
    FROM (SELECT *, count(*) FILTER (items IS DISTINCT FROM earlier) OVER (PARTITION BY user_id ORDER BY batch_id)
                        AS n_changes
          FROM compared)
    WINDOW streak AS (PARTITION BY user_id, n_changes ORDER BY batch_id)
    """,
    compared="""
        SELECT *, lag(batch_id) OVER mine AS previous_batch_id, lag(items) OVER mine AS earlier
        FROM lists WINDOW mine AS (PARTITION BY user_id ORDER BY batch_id)
    """,
)

ALREADY_ENGAGED_AUDIT = build_statement("""
    SELECT batch_id, user_id, item_id, slate_rank, count(*) AS n_earlier, max(event_ts) AS last_event_ts,
           bool_or(landed_us < generated_us) AS was_known
    FROM entries JOIN clean USING (user_id, item_id) WHERE event_us < generated_us GROUP BY ALL
""")

SLATE_GUARDRAIL_REPORT = f"""
    SELECT batch_id, count(*) AS n_slates, count(*) FILTER (n_ranks > n_items) AS n_repeating,
           count(*) FILTER (n_eligible < n_items) AS n_ineligible, count(*) FILTER (n_capped < n_items) AS n_one_sided,
           count(*) FILTER (n_known > 0) AS n_already_engaged, count(*) FILTER (stale) AS n_stale,
           count(*) FILTER (n_barred > 0) AS n_suppressed,
           count(*) FILTER (least(n_eligible, n_capped) = n_ranks AND n_known + n_barred = 0 AND NOT stale)
               AS n_acceptable
    FROM ({SLATE_STALENESS})
    JOIN (SELECT batch_id, user_id, count_if(kind = 'rank') AS n_ranks, count_if(kind = 'eligible') AS n_eligible,
                 count_if(kind = 'capped') AS n_capped, count_if(kind = 'known') AS n_known,
                 count_if(kind = 'barred') AS n_barred
          FROM (SELECT batch_id, user_id, 'rank' AS kind FROM served_slates
                UNION ALL SELECT batch_id, user_id, 'barred' FROM served_slates
                          ANTI JOIN ({SUPPRESS_OPTED_OUT}) USING (batch_id, user_id, slate_rank)
                UNION ALL SELECT batch_id, user_id, 'eligible' FROM ({DROP_INELIGIBLE_PROGRAMS})
                UNION ALL SELECT batch_id, user_id, 'capped' FROM ({CATEGORY_CAPPED_SLATES})
                UNION ALL SELECT batch_id, user_id, 'known' FROM ({ALREADY_ENGAGED_AUDIT}) WHERE was_known)
          GROUP BY ALL) USING (batch_id, user_id)
    GROUP BY batch_id
"""

SLATE_FRESHNESS = build_statement("""
    SELECT CAST(make_timestamp(requested_us) AS DATE) AS request_day, count(*) AS n_requests,
           count(*) - count(age_hours) AS n_without_slate, count(*) FILTER (age_hours > 24) AS n_stale,
           max(age_hours) AS max_age_hours
    FROM (SELECT requested_us, (requested_us - max(slate_us)) / 3600000000 AS age_hours
          FROM requests r LEFT JOIN lists s ON s.user_id = r.user_id AND slate_us <= requested_us
          GROUP BY request_id, requested_us)
    GROUP BY ALL
""")

EXPOSURE_EQUITY = build_statement(
    """
    SELECT batch_id, category, count(*) AS n_programs, count(*) FILTER (n > 0) AS n_reached,
           CAST(sum(n) AS BIGINT) AS exposure, sum(gaps) / nullif(2 * count(*) * sum(n), 0) AS gini
    FROM (SELECT batch_id, category, a.item_id, a.n, sum(abs(a.n - b.n)) AS gaps
          FROM reach a JOIN reach b USING (batch_id, category) GROUP BY ALL)
    GROUP BY ALL
    """,
    reach="""
        SELECT batch_id, p.category, item_id, count(user_id) AS n
        FROM (FROM programs, (SELECT DISTINCT batch_id FROM served_slates)) p
        LEFT JOIN entries USING (batch_id, item_id) GROUP BY ALL
    """,
)

AB_TEST_LIFT = build_statement(
    """
    SELECT metric, count(c) AS n_control, count(t) AS n_treatment, avg(c) AS control_mean,
           avg(t) AS treatment_mean, avg(t) / nullif(avg(c), 0) - 1 AS lift,
           (avg(t) - avg(c)) / nullif(sqrt(var_samp(c) / count(c) + var_samp(t) / count(t)), 0) AS z_score
    FROM (VALUES ('click_rate'), ('registrations')) names(metric)
    LEFT JOIN (SELECT metric, IF(pilot_arm = 'control', v, NULL) AS c, IF(pilot_arm = 'treatment', v, NULL) AS t
               FROM (SELECT pilot_arm, 'click_rate' AS metric, n_clicks / nullif(n_shown, 0) AS v FROM members
                     UNION ALL SELECT pilot_arm, 'registrations', n_registrations FROM members)) USING (metric)
    GROUP BY metric
    """,
    members="""
        SELECT pilot_arm, count(*) FILTER (event_kind = 'click') AS n_clicks,
               count(*) FILTER (event_kind = 'impression') AS n_shown,
               count(*) FILTER (event_kind = 'registration') AS n_registrations
        FROM user_profiles LEFT JOIN feedback USING (user_id) GROUP BY user_id, pilot_arm
    """,
)

SESSION_KPIS = build_statement(
    """
    SELECT pilot_arm, count(DISTINCT user_id) AS n_users, count(*) AS n_sessions,
           avg(span) AS mean_session_seconds, avg(n) AS mean_session_events,
           count(DISTINCT user_id) FILTER (n_days > 1) / count(DISTINCT user_id) AS return_rate
    FROM (SELECT *, count(DISTINCT start_day) OVER (PARTITION BY user_id) AS n_days FROM visits)
    JOIN user_profiles USING (user_id) WHERE pilot_arm IS NOT NULL GROUP BY pilot_arm
    """,
    paused="""
        SELECT *, occurred_us - lag(occurred_us) OVER (PARTITION BY user_id ORDER BY occurred_us) AS pause_us
        FROM feedback
    """,
    visits="""
        SELECT user_id, count(*) AS n, (max(occurred_us) - min(occurred_us)) / 1000000 AS span,
               CAST(make_timestamp(min(occurred_us)) AS DATE) AS start_day
        FROM (SELECT *, count(*) FILTER (pause_us > 1800000000) OVER (PARTITION BY user_id ORDER BY occurred_us)
                            AS visit_no
              FROM paused)
        GROUP BY user_id, visit_no
    """,
)

PROPENSITY_WEIGHTED_CLICKS = build_statement(
    """
    SELECT item_id, count(*) FILTER (NOT is_click) AS n_impressions, count(*) FILTER (is_click) AS n_clicks,
           sum(IF(is_click, 1 / propensity, 0)) AS weighted_clicks,
           n_clicks / nullif(n_impressions, 0) AS click_rate,
           weighted_clicks / nullif(n_impressions, 0) AS corrected_rate
    FROM kept JOIN propensities USING (slate_rank) GROUP BY item_id
    """,
    kept="SELECT *, event_kind = 'click' AS is_click FROM feedback WHERE event_kind IN ('click', 'impression')",
    rates="""
        SELECT slate_rank, count(*) FILTER (is_click) / nullif(count(*) FILTER (NOT is_click), 0) AS rate
        FROM kept GROUP BY ALL
    """,
    propensities="""
        SELECT slate_rank,
               least(1, greatest(0.05, coalesce(rate / (SELECT nullif(rate, 0) FROM rates WHERE slate_rank = 1), 1)))
                   AS propensity
        FROM rates
    """,
)


def _catalogue_snapshot_sql(condition: str) -> str:
    """Build SQL for the catalogue snapshot after applying the changes that match ``condition``."""
    return f"""
        SELECT * EXCLUDE (change_id, changed_at, is_removal)
        FROM (FROM programs UNION ALL BY NAME FROM program_changes WHERE {condition})
        QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) = 1
            AND is_removal IS NOT TRUE
    """


RETRAIN_TRIGGERS = build_statement(
    """
    SELECT trigger_name, CAST(threshold AS DOUBLE) AS threshold, observed, (observed >= threshold) IS TRUE AS fired
    FROM (VALUES
        ('schedule', 7, (SELECT (1767225600 - ts) / 86400 FROM last_training)),
        ('catalogue_update', 0.1, (SELECT 1 - (SELECT count(*) FROM (FROM listed_then INTERSECT FROM listed_now))
                                              / nullif(count(DISTINCT item_id), 0)
                                   FROM (FROM listed_then UNION ALL FROM listed_now))),
        ('season_launch', 0.1, (SELECT avg(IF(epoch(valid_from) BETWEEN ts + 1 AND 1767225600, 1, 0))
                                FROM listed_now, last_training)),
        ('quality_drop', 0.2, (SELECT 1 - max(ndcg) FILTER (age <= 2) / nullif(avg(ndcg) FILTER (age > 2), 0)
                               FROM ripe)),
        ('rating_drift', 0.2, (SELECT sum((c - b) * ln(c / b)) FROM shares WHERE feature = 'rating')),
        ('category_drift', 0.2, (SELECT sum((c - b) * ln(c / b)) FROM shares WHERE feature = 'category'))
    ) findings(trigger_name, threshold, observed)
    """,
    last_training="""
        SELECT coalesce(max(ts), 0) AS ts
        FROM (SELECT floor(epoch(min(created_at))) AS ts FROM model_versions WHERE env = 'prod' GROUP BY model_version)
    """,
    listed_then=_catalogue_snapshot_sql(
        "changed_at < (SELECT to_timestamp(ts) FROM last_training)"
    ),
    listed_now=_catalogue_snapshot_sql("changed_at <= to_timestamp(1767225600)"),
    ripe=f"""
        SELECT ndcg, row_number() OVER (ORDER BY made DESC, batch_id DESC) AS age
        FROM ({SERVED_SLATE_METRICS})
        JOIN (SELECT batch_id, max(generated_at) AS made FROM served_slates GROUP BY ALL) USING (batch_id)
        WHERE ndcg IS NOT NULL AND made <= TIMESTAMPTZ '2025-12-25 00:00:00+00'
    """,
    shares="""
        SELECT feature, greatest(count_if(is_old) / sum(count_if(is_old)) OVER whole, 0.0001) AS b,
               greatest(count_if(NOT is_old) / sum(count_if(NOT is_old)) OVER whole, 0.0001) AS c
        FROM (SELECT event_ts < ts AS is_old, unnest(['rating', 'category']) AS feature,
                     unnest([CAST(rating AS VARCHAR), category]) AS bin
              FROM clean JOIN programs USING (item_id), last_training)
        GROUP BY feature, bin WINDOW whole AS (PARTITION BY feature)
        QUALIFY min(min(is_old)) OVER whole < max(max(is_old)) OVER whole
    """,
)

INCIDENT_LOG = f"""
    WITH batches AS (
        SELECT batch_id, batch_passed, made_us, CAST(make_timestamp(made_us) AS DATE) AS made_on,
               bool_or(NOT passed OR check_name = 'slate_completeness' AND n_observed > 0) AS warned
        FROM ({POST_SCORING_GATE})
        JOIN (SELECT batch_id, max(epoch_us(generated_at)) AS made_us FROM served_slates GROUP BY ALL) USING (batch_id)
        GROUP BY ALL
    ), watched AS (
        SELECT CAST(morning AS DATE) AS alarm_day, max(batch_id) AS live_batch_id,
               (epoch_us(morning + INTERVAL 1 DAY) - max_by(made_us, batch_id)) / 3600000000 AS age_hours
        FROM generate_series(TIMESTAMP '2025-11-17', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) mornings(morning)
        LEFT JOIN (FROM batches WHERE batch_passed) ON made_on <= morning GROUP BY morning
    ), raised(alarm_day, alarm, severity, observed) AS (
        SELECT alarm_day, 'freshness_breach', 1, age_hours FROM watched WHERE coalesce(age_hours > 24, true)
        UNION ALL SELECT dt, 'input_blocked', 2, count(*) FROM ({EXTRACT_QUALITY_GATE}) WHERE blocked GROUP BY 1
        UNION ALL SELECT made_on, 'scoring_blocked', 2, count(*) FROM batches WHERE NOT batch_passed GROUP BY 1
        UNION ALL SELECT made_on, 'quality_warning', 3, count(*) FROM batches WHERE batch_passed AND warned GROUP BY 1
        UNION ALL SELECT week_start, 'data_drift', 2, max(psi) FROM ({INTERACTION_DRIFT}) WHERE drifted GROUP BY 1
        UNION ALL SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE), 'service_degraded', 2, avg(server_error::INT)
                  FROM (SELECT DISTINCT * FROM slate_requests) GROUP BY 1 HAVING 20 * count_if(server_error) > count(*)
    )
    SELECT raised.*, live_batch_id FROM raised JOIN watched USING (alarm_day)
"""

INTERLEAVING_OUTCOME = """
    WITH listed AS (
        FROM interleaving_lists
        QUALIFY row_number() OVER (PARTITION BY trial_id, user_id, item_id ORDER BY slate_rank) = 1
    ), clicks AS (
        SELECT *, (team IN ('incumbent', 'challenger') AND served_at <= occurred_at) IS TRUE AS is_credited
        FROM (SELECT DISTINCT * FROM interleaving_feedback WHERE event_kind = 'click')
        LEFT JOIN listed USING (trial_id, user_id, item_id)
    ), duels AS (
        SELECT trial_id, count(DISTINCT item_id) FILTER (team = 'incumbent') AS i,
               count(DISTINCT item_id) FILTER (team = 'challenger') AS c
        FROM clicks WHERE is_credited GROUP BY trial_id, user_id
    )
    SELECT trial_id, n_users, coalesce(n_lost, 0) AS n_uncredited, coalesce(sum(i), 0)::BIGINT AS incumbent_credits,
           coalesce(sum(c), 0)::BIGINT AS challenger_credits, count(*) FILTER (i > c) AS incumbent_wins,
           count(*) FILTER (c > i) AS challenger_wins, count(*) FILTER (c = i) AS n_ties,
           (challenger_wins - incumbent_wins) / nullif(sqrt(challenger_wins + incumbent_wins), 0) AS z_score,
           CASE WHEN z_score >= 1.96 THEN 'challenger' WHEN z_score <= -1.96 THEN 'incumbent'
                ELSE 'undecided' END AS winner
    FROM (SELECT trial_id, count(DISTINCT user_id) AS n_users FROM listed GROUP BY ALL)
    LEFT JOIN (SELECT trial_id, count(*) AS n_lost FROM clicks WHERE NOT is_credited GROUP BY ALL) USING (trial_id)
    LEFT JOIN duels USING (trial_id) GROUP BY trial_id, n_users, n_lost
"""
