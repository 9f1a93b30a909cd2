"""Reference SQL for the quality gate, publishing and lineage queries."""

from slatemill.queries.inputs_sql import build_statement

_GATE_CTES = {
    "tally": """
        SELECT batch_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
               count(DISTINCT user_id) FILTER (slate_size < 20) AS n_short,
               count(*) FILTER (item_name IS NULL) AS n_unknown,
               count(*) - count(DISTINCT (user_id, item_id)) AS n_repeats,
               string_split(max(model_path), '/')[-1] AS model_version
        FROM (SELECT *, count(*) OVER (PARTITION BY batch_id, user_id) AS slate_size FROM served_slates)
        LEFT JOIN programs USING (item_id) GROUP BY batch_id
    """,
    "verdicts": """
        SELECT *, n_users >= n_eligible AND n_unknown = 0 AND n_repeats = 0 AS batch_passed
        FROM tally, (SELECT count(pilot_arm) AS n_eligible FROM user_profiles),
             (SELECT greatest(count(*), 1) AS n_programs FROM programs)
    """,
}

POST_SCORING_GATE = build_statement(
    """
    SELECT batch_id, checks.*, batch_passed
    FROM verdicts, LATERAL (VALUES
        ('slate_completeness', 'WARN', n_short, true),
        ('scoring_completeness', 'BLOCK', n_users, n_users >= n_eligible),
        ('recommendation_reference_integrity', 'BLOCK', n_unknown, n_unknown = 0),
        ('no_duplicate_items_in_slate', 'BLOCK', n_repeats, n_repeats = 0),
        ('catalogue_coverage_floor', 'WARN', n_items, 20 * n_items >= n_programs)
    ) checks(check_name, severity, n_observed, passed)
    """,
    **_GATE_CTES,
)

PUBLISH_BATCHES = build_statement(
    """
    SELECT batch_id, model_version, batch_passed AS published, IF(batch_passed, n_users, 0) AS n_users_scored,
           IF(batch_passed, n_rows, 0) AS n_recommendation_rows,
           batch_id IS NOT DISTINCT FROM (SELECT max(batch_id) FROM verdicts WHERE batch_passed) AS is_latest
    FROM verdicts
    """,
    **_GATE_CTES,
)

_LINEAGE_SQL = """
    SELECT b.*, entry_no IS NOT NULL AS registered, git_sha, data_fingerprint, approval,
           model_config.n_factors AS n_factors, ndcg
    FROM (SELECT batch_id, model_path, string_split(model_path, '/')[-1] AS model_version,
                 count(DISTINCT user_id) AS n_users, count(*) AS n_rows, min(generated_at) AS first_generated_at
          FROM (SELECT DISTINCT * FROM served_slates) GROUP BY ALL) b
    LEFT JOIN versions USING (model_version)
"""
BATCH_LINEAGE = build_statement(_LINEAGE_SQL)

ROLLBACK_REPUBLISH = build_statement(
    """
    SELECT user_id, slate_rank, item_id, score, category, model_path, batch_id, generated_at, withdrawn_batch_id
    FROM served_slates JOIN restored USING (batch_id)
    """,
    **_GATE_CTES,
    restored=f"""
        SELECT max(batch_id) AS batch_id, withdrawn_batch_id
        FROM verdicts, (SELECT max(batch_id) AS withdrawn_batch_id FROM verdicts)
        WHERE batch_passed AND batch_id < withdrawn_batch_id
          AND batch_id NOT IN (SELECT batch_id FROM ({_LINEAGE_SQL}) WHERE approval IS DISTINCT FROM 'approved')
        GROUP BY withdrawn_batch_id
    """,
)

PROMOTION_GATE = build_statement(
    """
    SELECT model_version, env, ndcg, coalesce(ndcg >= 0.05, false) AS meets_floor, incumbent_version,
           incumbent_ndcg,
           CASE WHEN ndcg IS NULL THEN 'no_metric' WHEN ndcg < 0.05 THEN 'below_floor'
                WHEN ndcg < incumbent_ndcg THEN 'below_incumbent'
                WHEN approval IS DISTINCT FROM 'approved' THEN 'not_approved' ELSE 'promoted' END AS decision,
           entry_no = (SELECT max(entry_no) FROM versions) AS is_latest
    FROM queue JOIN holders USING (env, turn)
    """,
    queue="SELECT *, row_number() OVER (PARTITION BY env ORDER BY entry_no) AS turn FROM versions",
    holders="""
        WITH RECURSIVE walk(env, turn, incumbent_version, incumbent_ndcg) AS (
            SELECT DISTINCT env, CAST(1 AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE) FROM queue
            UNION ALL
            SELECT env, turn + 1, IF(wins, model_version, incumbent_version), IF(wins, ndcg, incumbent_ndcg)
            FROM (SELECT *, approval = 'approved' AND ndcg >= greatest(0.05, incumbent_ndcg) AS wins
                  FROM walk JOIN queue USING (env, turn))
        )
        FROM walk
    """,
)
