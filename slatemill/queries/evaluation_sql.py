"""DuckDB SQL equivalents of the baseline evaluation queries."""

from slatemill.queries.inputs_sql import build_statement

HOLDOUT_TRUTH = build_statement(
    "SELECT truth.*, n_interactions AS n_history FROM truth JOIN trained_users USING (user_id)"
)

USER_RANKING_METRICS = build_statement(
    "SELECT * EXCLUDE (model, k) FROM per_user WHERE model = 'popularity' AND k = 10"
)

_MEAN_METRICS_SQL = """
    SELECT model, k, count(*) AS n_eval_users, round(avg("precision"), 6) AS "precision",
           round(avg(recall), 6) AS recall, round(avg(average_precision), 6) AS "map",
           round(avg(ndcg), 6) AS ndcg
    FROM per_user GROUP BY ALL
"""
RANKING_METRICS_BY_K = build_statement(_MEAN_METRICS_SQL)

_COVERAGE_DIVERSITY_CTES = {
    "top_ten": "FROM baselines SEMI JOIN truth USING (user_id) WHERE slate_rank <= 10",
    "unlike": """
        SELECT model, user_id, avg(CAST(a.category <> b.category AS INT)) AS share
        FROM top_ten a JOIN top_ten b USING (model, user_id) WHERE a.slate_rank < b.slate_rank GROUP BY ALL
    """,
    "variety": """
        SELECT model, n_recommended, round(n_recommended / (SELECT count(*) FROM popular), 6) AS coverage,
               round(avg(coalesce(share, 0)), 6) AS diversity
        FROM per_user LEFT JOIN unlike USING (model, user_id)
        JOIN (SELECT model, count(DISTINCT item_id) AS n_recommended FROM top_ten GROUP BY ALL) USING (model)
        WHERE k = 10 GROUP BY model, n_recommended
    """,
}
COVERAGE_AND_DIVERSITY = build_statement("FROM variety", **_COVERAGE_DIVERSITY_CTES)

LOW_HISTORY_SLICE = build_statement("""
    SELECT model, cold_threshold, count(*) AS n_cold_users, round(avg("precision"), 6) AS cold_precision,
           round(avg(recall), 6) AS cold_recall, round(avg(ndcg), 6) AS cold_ndcg
    FROM (SELECT *, quantile_cont(n_interactions, 0.25) OVER (PARTITION BY model) AS cold_threshold
          FROM per_user JOIN trained_users USING (user_id) WHERE k = 10)
    WHERE n_interactions <= cold_threshold GROUP BY ALL
""")

EQUITY_SLICES = build_statement(
    """
    SELECT dimension, coalesce(slice_value, 'unknown') AS slice_value, count(*) AS n_users,
           avg("precision") AS "precision", avg(recall) AS recall, avg(s.ndcg) AS ndcg,
           avg(s.ndcg) / (SELECT nullif(avg(ndcg), 0) FROM described) AS ndcg_ratio
    FROM (SELECT *, 'district' AS dimension, district AS slice_value FROM described
          UNION ALL SELECT *, 'age_band', age_band FROM described) s
    GROUP BY 1, 2
    """,
    described="FROM per_user LEFT JOIN user_profiles USING (user_id) WHERE model = 'popularity' AND k = 10",
)

REVIEW_PERSONAS = build_statement(
    """
    SELECT user_id, 'cold_start' AS persona, 0 AS n_pairs, 0 AS n_categories
    FROM user_profiles ANTI JOIN pairs USING (user_id)
    UNION SELECT user_id, 'power', n_pairs, n_categories FROM tastes WHERE n_pairs >= 50 AND n_categories >= 5
    UNION SELECT user_id, 'niche', n_pairs, n_categories FROM tastes WHERE n_pairs >= 5 AND n >= 0.9 * n_pairs
    UNION SELECT user_id, 'shift', n_pairs, n_categories FROM tastes
          WHERE n >= 3 AND since >= 1764547200 AND user_since < 1764547200
    """,
    tastes="""
        SELECT user_id, count(*) AS n, min(event_ts) AS since,
               CAST(sum(count(*)) OVER mine AS BIGINT) AS n_pairs, count(*) OVER mine AS n_categories,
               min(min(event_ts)) OVER mine AS user_since
        FROM pairs JOIN programs USING (item_id) GROUP BY user_id, category WINDOW mine AS (PARTITION BY user_id)
    """,
)

_BLEND_TRIALS = [
    build_statement(
        f"""
        SELECT CAST({alpha} AS DOUBLE) AS alpha, {days} AS half_life_days, ndcg, recall, coverage, diversity
        FROM ({_MEAN_METRICS_SQL}) JOIN variety USING (model) WHERE model = 'blend' AND k = 10
        """,
        weighted=f"""
            SELECT *, 1 + {alpha} * (0.5e0 * rating / max(rating) OVER ()
                      + 0.5 * pow(0.5, (max(event_ts) OVER () - event_ts) / 86400 / {days})) AS confidence
            FROM train
        """,
        baselines="""
            SELECT 'blend' AS model, user_id, item_id, category, slate_rank
            FROM (SELECT user_id, unnest(best) AS item_id, generate_subscripts(best, 1) AS slate_rank
                  FROM (SELECT user_id, min_by(item_id, (-blend, item_id), 10) AS best FROM unseen GROUP BY ALL))
            JOIN programs USING (item_id)
        """,
        **_COVERAGE_DIVERSITY_CTES,
    )
    for alpha in (0.5, 1, 4)
    for days in (30, 90, 180)
]
BLEND_PARAMETER_SWEEP = f"""
    SELECT *, ndcg >= 0.05 AND coverage >= 0.05
              AND row_number() OVER (PARTITION BY ndcg >= 0.05 AND coverage >= 0.05
                                     ORDER BY ndcg DESC, alpha, half_life_days) = 1 AS is_best
    FROM (({") UNION ALL (".join(_BLEND_TRIALS)}))
"""
