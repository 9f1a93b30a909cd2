"""SQL statements that build slates without latent factors and apply business rules to slates."""

from slatemill.queries.inputs_sql import build_statement

_SLATE_COLUMNS = "user_id, slate_rank, item_id, round(score, 6) AS score, category"
_RANK_BY_SCORE_EXPR = "CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INT) AS slate_rank"
_RENUMBERED_RANK_EXPR = "CAST(row_number() OVER (PARTITION BY batch_id, user_id ORDER BY e.slate_rank) AS INT)"

USER_ROUTING = build_statement("""
    SELECT user_id, coalesce(n_interactions, 0) AS n_history, n_history > 0 AS known_user,
           CASE WHEN n_history >= 3 THEN 'collaborative' WHEN n_history > 0 THEN 'cold_start_blend'
                ELSE 'cold_start_popularity' END AS strategy,
           preferred_category,
           user_id NOT IN (SELECT user_id FROM suppressions
                           WHERE epoch_us(starts_at) <= 1767225600000000
                             AND coalesce(epoch_us(ends_at) > 1767225600000000, true)) AS eligible
    FROM trained_users FULL JOIN user_profiles USING (user_id)
""")

POPULARITY_SLATES = build_statement(
    f"SELECT {_SLATE_COLUMNS} FROM baselines WHERE model = 'popularity' AND slate_rank <= 20"
)

COLD_START_SLATES = build_statement(
    f"SELECT {_SLATE_COLUMNS} FROM baselines WHERE model = 'blend' AND slate_rank <= 20 AND n_interactions < 3"
)

STATED_PREFERENCE_SLATES = build_statement(
    f"SELECT {_SLATE_COLUMNS}, personalised FROM (SELECT *, {_RANK_BY_SCORE_EXPR} FROM scored) WHERE slate_rank <= 20",
    offers="""
        SELECT user_id, item_id, category, popularity,
               list_contains([lower(trim(s, ' ')) FOR s IN stated_categories], lower(trim(category, ' ')))
                   IS TRUE AS is_match
        FROM (FROM user_profiles ANTI JOIN train USING (user_id)), popular
    """,
    scored="""
        SELECT *, bool_or(is_match) OVER (PARTITION BY user_id) AS personalised,
               IF(personalised, 0.5 * popularity + IF(is_match, 0.5, 0), popularity) AS score
        FROM offers
    """,
)

_IS_ACTIVE_EXPR = "starts_at <= to_timestamp(1767225600) AND coalesce(ends_at > to_timestamp(1767225600), true)"
CURATED_FALLBACK_SLATES = build_statement(
    f"""
    SELECT {_SLATE_COLUMNS}, strategy FROM (FROM user_profiles ANTI JOIN train USING (user_id)), curated
    WHERE slate_rank <= 20 AND user_id NOT IN (SELECT user_id FROM suppressions WHERE {_IS_ACTIVE_EXPR})
    """,
    picked=f"SELECT item_id, min(pick_rank) AS pick_rank FROM editorial_picks WHERE {_IS_ACTIVE_EXPR} GROUP BY ALL",
    curated="""
        SELECT item_id, programs.category, coalesce(popularity, 0) AS score,
               IF(pick_rank IS NULL, 'cold_start_popularity', 'editorial') AS strategy,
               CAST(row_number() OVER (ORDER BY pick_rank, IF(pick_rank IS NULL, popularity_rank, item_id)) AS INT)
                   AS slate_rank
        FROM programs LEFT JOIN picked USING (item_id) LEFT JOIN popular USING (item_id)
        WHERE coalesce(pick_rank, popularity_rank) IS NOT NULL AND banned IS NOT TRUE
          AND DATE '2026-01-01' BETWEEN coalesce(valid_from, DATE '-infinity') AND coalesce(valid_to, DATE 'infinity')
    """,
)

NEW_PROGRAM_SLATES = build_statement(
    f"""
    SELECT user_id, {_RANK_BY_SCORE_EXPR}, item_id, score, category, n_matches
    FROM scored WHERE n_matches > 0 QUALIFY slate_rank <= 20
    """,
    scored="""
        SELECT user_id, n.item_id, n.category,
               count(*) FILTER (n.category = p.category) + count(*) FILTER (n.venue = p.venue)
                   + count(*) FILTER (n.age_band = p.age_band) AS n_matches,
               n_matches / (3 * count(*)) AS score
        FROM train JOIN programs p USING (item_id), (FROM programs ANTI JOIN clean USING (item_id)) n
        GROUP BY user_id, n.item_id, n.category
    """,
)

CANDIDATE_RERANK_SLATES = build_statement(
    f"SELECT {_SLATE_COLUMNS}, candidate_rank FROM (SELECT *, {_RANK_BY_SCORE_EXPR} FROM scored) WHERE slate_rank <= 20",
    scored="""
        SELECT user_id, item_id, category, slate_rank AS candidate_rank,
               0.5 * popularity + 0.5 * (coalesce(n, 0) / n_interactions) AS score
        FROM baselines
        LEFT JOIN (SELECT user_id, category, count(*) AS n FROM train GROUP BY ALL) USING (user_id, category)
        WHERE model = 'popularity'
    """,
)

SUPPRESS_OPTED_OUT = """
    SELECT DISTINCT user_id, slate_rank, item_id, score, category, model_path, batch_id, generated_at
    FROM served_slates r
    WHERE NOT EXISTS (FROM suppressions s WHERE s.user_id = r.user_id AND starts_at <= generated_at
                                            AND coalesce(ends_at > generated_at, true))
"""

DROP_INELIGIBLE_PROGRAMS = build_statement(f"""
    SELECT batch_id, user_id, {_RENUMBERED_RANK_EXPR} AS slate_rank, item_id, e.slate_rank AS served_rank, score
    FROM entries e JOIN programs USING (item_id)
    WHERE banned IS NOT TRUE
      AND CAST(make_timestamp(generated_us) AS DATE)
          BETWEEN coalesce(valid_from, DATE '-infinity') AND coalesce(valid_to, DATE 'infinity')
""")

CATEGORY_CAPPED_SLATES = build_statement(f"""
    SELECT batch_id, user_id, {_RENUMBERED_RANK_EXPR} AS slate_rank, item_id, score, category, e.slate_rank AS served_rank
    FROM (FROM entries
          QUALIFY row_number() OVER (PARTITION BY batch_id, user_id, category ORDER BY slate_rank) <= 3) e
""")
