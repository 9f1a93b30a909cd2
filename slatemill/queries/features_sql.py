"""DuckDB SQL equivalents of the feature queries."""

from slatemill.queries.inputs_sql import SHARED_CTES, landed_before, build_statement

CONFIDENCE_MATRIX = build_statement(
    "SELECT user_id, item_id, recency_weight, confidence FROM weighted"
)

WINDOWED_CONFIDENCE_MATRIX = build_statement(
    "SELECT user_id, item_id, rating, event_ts, interaction_count, confidence FROM weighted",
    clean=f"{SHARED_CTES['clean']} HAVING event_ts >= 1751673600",
)

DENSE_ID_MAPS = build_statement("""
    SELECT *, row_number() OVER (PARTITION BY entity ORDER BY entity_id) - 1 AS dense_index
    FROM (SELECT 'user' AS entity, user_id AS entity_id FROM train UNION SELECT 'item', item_id FROM train)
""")

ITEM_CONTENT_VECTORS = build_statement("""
    SELECT item_id, category, CAST(count(*) FILTER (word < category) AS INT) AS category_index,
           list(CAST(word = category AS DOUBLE) ORDER BY word) AS content
    FROM (SELECT DISTINCT item_id, category FROM train), (SELECT DISTINCT category AS word FROM programs)
    GROUP BY item_id, category
""")

USER_FEATURES = build_statement("""
    SELECT * EXCLUDE (preferred_category), pow(0.5, days_since_last / 90) AS recency_weight, preferred_category
    FROM trained_users
""")

ITEM_FEATURES = build_statement("""
    SELECT item_id, item_name, p.category, count(DISTINCT user_id) AS popularity,
           count(user_id) AS n_interactions, coalesce(avg(rating), 0) AS avg_rating, count(user_id) < 2 AS is_cold
    FROM programs p LEFT JOIN train USING (item_id) GROUP BY ALL
""")

POPULARITY_SCORES = build_statement(
    "SELECT item_id, confidence_sum, popularity, popularity_rank FROM popular"
)

BUILD_FEATURE_ZONE = build_statement("""
    SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items, count(*) AS n_entries,
           sum(confidence) AS confidence_sum, max(event_ts) AS reference_ts, max(rating) AS max_rating,
           (SELECT coalesce(list(DISTINCT category ORDER BY category), []) FROM programs) AS categories,
           count(DISTINCT user_id) AS n_user_feature_rows, (SELECT count(*) FROM programs) AS n_item_feature_rows
    FROM weighted
""")

POINT_IN_TIME_USER_FEATURES = build_statement("""
    SELECT request_id, r.user_id, count(item_id) AS n_events, count(DISTINCT item_id) AS n_unique_items,
           count(DISTINCT category) AS category_breadth, avg(rating) AS avg_rating, max(event_ts) AS last_ts
    FROM requests r
    LEFT JOIN (FROM clean JOIN programs USING (item_id)) c
           ON c.user_id = r.user_id AND event_us <= requested_us AND landed_us <= requested_us
    WHERE r.user_id IS NOT NULL GROUP BY ALL
""")

REFRESH_FEATURE_STORES = build_statement(
    """
    SELECT user_id, n.n_interactions, n.avg_rating, n.last_ts, n.category_breadth, n.preferred_category,
           CASE WHEN o.last_ts IS NULL THEN 'new'
                WHEN (o.n_interactions, o.avg_rating, o.last_ts, o.category_breadth, o.preferred_category)
                   = (n.n_interactions, n.avg_rating, n.last_ts, n.category_breadth, n.preferred_category)
                THEN 'unchanged' ELSE 'changed' END AS change_kind
    FROM trained_users n LEFT JOIN last_night o USING (user_id)
    """,
    last_night=build_statement(
        "FROM trained_users", flagged=landed_before("2025-12-31")
    ),
)
