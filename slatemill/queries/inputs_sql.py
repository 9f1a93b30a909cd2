"""Common table expressions (CTEs) shared by the reference SQL queries, assuming the default settings.

The statements run on DuckDB, with each input table registered under its name. They favour readability over
performance because they are used to verify the Spark implementation.
"""

import re

# Listed in dependency order: each CTE may reference the ones before it.
SHARED_CTES = {
    "flagged": """
        SELECT *, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS dt,
               user_id IS NULL OR item_id IS NULL AS no_id,
               NOT coalesce(rating BETWEEN 1 AND 5, false) AS bad_rating,
               NOT coalesce(event_ts BETWEEN 1 AND 1767312000, false) AS bad_time,
               NOT coalesce(item_id IN (SELECT item_id FROM programs), false) AS orphan
        FROM interactions
    """,
    "clean": """
        SELECT user_id, item_id, CAST(floor(flagged.rating) AS BIGINT) AS rating, event_ts,
               event_ts * 1000000 AS event_us, min(epoch_us(landed_at)) AS landed_us
        FROM flagged WHERE NOT (no_id OR bad_rating OR bad_time OR orphan)
        GROUP BY user_id, item_id, flagged.rating, event_ts
    """,
    "pairs": """
        SELECT user_id, item_id, max(rating) AS rating, max(event_ts) AS event_ts, count(*) AS interaction_count
        FROM clean GROUP BY ALL
    """,
    "holdout": """
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ts, item_id) - 1 AS event_index,
               count(*) OVER (PARTITION BY user_id) AS n_pairs,
               IF(n_pairs >= 3 AND event_index >= 4 * n_pairs // 5, 'test', 'train') AS split
        FROM pairs
    """,
    "train": "SELECT holdout.*, category FROM holdout JOIN programs USING (item_id) WHERE split = 'train'",
    "weighted": """
        SELECT *, pow(0.5, (max(event_ts) OVER () - event_ts) / 86400 / 90) AS recency_weight,
               1 + (0.5e0 * rating / max(rating) OVER () + 0.5 * recency_weight) AS confidence
        FROM train
    """,
    "popular": """
        SELECT *, confidence_sum / max(confidence_sum) OVER () AS popularity,
               CAST(row_number() OVER (ORDER BY confidence_sum DESC, item_id) AS INT) AS popularity_rank
        FROM (SELECT item_id, category, fsum(confidence ORDER BY confidence) AS confidence_sum
              FROM weighted GROUP BY ALL)
    """,
    "trained_users": """
        SELECT user_id, count(*) AS n_interactions, count(DISTINCT item_id) AS n_unique_items,
               avg(rating) AS avg_rating, max(event_ts) AS last_ts, count(DISTINCT category) AS category_breadth,
               ((SELECT max(event_ts) FROM train) - max(event_ts)) / 86400 AS days_since_last,
               first(category ORDER BY n_alike DESC, event_index) AS preferred_category
        FROM (SELECT *, count(*) OVER (PARTITION BY user_id, category) AS n_alike FROM train)
        GROUP BY user_id
    """,
    "unseen": """
        SELECT u.user_id, n_interactions, item_id, category, popularity,
               0.5 * popularity + IF(category = preferred_category
                                     AND (SELECT count(DISTINCT category) FROM popular) > 1, 0.5, 0) AS blend
        FROM trained_users u, popular p
        WHERE NOT EXISTS (FROM train t WHERE t.user_id = u.user_id AND t.item_id = p.item_id)
    """,
    "baselines": """
        SELECT *, CAST(row_number() OVER (PARTITION BY model, user_id ORDER BY score DESC, item_id) AS INT)
                  AS slate_rank
        FROM (SELECT *, 'popularity' AS model, popularity AS score FROM unseen
              UNION ALL SELECT *, 'blend', blend FROM unseen)
        QUALIFY slate_rank <= 100
    """,
    "truth": """
        SELECT user_id, item_id FROM holdout WHERE split = 'test' AND item_id IN (SELECT item_id FROM train)
    """,
    "hits": """
        SELECT model, user_id, slate_rank,
               row_number() OVER (PARTITION BY model, user_id ORDER BY slate_rank) AS hits_so_far
        FROM baselines SEMI JOIN truth USING (user_id, item_id)
    """,
    "per_user": """
        SELECT m.model, k, u.user_id, n_truth, count(slate_rank) AS n_hits,
               count(slate_rank) / k AS "precision", count(slate_rank) / n_truth AS recall,
               coalesce(sum(hits_so_far / slate_rank), 0) / least(n_truth, k) AS average_precision,
               coalesce(sum(1 / log2(slate_rank + 1)), 0)
                   / list_sum([1 / log2(r + 2) FOR r IN range(least(n_truth, k))]) AS ndcg
        FROM (SELECT user_id, count(*) AS n_truth FROM truth GROUP BY ALL) u
        CROSS JOIN (VALUES ('popularity'), ('blend')) m(model) CROSS JOIN (VALUES (5), (10), (20)) lengths(k)
        LEFT JOIN hits h ON h.user_id = u.user_id AND h.model = m.model AND slate_rank <= k
        GROUP BY m.model, k, u.user_id, n_truth
    """,
    "entries": """
        SELECT *, epoch_us(generated_at) AS generated_us,
               min(epoch_us(generated_at)) OVER (PARTITION BY batch_id, user_id, item_id) AS entry_us,
               min(epoch_us(generated_at)) OVER (PARTITION BY batch_id, user_id) AS slate_us
        FROM served_slates
        QUALIFY row_number() OVER (PARTITION BY batch_id, user_id, item_id ORDER BY slate_rank) = 1
    """,
    "lists": """
        SELECT batch_id, user_id, slate_us, list(item_id ORDER BY slate_rank) AS items FROM entries GROUP BY ALL
    """,
    "requests": "SELECT DISTINCT *, epoch_us(requested_at) AS requested_us FROM slate_requests",
    "feedback": "SELECT DISTINCT *, epoch_us(occurred_at) AS occurred_us FROM slate_feedback",
    "versions": """
        SELECT *, IF(isnan(metrics.ndcg_at_k), NULL, metrics.ndcg_at_k) AS ndcg FROM model_versions
        QUALIFY entry_no = max(entry_no) OVER (PARTITION BY model_version)
    """,
}


def build_statement(query: str, **steps: str) -> str:
    """Prefix ``query`` with the CTEs it depends on. ``steps`` adds new CTEs or overrides shared ones."""
    required_ctes: list[str] = []
    for name, body in reversed({**SHARED_CTES, **steps}.items()):
        if re.search(rf"\b{name}\b", " ".join([query, *required_ctes])):
            required_ctes.insert(0, f"{name} AS ({body})")
    return f"WITH {', '.join(required_ctes)} {query}" if required_ctes else query


def landed_before(cutoff_date: str) -> str:
    """Return the ``flagged`` CTE filtered to interactions that landed before ``cutoff_date`` (ISO format)."""
    return f"{SHARED_CTES['flagged']} WHERE landed_at < TIMESTAMPTZ '{cutoff_date} 00:00:00+00'"
