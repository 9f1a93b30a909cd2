"""SQL statements for the user-item pair, holdout split and catalogue queries."""

from slatemill.queries.inputs_sql import build_statement

STANDARDIZE_INTERACTIONS = build_statement("""
    SELECT user_id, item_id, rating, event_ts, to_timestamp(event_ts) AS event_date, interaction_count FROM pairs
""")

TEMPORAL_HOLDOUT_SPLIT = build_statement(
    "SELECT user_id, item_id, rating, event_ts, event_index, split FROM holdout"
)

MERGE_STANDARD_INCREMENTS = build_statement("""
    SELECT user_id, item_id, max(rating) AS rating, max(event_ts) AS event_ts, count(*) AS interaction_count,
           min(number) AS inserted_in, max(number) AS updated_in
    FROM (SELECT *, CASE WHEN landed_us < epoch_us(TIMESTAMP '2025-12-01') THEN 1
                         WHEN landed_us < epoch_us(TIMESTAMP '2025-12-31') THEN 2 ELSE 3 END AS number
          FROM clean)
    GROUP BY ALL
""")

UPSERT_CATALOGUE = """
    SELECT *, CAST(NULL AS BIGINT) AS last_change_id FROM programs ANTI JOIN program_changes USING (item_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, changed_at, is_removal), change_id AS last_change_id FROM program_changes
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) = 1
            AND NOT is_removal
"""

POINT_IN_TIME_CATALOGUE = build_statement("""
    SELECT user_id, r.item_id, rating, event_ts, change_id, is_removal IS NOT TRUE AS listed,
           CASE WHEN change_id IS NULL THEN p.category WHEN NOT is_removal THEN c.category END AS category,
           CASE WHEN change_id IS NULL THEN p.venue WHEN NOT is_removal THEN c.venue END AS venue,
           CASE WHEN change_id IS NULL THEN p.fee_cents WHEN NOT is_removal THEN c.fee_cents END AS fee_cents
    FROM (SELECT *, row_number() OVER () AS row_no FROM clean) r
    JOIN programs p ON p.item_id = r.item_id
    LEFT JOIN program_changes c ON c.item_id = r.item_id AND epoch_us(changed_at) <= event_us
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY changed_at DESC, change_id DESC) = 1
""")
