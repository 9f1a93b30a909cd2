"""Reference SQL for the only model query that does not depend on fitted latent factors."""

from slatemill.queries.inputs_sql import build_statement

CO_ENGAGEMENT_REASONS = build_statement(
    """
    SELECT batch_id, user_id, item_id, because_item_id, n_shared, similarity
    FROM entries LEFT JOIN closest USING (batch_id, user_id, item_id)
    """,
    audiences="SELECT user_id, item_id, count(*) OVER (PARTITION BY item_id) AS size FROM train",
    alike="""
        SELECT a.item_id, b.item_id AS because_item_id, count(*) AS n_shared,
               round(count(*) / sqrt(a.size * b.size), 6) AS similarity
        FROM audiences a JOIN audiences b USING (user_id) WHERE a.item_id <> b.item_id
        GROUP BY a.item_id, b.item_id, a.size, b.size
    """,
    earlier="""
        SELECT DISTINCT batch_id, user_id, e.item_id, t.item_id AS because_item_id
        FROM entries e JOIN train t USING (user_id) WHERE t.event_ts * 1000000 < entry_us
    """,
    closest="""
        FROM earlier JOIN alike USING (item_id, because_item_id)
        QUALIFY row_number() OVER (PARTITION BY batch_id, user_id, item_id
                                   ORDER BY similarity DESC, because_item_id) = 1
    """,
)
