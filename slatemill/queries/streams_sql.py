"""SQL queries for the expected contents of the streaming output tables once all input has been processed."""

from slatemill.queries.inputs_sql import build_statement

STREAM_VALIDATE_LANDING = build_statement("""
    SELECT source_system, dt, count(*) AS n_rows, count(*) FILTER (is_invalid) AS n_invalid,
           count(*) FILTER (NOT is_invalid AND copy_no > 1) AS n_duplicate,
           count(*) FILTER (NOT is_invalid AND copy_no = 1) AS n_clean
    FROM (SELECT *, no_id OR bad_rating OR bad_time OR orphan AS is_invalid,
                 row_number() OVER (PARTITION BY user_id, item_id, rating, event_ts
                                    ORDER BY landed_at, source_system) AS copy_no
          FROM flagged)
    GROUP BY ALL
""")

STREAM_POPULARITY = build_statement("""
    SELECT *, confidence_sum / max(confidence_sum) OVER () AS popularity
    FROM (SELECT item_id, count(*) AS n_users,
                 sum(1 + rating / 10 + 0.5 * pow(0.5, greatest(1767225600 - event_ts, 0) / 86400 / 90))
                     AS confidence_sum
          FROM pairs GROUP BY ALL)
""")

STREAM_USER_FEATURES = build_statement(
    "SELECT user_id, n_interactions, avg_rating, last_ts, category_breadth, preferred_category FROM trained_users",
    train="SELECT holdout.*, category FROM holdout JOIN programs USING (item_id)",
)

STREAM_SLATE_LOOKUP = build_statement(
    """
    SELECT request_id, CAST(generate_subscripts(answer, 1) AS INT) AS slate_rank, user_id, unnest(answer) AS item_id,
           IF(batch_id IS NULL, 'cold_start_popularity', 'published') AS strategy, batch_id
    FROM answered
    """,
    answered="""
        SELECT request_id, r.user_id, batch_id,
               list_slice(coalesce(items, (SELECT list(item_id ORDER BY popularity_rank) FROM popular)),
                          1, coalesce(k, 10)) AS answer
        FROM requests r LEFT JOIN lists s ON s.user_id = r.user_id AND slate_us <= requested_us
        WHERE r.user_id IS NOT NULL AND coalesce(k, 10) BETWEEN 1 AND 50
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY batch_id DESC) = 1
    """,
)

STREAM_SERVICE_HEALTH = build_statement("""
    SELECT date_trunc('hour', make_timestamp(requested_us)) AT TIME ZONE 'UTC' AS hour_start,
           count(*) AS n_requests, count(*) FILTER (server_error) AS n_errors,
           count(*) FILTER (user_id IS NULL OR k NOT BETWEEN 1 AND 50) AS n_invalid,
           avg(CAST(server_error AS INT)) AS error_rate, avg(latency_ms) AS mean_latency_ms,
           max(latency_ms) AS max_latency_ms
    FROM requests GROUP BY hour_start
""")

STREAM_CLICK_ATTRIBUTION = build_statement(
    """
    SELECT c.event_id, c.user_id, c.item_id, c.batch_id, i.event_id AS impression_id,
           (c.occurred_us - i.occurred_us) / 1000000 AS delay_seconds
    FROM trusted c
    LEFT JOIN (FROM trusted WHERE event_kind = 'impression') i
           ON i.user_id = c.user_id AND i.item_id = c.item_id AND i.batch_id = c.batch_id
          AND i.occurred_us BETWEEN c.occurred_us - 1800000000 AND c.occurred_us
    WHERE c.event_kind = 'click'
    QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY i.occurred_us DESC, i.event_id DESC) = 1
    """,
    trusted="""
        FROM feedback WHERE user_id IS NOT NULL AND epoch_us(received_at) - occurred_us BETWEEN 0 AND 86400000000
    """,
)
