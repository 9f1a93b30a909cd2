"""Reference SQL for the ingestion queries."""

from slatemill.queries.inputs_sql import build_statement
from slatemill.sources.exports import FLAG_CATEGORIES

LAND_RAW_PARTITIONS = build_statement("""
    SELECT source_system, dt, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
           min(event_ts) AS min_event_ts, max(event_ts) AS max_event_ts
    FROM flagged GROUP BY ALL
""")

LOAD_INTERACTION_FILES = r"""
    SELECT file_name,
           TRY_CAST(regexp_extract(f[1], '^ *(-?[0-9]{1,18}) *$', 1) AS BIGINT) AS user_id,
           TRY_CAST(regexp_extract(f[2], '^ *(-?[0-9]{1,18}) *$', 1) AS BIGINT) AS item_id,
           TRY_CAST(regexp_extract(f[3], '^ *(-?[0-9]{1,18}(\.[0-9]+)?) *$', 1) AS DOUBLE) AS rating,
           TRY_CAST(regexp_extract(f[4], '^ *(-?[0-9]{1,18}) *$', 1) AS BIGINT) AS event_ts
    FROM (SELECT file_name, line, string_split(line, chr(9)) AS f
          FROM (SELECT file_name, unnest(regexp_split_to_array(raw_line, '[\r\n]')) AS line
                FROM interaction_lines))
    WHERE trim(line, ' ') <> '' AND len(f) <= 4
"""

LOAD_CATALOGUE_FILE = build_statement(
    f"""
    SELECT CAST(f[1] AS BIGINT) AS item_id, nullif(f[2], '') AS item_name,
           coalesce({list(FLAG_CATEGORIES)}[list_position(f[6:24], '1')], 'unknown') AS category
    FROM unquoted WHERE regexp_full_match(f[1], '[0-9]{{1,18}}')
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_id DESC, part DESC) = 1
    """,
    cut="""
        SELECT line_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS part
        FROM (SELECT line_id, regexp_split_to_array(raw_line, '[\\r\\n]') AS parts FROM catalogue_lines)
    """,
    unquoted="""
        SELECT *, [IF(regexp_full_match(x, '"([^"]|"")*"'), replace(x[2:-2], '""', '"'), x)
                   FOR x IN regexp_extract_all(line || '|', '("(?:[^"]|"")*"|[^|]*)[|]', 1)] AS f
        FROM cut
    """,
)

PROFILE_INTERACTIONS = build_statement(
    """
    SELECT (SELECT count(*) FROM by_user) AS n_users, (SELECT count(*) FROM by_item) AS n_items,
           count(user_id) AS n_interactions,
           coalesce(round(count(user_id) / nullif((SELECT count(*) FROM by_user, by_item), 0), 6), 0)
               AS matrix_density,
           (SELECT quantile_cont(n, 0.5) FROM by_user) AS median_per_user,
           (SELECT quantile_cont(n, 0.5) FROM by_item) AS median_per_item,
           (SELECT quantile_cont(n, 0.95) FROM by_item) AS p95_per_item,
           (SELECT count(DISTINCT category) FROM programs) AS catalogue_categories,
           (SELECT count(*) FROM by_user WHERE n <= 2) AS cold_start_users
    FROM interactions
    """,
    by_user="SELECT count(item_id) AS n FROM interactions WHERE user_id IS NOT NULL GROUP BY user_id",
    by_item="""
        SELECT count(*) AS n FROM interactions WHERE user_id IS NOT NULL AND item_id IS NOT NULL
        GROUP BY item_id
    """,
)

INPUT_QUALITY_GATE = build_statement(
    """
    SELECT check_name, severity, severity = 'WARN' OR n_violations / greatest(n_total, 1) <= allowed AS passed,
           CAST(n_violations AS BIGINT) AS n_violations, CAST(n_total AS BIGINT) AS n_total,
           IF(n_total = 0, 0, round(n_violations / n_total, 6)) AS violation_fraction,
           (SELECT count(*) FROM clean) AS rows_out
    FROM tally, LATERAL (VALUES
        ('schema_validation', 'BLOCK', 0, 4, 0),
        ('minimum_volume', 'BLOCK', greatest(1000 - n, 0), n, 0),
        ('missing_identifiers', 'BLOCK', n_no_id, n, 0.01),
        ('invalid_interaction_values', 'BLOCK', n_bad_rating, n, 0.02),
        ('invalid_timestamps', 'WARN', n_bad_time, n, 0),
        ('reference_integrity', 'BLOCK', n_orphan, n, 0.05),
        ('duplicate_records', 'WARN', n - n_distinct, n, 0)
    ) checks(check_name, severity, n_violations, n_total, allowed)
    """,
    tally="""
        SELECT count(*) AS n, count(*) FILTER (no_id) AS n_no_id, count(*) FILTER (bad_rating) AS n_bad_rating,
               count(*) FILTER (bad_time) AS n_bad_time, count(*) FILTER (orphan) AS n_orphan,
               count(DISTINCT (user_id, item_id, rating, event_ts)) AS n_distinct
        FROM flagged
    """,
)

CLEAN_INTERACTIONS = build_statement(
    "SELECT user_id, item_id, rating, event_ts FROM clean"
)

QUARANTINE_INTERACTIONS = build_statement("""
    SELECT user_id, item_id, rating, event_ts,
           [r FOR r IN [IF(no_id, 'missing_identifiers', NULL), IF(bad_rating, 'invalid_interaction_values', NULL),
                        IF(bad_time, 'invalid_timestamps', NULL), IF(orphan, 'reference_integrity', NULL),
                        IF(n > 1, 'duplicate_records', NULL)] IF r IS NOT NULL] AS reasons,
           n - IF(no_id OR bad_rating OR bad_time OR orphan, 0, 1) AS n_dropped
    FROM (SELECT * EXCLUDE (source_system, landed_at, dt), count(*) AS n FROM flagged GROUP BY ALL)
    WHERE n_dropped > 0
""")

EXTRACT_QUALITY_GATE = build_statement("""
    SELECT source_system, dt, count(*) AS n_rows, count(*) FILTER (no_id) AS n_missing_ids,
           count(*) FILTER (bad_rating) AS n_bad_ratings, count(*) FILTER (bad_time) AS n_bad_timestamps,
           count(*) FILTER (orphan) AS n_orphans,
           count(*) - count(DISTINCT (user_id, item_id, rating, event_ts)) AS n_duplicates,
           100 * n_missing_ids > n_rows OR 50 * n_bad_ratings > n_rows OR 20 * n_orphans > n_rows AS blocked
    FROM flagged GROUP BY source_system, dt
""")
