"""SQL statement for ``export_to_features``, the only end-to-end job that stops before matrix factorization."""

from slatemill.queries.ingestion_sql import (
    INPUT_QUALITY_GATE,
    LOAD_CATALOGUE_FILE,
    LOAD_INTERACTION_FILES,
)
from slatemill.queries.inputs_sql import build_statement

_INDEXED_MATRIX_SQL = build_statement("""
    SELECT user_id, item_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
           dense_rank() OVER (ORDER BY item_id) - 1 AS item_index, category, confidence
    FROM weighted
""")

EXPORT_TO_FEATURES = f"""
    WITH interactions AS (SELECT *, CAST(NULL AS TIMESTAMPTZ) AS landed_at FROM ({LOAD_INTERACTION_FILES})),
         programs AS ({LOAD_CATALOGUE_FILE})
    FROM ({_INDEXED_MATRIX_SQL}) WHERE (SELECT bool_and(passed) FROM ({INPUT_QUALITY_GATE}))
"""
