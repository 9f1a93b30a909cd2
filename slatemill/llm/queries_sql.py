"""Simple DuckDB reference implementations used to validate some of the corpus queries.

Intended for small tables only. The license scan query covers only the columns that don't depend on the matching method.
"""

BASE_LICENSE_NOTICES = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents
    ), notices AS (
        SELECT doc_id, place,
               CASE WHEN words[place + 1:place + 4] = ['under', 'the', 'mit', 'license'] THEN 'mit'
                    WHEN words[place + 1:place + 4] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
                    WHEN words[place + 1:place + 3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END AS label
        FROM (SELECT *, unnest(range(len(words))) AS place FROM split) WHERE label IS NOT NULL
    )
    SELECT doc_id, max(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
           max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM split LEFT JOIN notices USING (doc_id) GROUP BY doc_id
"""

REPEATED_WINDOWS_REMOVED = r"""
    WITH words AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
    ), windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 13 AS is_full
        FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    ), judged AS (
        SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_removed
        FROM (SELECT *, is_full AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat FROM windows)
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256,
           CAST(count(*) FILTER (is_removed AND follows_removed IS NOT TRUE) AS INT) AS n_repeats
    FROM documents
    LEFT JOIN (SELECT *, lag(is_removed) OVER (PARTITION BY doc_id ORDER BY place) AS follows_removed FROM judged)
    USING (doc_id) GROUP BY doc_id
"""

SHINGLE_COMPONENTS = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), sets AS (
        SELECT doc_id, list_distinct([array_to_string(words[i + 1:i + 4], ' ')
                                      FOR i IN range(greatest(len(words) - 3, 1))]) AS shingles
        FROM split WHERE len(words) > 0
    ), members AS (
        SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
    ), links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
        GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    ), reached AS (
        SELECT doc_id, doc_id AS one FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one)
    )
    SELECT doc_id, coalesce(max(len(shingles)), 0) AS n_shingles, min(one) AS component_id, doc_id = min(one) AS kept
    FROM reached LEFT JOIN sets USING (doc_id) GROUP BY doc_id
"""
