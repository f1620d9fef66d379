"""Reference DuckDB queries for the corpus operations that can be expressed in SQL."""

INFILLED_TEXTS_SQL = """
WITH hashed AS (
    SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n,
        [CAST('0x' || substr(sha256('1:' || doc_id), start, 8) AS BIGINT)
            FOR start IN [1, 9, 17, 25]] AS draws
    FROM documents
), decided AS (
    SELECT doc_id, text, n,
        least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
        CASE WHEN n = 0 OR regexp_matches(text, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
             WHEN draws[4] % 100 < 20 THEN 'spm'
             ELSE 'psm' END AS form
    FROM hashed
), marked AS (
    SELECT *, '<P>' || substr(text, 1, low) AS prefix, '<S>' || substr(text, high + 1) AS suffix,
        '<M>' || substr(text, low + 1, high - low) AS middle
    FROM decided
)
SELECT doc_id, n, form,
    CASE WHEN form != 'plain' THEN low END AS prefix_chars,
    CASE WHEN form != 'plain' THEN high - low END AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle
                     WHEN 'spm' THEN suffix || prefix || middle
                     ELSE text END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM marked
"""
