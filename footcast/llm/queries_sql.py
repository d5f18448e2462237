"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

REPEATED_SPAN_REMOVAL = f"""
WITH texts AS (SELECT DISTINCT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM places
),
repeats AS (
    SELECT *, len(run) = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS is_repeat FROM runs
),
judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes FROM repeats
),
totals AS (
    SELECT doc_id, count(*) AS n_words, count(*) FILTER (goes) AS n_removed,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT goes) AS kept
    FROM judged GROUP BY doc_id
)
SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_removed, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM documents LEFT JOIN totals USING (doc_id)"""
