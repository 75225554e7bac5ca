"""Independent DuckDB implementations of the :mod:`queries` that can be expressed in SQL."""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, place,
           regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM lines
    WHERE content <> ''
), pairs AS (
    SELECT *, lead(place) OVER page AS next_place, lead(content) OVER page AS next_content
    FROM filled
    WINDOW page AS (PARTITION BY doc_id ORDER BY place)
), gone AS (
    SELECT doc_id, place, true AS is_gone
    FROM filled
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
    UNION
    SELECT doc_id, unnest(generate_series(place, next_place)), true
    FROM (
        FROM pairs WHERE next_content IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY content, next_content ORDER BY doc_id, place) > 1
    )
), rewritten AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_gone IS NULL), '') AS text,
           count(is_gone) AS n_lines_removed
    FROM lines LEFT JOIN gone USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, r.text, coalesce(n_lines_removed, 0) AS n_lines_removed
FROM documents LEFT JOIN rewritten r USING (doc_id)
"""

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM texts
"""
