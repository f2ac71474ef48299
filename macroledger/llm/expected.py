"""Independent reference queries in DuckDB SQL for selected jobs. Tests compare each job's output with its query."""

_ASCII_LOWER_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

EXACT_DUPLICATES_SQL = f"""
WITH normalised AS (SELECT doc_id, translate(coalesce(text, ''), {_ASCII_LOWER_ARGS}) AS content FROM documents)
SELECT doc_id,
       max(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       row_number() OVER (equal ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY content)
"""

URL_VERDICTS_SQL = f"""
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
located AS (
    SELECT page_id,
           row_number() OVER () AS page_row,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_LOWER_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, located.host, located.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located
LEFT JOIN rules ON ends_with('.' || located.host, '.' || rules.host) AND starts_with(located.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_row ORDER BY length(rule) DESC) = 1
"""
