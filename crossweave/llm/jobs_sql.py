"""DuckDB reference queries for the corpus jobs that can be expressed in plain SQL."""

from string import ascii_lowercase, ascii_uppercase

ARCHIVED_PAGES = f"""
WITH payloads AS (SELECT page_id, url, coalesce(html, '') AS payload, sha1(payload) AS sha FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda i: '{ascii_uppercase}234567'[
           1 + ((('0x' || substr(sha, i // 8 * 10 + 1, 10))::BIGINT >> (35 - i % 8 * 5)) & 31)
       ]), '') AS payload_digest,
       if(row_number() OVER copies = 1, 'response', 'revisit') AS record_type,
       if(row_number() OVER copies = 1, NULL, min(page_id) OVER copies) AS refers_to,
       url
FROM payloads
WINDOW copies AS (PARTITION BY payload ORDER BY page_id NULLS LAST, url NULLS FIRST)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id,
           regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT node,
           unnest(list_transform(range(greatest(len(words) - 4, 1)), lambda i: words[i + 1 : i + 5])) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT node, doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (node) GROUP BY ALL),
shared AS (SELECT a.node AS a, b.node AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.node = a JOIN sizes y ON y.node = b
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)),
reached(node, other) AS (SELECT node, node FROM texts UNION SELECT node, b FROM reached JOIN links ON a = other)
SELECT own.doc_id, own.n AS n_shingles, min(met.doc_id) AS component_id, count(*) AS group_size
FROM reached JOIN sizes own USING (node) JOIN sizes met ON met.node = other
GROUP BY own.node, own.doc_id, own.n
"""
