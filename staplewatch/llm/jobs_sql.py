"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_lower_sql = f"translate({{}}, '{ascii_uppercase}', '{ascii_lowercase}')".format
_TEXT_SQL = "coalesce(text, '')"

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all({_lower_sql(_TEXT_SQL)}, '[^\x20\x09-\x0D]+') AS w FROM documents
),
words AS (SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 0 OR count(*) OVER five = 5
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 75 * (a.n + b.n - common.n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""

_TRIMMED_LINE_SQL = (
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

LINE_DEDUP_SQL = f"""
WITH
split AS (SELECT doc_id, string_split({_TEXT_SQL}, chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM split),
keyed AS (SELECT *, {_lower_sql(_TRIMMED_LINE_SQL)} AS line_key FROM lines),
keys AS (
    SELECT line_key, line_key <> '' AND count(DISTINCT doc_id) >= 10 AS recurs
    FROM keyed GROUP BY line_key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (recurs) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT recurs), ''))
           AS kept_sha256
FROM keyed JOIN keys USING (line_key) GROUP BY doc_id
"""

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, {_lower_sql(_TEXT_SQL)} AS normalised FROM documents)
WINDOW same AS (PARTITION BY normalised)
"""
