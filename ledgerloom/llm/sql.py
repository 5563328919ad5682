"""Brute-force DuckDB reference SQL for selected queries, run against views named after the tables."""

NEAREST_EMBEDDINGS = """
WITH terms AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS term, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id, sum(asked.weight * found.weight)::BIGINT AS score
    FROM terms AS asked
    JOIN terms AS found USING (term)
    WHERE asked.vec_id % 50 = 0 AND asked.vec_id != found.vec_id
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

BOILERPLATE_FREE_TEXTS = r"""
WITH lines AS (
    SELECT doc_id, source, generate_subscripts(parts, 1) AS number, unnest(parts) AS line
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
),
cores AS (SELECT *, regexp_replace(line, '^[ \t\v\f\r]+|[ \t\v\f\r]+$', '', 'g') AS core FROM lines),
widespread AS (SELECT core, true AS lost FROM cores WHERE core != '' GROUP BY core HAVING count(DISTINCT source) >= 5),
cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (lost IS NULL), '') AS rest,
           count(*) AS n_lines, count(lost) AS n_removed
    FROM cores
    LEFT JOIN widespread USING (core)
    GROUP BY doc_id
)
SELECT doc_id, source, rest AS text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents
LEFT JOIN cleaned USING (doc_id)
"""

DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
shingles AS (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ')
               OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM placed
    QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT doc_id, count(run) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id AS origin, other.doc_id AS target
    FROM sized AS one
    JOIN sized AS other USING (run)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 75 * (one.n_shingles + other.n_shingles - count(*))
),
reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON origin = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes
JOIN reachable USING (doc_id)
GROUP BY ALL
"""
