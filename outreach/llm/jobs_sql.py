"""Brute-force DuckDB reference queries for the exact corpus jobs."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), ranked AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           nullif(max(page_id) FILTER (strlen(payload) >= 1000) OVER (PARTITION BY payload),
                  page_id) AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM ranked
"""

# Given `nodes (id)` and symmetric `links (a, b)`, compute each node's degree and component id.
_COMPONENTS_SQL = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT id, b FROM reached JOIN links ON a = other
), classes AS (
    SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = id) AS n_links
    FROM reached GROUP BY id
)
"""

SIMILAR_DOCUMENTS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), nodes AS (
    SELECT id, list_distinct([
        array_to_string(words[k:k + 2], ' ')
        FOR k IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM worded
), members AS (
    SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes
), links AS (
    SELECT x.id AS a, y.id AS b
    FROM members x JOIN members y ON x.shingle = y.shingle AND x.id != y.id
    GROUP BY x.id, y.id, x.size, y.size
    HAVING 100 * count(*) >= 90 * (x.size + y.size - count(*))
), {_COMPONENTS_SQL}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, n_links
FROM nodes JOIN classes USING (id)
"""

SIMILAR_EMBEDDINGS = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x != 0]) > 0
), links AS (
    SELECT x.id AS a, y.id AS b FROM usable x, usable y
    WHERE x.id != y.id AND list_cosine_similarity(x.v, y.v) >= 0.9
), {_COMPONENTS_SQL}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM classes
"""

BENCHMARK_MATCHES = r"""
WITH texts AS (
    SELECT true AS is_doc, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT false, item_id, text FROM benchmark
), uses AS (
    SELECT is_doc, id, term, count(*) AS tf
    FROM (
        SELECT is_doc, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts
    )
    GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT id) AS n_docs, sum(tf) AS n_terms FROM uses WHERE is_doc
), postings AS (
    SELECT id AS doc_id, term, tf,
           floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1))) AS w,
           25 + 75 * sum(tf) OVER (PARTITION BY id) * n_docs // n_terms AS m
    FROM uses, corpus WHERE is_doc
), scores AS (
    SELECT q.id AS item_id, doc_id,
           sum(q.tf * w::BIGINT * (1000000000 * p.tf // (1000 * p.tf + 8 * m)))::BIGINT AS score
    FROM uses q JOIN postings p USING (term) WHERE NOT is_doc GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
