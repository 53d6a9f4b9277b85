"""DuckDB reference implementations of the corpus queries expressible in SQL, written for clarity rather than scale."""

EXACT_TOP_MATCHES = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.steps, other.steps)::BIGINT AS score
    FROM vectors AS query
    JOIN vectors AS other ON query.vec_id != other.vec_id AND len(query.steps) = len(other.steps)
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

SHINGLE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS shingle
    FROM placed
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), intersections AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY ALL
), links AS (
    SELECT intersections.doc_id, other_id
    FROM intersections JOIN sizes AS one USING (doc_id) JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * shared >= 85 * (one.n_shingles + other.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT
    doc_id,
    n_shingles,
    (SELECT min(other_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
FROM sizes
"""
