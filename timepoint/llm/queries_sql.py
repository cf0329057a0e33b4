"""Brute-force (all-pairs) DuckDB equivalents of the :mod:`timepoint.llm.queries` queries that SQL can express."""

_IS_FINITE_PREDICATE = (
    "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"
)
_COMPONENTS_CTE = """
reached(id, root) AS (SELECT a, b FROM links UNION SELECT id, b FROM reached JOIN links ON root = a),
roots AS (SELECT id, min(root) AS root FROM reached GROUP BY id)"""

NEAR_DUPLICATE_VECTORS = f"""
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE {_IS_FINITE_PREDICATE} AND len(list_filter(embedding, lambda x: x != 0)) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM vectors x JOIN vectors y USING (label)
    WHERE a != b AND list_cosine_similarity(x.v, y.v) >= 0.93),
{_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       coalesce(root, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN roots ON id = vec_id
"""

BEST_INNER_PRODUCTS = f"""
WITH vectors AS (SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings WHERE {_IS_FINITE_PREDICATE}),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (shingle)
    GROUP BY a, b, x.n, y.n HAVING 100 * count(*) >= 75 * (x.n + y.n - count(*))),
{_COMPONENTS_CTE}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(root, doc_id) AS component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN roots ON id = doc_id
"""
