"""Brute-force DuckDB versions of the corpus queries expressible in SQL, used as test oracles."""

from string import ascii_lowercase, ascii_uppercase

_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _runs(table: str, key: str, size: str) -> str:
    """Build a subquery that explodes `words` into n-grams (`run`) with their `start` and `size`."""
    return f"""(
    SELECT {key}, size, unnest(runs) AS run, generate_subscripts(runs, 1) AS start
    FROM (
        SELECT {key}, size, [
            array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
        ] AS runs
        FROM (SELECT *, {size} AS size FROM {table} WHERE len(words) > 0)))"""


def _classes(table: str, key: str) -> str:
    """Build CTEs that compute connected components from the directed edges `links(one, other)`.

    Each `key` gets its out-degree (`n_links`) and the minimum reachable ID (`smallest`).
    """
    return f"""
    reach(id, other) AS (
        SELECT {key}, {key} FROM {table}
        UNION SELECT id, links.other FROM reach JOIN links ON reach.other = links.one
    ),
    classes AS (
        SELECT id AS {key}, (SELECT count(*) FROM links WHERE one = id) AS n_links,
               min(other) AS smallest
        FROM reach GROUP BY id
    )"""


BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::TEXT AS item_id, {_WORDS} AS words FROM benchmark),
windows AS (FROM {_runs("items", "item_id", "least(13, len(words))")}),
sized AS (FROM docs, (SELECT DISTINCT size AS wanted FROM windows)),
hits AS (
    SELECT doc_id, item_id, unnest(range(found.start, found.start + found.size)) AS word
    FROM {_runs("sized", "doc_id", "wanted")} found JOIN windows USING (run)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, coalesce(text, '') AS content, {_WORDS} AS words FROM documents
),
shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS total
    FROM (SELECT DISTINCT doc_id, run FROM {_runs("docs", "doc_id", "least(5, len(words))")})
),
links(one, other) AS (
    SELECT * FROM (
        SELECT a.doc_id AS one, b.doc_id AS other FROM shingles a JOIN shingles b USING (run)
        GROUP BY a.doc_id, b.doc_id, a.total, b.total HAVING 9 * count(*) >= 4 * (a.total + b.total)
        UNION SELECT a.doc_id, b.doc_id FROM docs a JOIN docs b USING (content)
    ) WHERE one <> other
), {_classes("documents", "doc_id")}
SELECT doc_id, smallest AS class_id, n_links FROM classes
"""

EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links(one, other) AS (
    SELECT a.vec_id, b.vec_id FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
), {_classes("embeddings", "vec_id")}
SELECT vec_id, n_links, smallest AS component_id, vec_id = smallest AS kept FROM classes
"""
