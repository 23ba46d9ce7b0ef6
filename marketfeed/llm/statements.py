"""DuckDB reference SQL for some of the queries. Assumes unique ids and is not designed to scale."""

_VALID_VECTORS_CTE = """
usable AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector
    FROM embeddings
    WHERE list_count(embedding) = len(embedding)
      AND list_bool_and([isfinite(x) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
)"""

# Connected components: map each id in the bidirectional `links` to the smallest reachable id.
_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM links
    UNION
    SELECT links.id, reached.other FROM links JOIN reached ON links.other = reached.id
),
components AS (SELECT id, min(other) AS component FROM reached GROUP BY id)"""

DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE {_VALID_VECTORS_CTE},
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
), {_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.id = vec_id) AS n_links,
    coalesce(component, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON vec_id = id
"""

EMBEDDING_NEIGHBOURS = f"""
WITH {_VALID_VECTORS_CTE},
distances AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_distance(asking.vector, other.vector) AS score
    FROM usable asking JOIN usable other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS INT) AS rank, vec_id, score
FROM distances
QUALIFY rank <= 10
"""

REPEATED_PASSAGES = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER onward AS passage
    FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
words AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER onward AS shingle
    FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), {_COMPONENTS_CTE}
SELECT doc_id, coalesce(size, 0) AS n_shingles,
    coalesce(component, doc_id) AS component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON doc_id = id
"""
