"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

PASSAGE_REMOVAL = f"""
    WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}') AS words FROM documents),
    repeats AS (
        SELECT doc_id, start
        FROM (SELECT doc_id, unnest(range(1, len(words) - 18)) AS start,
                     unnest([array_to_string(words[n:n + 19], ' ') FOR n IN range(1, len(words) - 18)]) AS passage
              FROM texts)
        QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
        ANTI JOIN (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM repeats) USING (doc_id, place)
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(kept_text, '')) AS kept_sha256
    FROM texts LEFT JOIN kept USING (doc_id)"""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM (SELECT q.vec_id AS query_id, x.vec_id, list_dot_product(q.vector, x.vector)::BIGINT AS score
          FROM vectors q JOIN vectors x ON q.vec_id != x.vec_id WHERE q.vec_id % 20 = 0)
    QUALIFY rank <= 20"""

SIMILAR_DOCUMENT_GROUPS = f"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '{_WORD_PATTERN}') AS words
        FROM documents),
    sets AS MATERIALIZED (
        SELECT doc_id, list_distinct([array_to_string(words[n:n + 3], ' ')
                                      FOR n IN range(1, greatest(len(words) - 2, 2)) IF len(words) > 0]) AS shingles
        FROM texts),
    postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reachable AS (
        SELECT doc_id, doc_id AS reached FROM sets
        UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached)
    SELECT doc_id, len(shingles) AS n_shingles, component_id
    FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)"""
