"""Reference implementations of two of the queries in plain DuckDB SQL.

The statements use brute-force pairwise comparison with no hashing, so they can validate the
operators on small tables. They read from the ``documents`` and ``embeddings`` views.
"""

DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), tokens AS (
    SELECT row_no, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER five_words AS shingle
    FROM tokens
    WINDOW five_words AS (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    )
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS MATERIALIZED (
    SELECT row_no, doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (row_no)
    GROUP BY ALL
), shared AS (
    SELECT a.row_no AS row_1, b.row_no AS row_2, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a.doc_id AS doc_id_1, b.doc_id AS doc_id_2
    FROM shared JOIN sizes a ON a.row_no = row_1 JOIN sizes b ON b.row_no = row_2
    WHERE 100 * n_shared >= 75 * (a.n_shingles + b.n_shingles - n_shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT doc_id, doc_id_2 FROM reach JOIN links ON doc_id_1 = reached
), components AS (
    SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY ALL
)
SELECT doc_id, n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sizes LEFT JOIN components USING (doc_id)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), asked AS (
    SELECT vec_id AS query_id, max(vector) AS query FROM vectors WHERE vec_id % 50 = 0 GROUP BY ALL
), scores AS (
    SELECT query_id, vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(query, vector)]), 0)::BIGINT AS score
    FROM asked JOIN vectors ON vec_id != query_id
)
SELECT query_id, (row_number() OVER ranking)::INTEGER AS rank, vec_id, score
FROM scores
WINDOW ranking AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""
