-- uses: session_pairs
SELECT
    council_id,
    row_number() OVER ranking::INT AS position,
    author_1,
    author_2,
    count(*) AS frequency,
    author_1 || ' & ' || author_2 AS label
FROM session_pairs
GROUP BY council_id, author_1, author_2
WINDOW ranking AS (PARTITION BY council_id ORDER BY count(*) DESC, author_1, author_2)
QUALIFY position <= 10
