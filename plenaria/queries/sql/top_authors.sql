-- uses: author_profile
SELECT council_id, row_number() OVER ranking::INT AS position, author, n_events
FROM author_profile
WINDOW ranking AS (PARTITION BY council_id ORDER BY n_events DESC, author NULLS LAST)
QUALIFY position <= 10
