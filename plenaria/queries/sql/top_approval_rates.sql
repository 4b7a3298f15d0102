-- uses: author_approval_rates
SELECT council_id, row_number() OVER ranking::INT AS position, * EXCLUDE (council_id)
FROM author_approval_rates
WINDOW ranking AS (PARTITION BY council_id ORDER BY n_approved / n_events DESC, author NULLS LAST)
QUALIFY position <= 10
