-- uses: clean_events, filter_events
WITH in_period AS (
    SELECT * FROM clean_events WHERE session_date BETWEEN DATE '2024-03-01' AND DATE '2026-06-30'
)
SELECT *, row_number() OVER (PARTITION BY council_id, facet ORDER BY facet_value)::INT AS position
FROM (
    SELECT council_id, 'status' AS facet, status AS facet_value FROM in_period
    UNION
    SELECT council_id, 'author', author FROM in_period
    UNION
    SELECT council_id, 'bill', bill_id FROM filter_events
)
WHERE facet_value IS NOT NULL
