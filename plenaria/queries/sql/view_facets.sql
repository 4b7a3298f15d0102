-- uses: view_period_events
SELECT *, row_number() OVER (PARTITION BY view_id, facet ORDER BY facet_value)::INT AS position
FROM (
    SELECT view_id, 'status' AS facet, status AS facet_value FROM view_period_events
    UNION
    SELECT view_id, 'author', author FROM view_period_events
    WHERE contains(lower(author), lower(coalesce(author_search, '')))
    UNION
    SELECT view_id, 'bill', bill_id FROM view_period_events WHERE selected
)
WHERE facet_value IS NOT NULL
