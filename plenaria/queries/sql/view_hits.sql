-- uses: clean_events
-- The events that each view's search term finds.
SELECT view_id, clean_events.*
FROM saved_views
JOIN clean_events USING (council_id)
WHERE search_term <> '' AND (
    try(regexp_matches(bill_id, search_term, 'i'))
    OR try(regexp_matches(author, search_term, 'i'))
    OR try(regexp_matches(status, search_term, 'i'))
)
