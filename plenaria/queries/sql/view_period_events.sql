-- uses: clean_events
-- Each view's events in its period, and whether they also pass its other filters.
SELECT
    v.*,
    e.* EXCLUDE (council_id),
    (coalesce(len(authors), 0) = 0 OR list_contains(authors, author))
    AND (coalesce(len(statuses), 0) = 0 OR list_contains(statuses, status))
    AND (coalesce(bill_pattern, '') = '' OR try(regexp_matches(bill_id, bill_pattern, 'i')))
        AS selected
FROM saved_views AS v
JOIN (
    SELECT *, max(session_date) OVER (PARTITION BY council_id) AS latest FROM clean_events
) AS e ON e.council_id = v.council_id
WHERE CASE
    WHEN period_days IS NOT NULL THEN latest - session_date <= period_days
    ELSE (start_date IS NULL OR session_date >= start_date)
        AND (end_date IS NULL OR session_date <= end_date)
END
