-- uses: clean_events
WITH periods AS (
    SELECT council_id, max(session_date) AS latest, unnest([30, 90, 180]) AS period_days
    FROM clean_events
    GROUP BY council_id
)
SELECT
    period_days, latest - period_days AS period_start,
    row_id, council_id, session_date, bill_id, author, status
FROM clean_events
JOIN periods USING (council_id)
WHERE session_date >= period_start
