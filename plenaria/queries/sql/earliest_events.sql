-- uses: trimmed_events
SELECT
    e.council_id,
    row_number() OVER (PARTITION BY e.council_id ORDER BY day, row_id)::INT AS position,
    row_id, day AS session_date, e.bill_id, e.author, e.status, e.source_file
FROM bill_events AS e
JOIN trimmed_events USING (row_id)
WHERE day IS NOT NULL
QUALIFY position <= 30
