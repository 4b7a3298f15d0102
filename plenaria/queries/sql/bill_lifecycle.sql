-- uses: clean_events
SELECT
    council_id,
    bill_id,
    first(author ORDER BY session_date, row_id) AS author,
    last(status ORDER BY session_date, row_id) AS current_status,
    min(session_date) AS first_date,
    max(session_date) AS last_date,
    (last_date - first_date)::INT AS days_in_process,
    count(*) AS n_events
FROM clean_events
GROUP BY council_id, bill_id
