-- uses: view_hits
SELECT
    view_id,
    bill_id,
    first(author ORDER BY row_id) AS author,
    last(status ORDER BY row_id) AS current_status,
    min(session_date) AS first_date,
    max(session_date) AS last_date,
    count(*) AS n_hits
FROM view_hits
GROUP BY view_id, bill_id
