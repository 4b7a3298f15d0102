-- uses: view_period_events, view_hits, bill_timeline, clean_events
WITH wanted AS (
    SELECT view_id, council_id, bill_id, if(count(DISTINCT way) = 2, 'both', min(way)) AS found_by
    FROM (
        SELECT view_id, council_id, bill_id, 'filter' AS way FROM view_period_events WHERE selected
        UNION
        SELECT view_id, council_id, bill_id, 'search' FROM view_hits
    )
    GROUP BY ALL
)
SELECT
    view_id, bill_id, found_by, step, row_id, session_date, status, marker, source_file,
    first_value(author) OVER page AS first_author,
    last_value(status) OVER page AS current_status,
    (max(session_date) OVER page - min(session_date) OVER page)::INT AS days_in_process
FROM wanted
JOIN bill_timeline USING (council_id, bill_id)
JOIN (SELECT row_id, author FROM clean_events) USING (row_id)
WINDOW page AS (
    PARTITION BY view_id, bill_id ORDER BY step
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
