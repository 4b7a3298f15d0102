-- uses: view_period_events
WITH keyed AS (
    SELECT
        *,
        CASE sort_column
            WHEN 'bill_id' THEN bill_id
            WHEN 'author' THEN author
            WHEN 'status' THEN status
            ELSE session_date::VARCHAR
        END AS sort_key
    FROM view_period_events
    WHERE selected
)
SELECT
    view_id,
    if(sort_ascending, row_number() OVER rising, row_number() OVER falling) AS position,
    row_id, session_date, bill_id, author, status, attendees, source_file
FROM keyed
WINDOW
    rising AS (PARTITION BY view_id ORDER BY sort_key NULLS LAST, row_id),
    falling AS (PARTITION BY view_id ORDER BY sort_key DESC NULLS LAST, row_id)
