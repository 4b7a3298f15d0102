-- uses: clean_events
SELECT row_id, council_id, session_date, bill_id, author, status, row_number() OVER page AS position
FROM clean_events
WINDOW page AS (PARTITION BY council_id, author ORDER BY session_date DESC, row_id)
