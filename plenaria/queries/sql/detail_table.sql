-- uses: clean_events
SELECT
    council_id, row_id, session_date, bill_id, author, status, attendees, source_file,
    row_number() OVER (PARTITION BY council_id ORDER BY session_date DESC, row_id) AS position
FROM clean_events
