-- uses: clean_events
SELECT
    council_id,
    row_number() OVER (PARTITION BY council_id ORDER BY session_date DESC, row_id) AS position,
    session_date,
    nullif(bill_id, '') AS bill_id,
    nullif(author, '') AS author,
    nullif(status, '') AS status,
    nullif(votes, '') AS votes,
    nullif(attendees, '') AS attendees,
    nullif(source_file, '') AS source_file,
    session_year, session_month, month_name, session_quarter
FROM clean_events
WHERE session_year = 2025
