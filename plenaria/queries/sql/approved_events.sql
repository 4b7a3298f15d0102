-- uses: clean_events
SELECT row_id, council_id, session_date, bill_id, author, status, source_file
FROM clean_events
WHERE status ILIKE '%aprovado%'
