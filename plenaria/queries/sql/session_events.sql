-- uses: session_dates, attribute_authors, classify_status, attendance
-- The events of every load of every file.
SELECT
    transcript_id, council_id, session_date, bill_id, author, status,
    'N/A' AS votes, attendees, source_file
FROM transcripts
JOIN session_dates USING (transcript_id)
JOIN attendance USING (transcript_id)
JOIN attribute_authors USING (transcript_id)
JOIN classify_status USING (transcript_id, bill_id)
WHERE session_date IS NOT NULL AND author IS NOT NULL
