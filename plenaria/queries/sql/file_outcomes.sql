-- uses: session_dates, attribute_authors
SELECT
    transcript_id, council_id, source_file,
    CASE WHEN text IS NULL THEN 'error' WHEN session_date IS NULL THEN 'no_date' ELSE 'processed' END
        AS outcome,
    session_date, date_origin,
    count(author) FILTER (session_date IS NOT NULL) AS n_bills,
    count(bill_id) FILTER (session_date IS NOT NULL AND author IS NULL) AS n_no_author
FROM transcripts
JOIN session_dates USING (transcript_id)
LEFT JOIN attribute_authors USING (transcript_id)
GROUP BY ALL
