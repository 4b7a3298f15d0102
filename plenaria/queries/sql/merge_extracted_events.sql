-- uses: dedupe_events, extract_events
SELECT DISTINCT ON (council_id, bill_id, source_file) *
FROM (
    SELECT * EXCLUDE (row_id), 'stored' AS origin FROM dedupe_events
    UNION ALL
    SELECT * EXCLUDE (transcript_id) REPLACE (session_date::VARCHAR AS session_date), 'extracted'
    FROM extract_events
)
ORDER BY origin = 'extracted'
