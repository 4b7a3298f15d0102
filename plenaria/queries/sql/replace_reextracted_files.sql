-- uses: session_dates, session_events
WITH latest AS (
    SELECT council_id, source_file, max(transcript_id) AS transcript_id
    FROM transcripts
    JOIN session_dates USING (transcript_id)
    WHERE session_date IS NOT NULL
    GROUP BY council_id, source_file
)
SELECT row_id, NULL::BIGINT AS transcript_id, * EXCLUDE (row_id)
FROM bill_events
ANTI JOIN latest USING (council_id, source_file)
UNION ALL
SELECT NULL, * REPLACE (session_date::VARCHAR AS session_date)
FROM session_events
SEMI JOIN latest USING (transcript_id)
