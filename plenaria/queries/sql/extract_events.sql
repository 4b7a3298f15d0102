-- uses: session_events
SELECT *
FROM session_events
QUALIFY transcript_id = min(transcript_id) OVER (PARTITION BY council_id, source_file, bill_id)
