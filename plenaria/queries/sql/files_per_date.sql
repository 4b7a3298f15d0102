-- uses: session_dates
SELECT council_id, session_date, count(DISTINCT source_file) AS n_files, count(*) AS n_loads
FROM transcripts
JOIN session_dates USING (transcript_id)
WHERE session_date IS NOT NULL
GROUP BY ALL
