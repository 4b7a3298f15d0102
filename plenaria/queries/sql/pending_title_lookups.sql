-- uses: attach_titles, fetches
SELECT
    video_id,
    count(DISTINCT transcript_id) AS n_transcripts,
    count(DISTINCT page_id) AS n_fetches,
    last(http_status ORDER BY page_id) AS last_http_status
FROM attach_titles AS waiting
LEFT JOIN fetches USING (video_id)
WHERE waiting.title IS NULL
GROUP BY video_id
