-- uses: body_dates, video_ids, title_dates
SELECT transcript_id, video_id, title, title_date
FROM transcripts
JOIN body_dates USING (transcript_id)
JOIN video_ids USING (transcript_id)
LEFT JOIN title_dates USING (video_id)
WHERE text IS NOT NULL AND body_date IS NULL AND video_id IS NOT NULL
