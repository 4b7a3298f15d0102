-- uses: body_dates, video_ids, title_dates
SELECT transcript_id, video_id, body_date, title_date, (title_date - body_date)::INT AS days_apart
FROM body_dates
JOIN video_ids USING (transcript_id)
JOIN title_dates USING (video_id)
WHERE body_date <> title_date
