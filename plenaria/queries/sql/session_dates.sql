-- uses: body_dates, attach_titles
SELECT
    transcript_id,
    coalesce(body_date, title_date) AS session_date,
    CASE WHEN body_date IS NOT NULL THEN 'corpo' WHEN title_date IS NOT NULL THEN 'título' END
        AS date_origin
FROM body_dates
LEFT JOIN attach_titles USING (transcript_id)
