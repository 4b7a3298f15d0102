-- uses: page_titles, fetch_dates
SELECT video_id, title, format_no, title_date
FROM page_titles
JOIN fetch_dates USING (video_id, page_id)
