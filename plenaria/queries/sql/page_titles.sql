-- uses: fetches
SELECT DISTINCT ON (video_id) video_id, page_id, title
FROM fetches
WHERE title IS NOT NULL
ORDER BY page_id
