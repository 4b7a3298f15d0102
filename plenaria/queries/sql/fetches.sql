-- Every distinct fetch with its video and, if it succeeded, its decoded title.
SELECT
    * EXCLUDE (raw),
    coalesce(try(json_extract_string('"' || raw || '"', '$')), raw) AS title
FROM (
    SELECT DISTINCT
        page_id, fetched_at, http_status,
        nullif(regexp_extract(url, 'videos\.example/watch\?v=([\w-]{11})', 1), '') AS video_id,
        if(http_status = 200, nullif(regexp_extract(html, '"title":"([^"]+)"', 1), ''), NULL) AS raw
    FROM video_pages
)
WHERE video_id IS NOT NULL
