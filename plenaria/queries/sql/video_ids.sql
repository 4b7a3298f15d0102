SELECT
    transcript_id,
    coalesce(linked, named) AS video_id,
    CASE WHEN linked IS NOT NULL THEN 'url' WHEN named IS NOT NULL THEN 'file_name' END AS id_origin
FROM (
    SELECT
        transcript_id,
        array_to_string(string_split(text, chr(10))[1:5], chr(10)) AS header,
        nullif(regexp_extract(header, 'videos\.example/watch\?v=([\w-]{11})', 1), '') AS linked,
        nullif(regexp_extract(source_file, 'video-([\w-]{11})', 1), '') AS named
    FROM transcripts
)
