-- The inbox's transcript files; the text is null if the bytes are not UTF-8.
SELECT
    file_id AS transcript_id,
    council_id,
    file_name AS source_file,
    modified_at AS received_at,
    regexp_replace(try(decode(content)), '\r\n?', chr(10), 'g') AS text
FROM inbox_files
WHERE file_name LIKE '%.txt'
