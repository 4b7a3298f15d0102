SELECT transcript_id, nullif(concat_ws('-', found.y, found.m, found.d), '--') AS iso_date
FROM (
    SELECT
        transcript_id,
        regexp_extract(coalesce(text, ''), '(\d\d)/(\d\d)/(\d{4})', ['d', 'm', 'y']) AS found
    FROM transcripts
)
