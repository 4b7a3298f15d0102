-- uses: inbox_texts
SELECT
    council_id,
    source_file,
    CASE
        WHEN NOT from_inbox THEN 'kept'
        WHEN bool_and(from_inbox) OVER file THEN 'inserted'
        ELSE 'updated'
    END AS change_kind,
    text
FROM (SELECT *, false AS from_inbox FROM transcripts UNION ALL SELECT *, true FROM inbox_texts)
WHERE text IS NOT NULL
WINDOW file AS (PARTITION BY council_id, source_file)
QUALIFY row_number() OVER (file ORDER BY received_at DESC, from_inbox DESC, transcript_id DESC) = 1
