-- uses: trimmed_events, extract_events
WITH stored AS (
    SELECT DISTINCT ON (council_id, source_file, bill_id) *
    FROM trimmed_events
    WHERE bill_id IS NOT NULL
    ORDER BY row_id
), compared AS (
    SELECT
        council_id, source_file, bill_id, row_id, transcript_id,
        concat_ws(
            ',',
            if(s.session_date IS DISTINCT FROM e.session_date::VARCHAR, 'session_date', NULL),
            if(s.author IS DISTINCT FROM e.author, 'author', NULL),
            if(s.status IS DISTINCT FROM e.status, 'status', NULL)
        ) AS changes,
        s.status AS stored_status,
        e.status AS new_status
    FROM stored AS s
    FULL JOIN extract_events AS e USING (council_id, source_file, bill_id)
)
SELECT
    council_id, source_file, bill_id,
    CASE
        WHEN transcript_id IS NULL THEN 'only_stored'
        WHEN row_id IS NULL THEN 'only_new'
        WHEN changes = '' THEN 'same'
        ELSE 'changed'
    END AS verdict,
    if(verdict = 'changed', changes, NULL) AS changed_fields,
    stored_status, new_status
FROM compared
WINDOW file AS (PARTITION BY council_id, source_file)
QUALIFY count(row_id) OVER file > 0 AND count(transcript_id) OVER file > 0
