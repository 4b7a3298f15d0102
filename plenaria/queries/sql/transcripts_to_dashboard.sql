-- uses: extract_events
WITH leaders AS (
    SELECT DISTINCT ON (council_id) council_id, author AS top_author
    FROM extract_events
    GROUP BY council_id, author
    ORDER BY count(*) DESC, author
)
SELECT
    council_id,
    n_transcripts,
    count(bill_id) AS n_events,
    count(DISTINCT bill_id) AS n_bills,
    count(DISTINCT session_date) AS n_sessions,
    count(*) FILTER (status ILIKE '%aprovado%') AS n_approved,
    coalesce(100.0 * n_approved / nullif(n_events, 0), 0) AS approval_pct,
    top_author,
    max(session_date) AS last_date
FROM (SELECT council_id, count(*) AS n_transcripts FROM transcripts GROUP BY ALL)
LEFT JOIN leaders USING (council_id)
LEFT JOIN extract_events USING (council_id)
GROUP BY council_id, n_transcripts, top_author
