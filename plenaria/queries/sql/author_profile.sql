-- uses: clean_events
SELECT
    council_id,
    author,
    count(*) AS n_events,
    count(*) FILTER (status ILIKE '%aprovado%') AS n_approved,
    100.0 * n_approved / n_events AS approval_pct,
    min(session_date) AS first_date,
    max(session_date) AS last_date
FROM clean_events
GROUP BY council_id, author
