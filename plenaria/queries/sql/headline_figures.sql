-- uses: clean_events
WITH leaders AS (
    SELECT DISTINCT ON (council_id) council_id, author AS top_author, count(*) AS n
    FROM clean_events
    WHERE session_year = 2025
    GROUP BY council_id, author
    ORDER BY n DESC, author NULLS LAST
)
SELECT
    council_id,
    min(session_date) AS first_date,
    max(session_date) AS last_date,
    count(*) FILTER (session_year = 2025) AS n_events,
    nullif(n_events - count(*), 0) AS delta,
    count(DISTINCT bill_id) FILTER (session_year = 2025) AS n_bills,
    count(DISTINCT session_date) FILTER (session_year = 2025) AS n_sessions,
    count(*) FILTER (session_year = 2025 AND status ILIKE '%aprovado%') AS n_approved,
    coalesce(100.0 * n_approved / nullif(n_events, 0), 0) AS approval_pct,
    top_author,
    coalesce(n, 0) AS top_events,
    regexp_split_to_array(top_author, '[\t-\r\x85\pZ]')[1] AS top_first_name
FROM clean_events
LEFT JOIN leaders USING (council_id)
GROUP BY council_id, top_author, n
