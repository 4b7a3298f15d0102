-- uses: clean_events, view_period_events
WITH chosen AS (
    SELECT view_id, row_id, session_date, bill_id, author, status
    FROM view_period_events
    WHERE selected
), leaders AS (
    SELECT DISTINCT ON (view_id) view_id, author AS top_author, count(*) AS n
    FROM chosen
    GROUP BY view_id, author
    ORDER BY n DESC, author NULLS LAST
)
SELECT
    view_id,
    count(row_id) AS n_events,
    nullif(n_events - coalesce(n_total, 0), 0) AS delta,
    count(DISTINCT bill_id) AS n_bills,
    count(DISTINCT session_date) AS n_sessions,
    count(*) FILTER (status ILIKE '%aprovado%') AS n_approved,
    coalesce(100.0 * n_approved / nullif(n_events, 0), 0) AS approval_pct,
    top_author,
    coalesce(n, 0) AS top_events
FROM saved_views
LEFT JOIN (SELECT council_id, count(*) AS n_total FROM clean_events GROUP BY ALL) USING (council_id)
LEFT JOIN leaders USING (view_id)
LEFT JOIN chosen USING (view_id)
GROUP BY view_id, n_total, top_author, n
