-- uses: view_period_events
SELECT
    view_id, author,
    row_number() OVER (page ORDER BY session_date DESC, row_id) AS position,
    row_id, session_date, bill_id, status,
    count(*) OVER page AS n_events,
    100.0 * count(*) FILTER (status ILIKE '%aprovado%') OVER page / n_events AS approval_pct,
    min(session_date) OVER page AS first_date,
    max(session_date) OVER page AS last_date
FROM view_period_events
WHERE selected AND author IS NOT NULL
WINDOW page AS (PARTITION BY view_id, author)
