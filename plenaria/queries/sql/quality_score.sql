-- uses: complete_events
SELECT
    e.council_id,
    count(*) AS n_events,
    count(c.row_id) AS n_complete,
    coalesce(100.0 * n_complete / nullif(n_events, 0), 0) AS quality_pct
FROM bill_events AS e
LEFT JOIN complete_events AS c ON c.row_id = e.row_id
GROUP BY ROLLUP (e.council_id)
