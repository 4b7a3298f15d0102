-- uses: clean_events
SELECT
    from_status,
    status AS to_status,
    count(*) AS n_moves,
    count(DISTINCT (council_id, bill_id)) AS n_bills,
    avg(days) AS mean_days
FROM (
    SELECT
        *,
        lag(status) OVER history AS from_status,
        session_date - lag(session_date) OVER history AS days
    FROM clean_events
    WHERE bill_id <> '' AND status <> ''
    WINDOW history AS (PARTITION BY council_id, bill_id ORDER BY session_date, row_id)
)
WHERE from_status IS NOT NULL
GROUP BY ALL
