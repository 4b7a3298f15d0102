-- uses: clean_events
SELECT
    council_id, author, date_trunc('month', session_date)::DATE AS month_start, count(*) AS n_events
FROM clean_events
GROUP BY ALL
