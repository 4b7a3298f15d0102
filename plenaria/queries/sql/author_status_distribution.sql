-- uses: clean_events
SELECT
    council_id,
    author,
    status,
    count(*) AS n_events,
    100.0 * count(*) / sum(count(*)) OVER (PARTITION BY council_id, author) AS pct
FROM clean_events
GROUP BY council_id, author, status
