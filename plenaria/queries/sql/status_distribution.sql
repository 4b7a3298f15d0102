-- uses: clean_events
SELECT
    council_id,
    status,
    count(*) AS n_events,
    100.0 * count(*) / sum(count(*)) OVER (PARTITION BY council_id) AS pct
FROM clean_events
GROUP BY council_id, status
