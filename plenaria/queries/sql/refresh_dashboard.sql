-- uses: clean_events
WITH totals AS (
    SELECT council_id, min(session_date) AS first_date, max(session_date) AS last_date, count(*) AS n
    FROM clean_events
    GROUP BY ALL
), selected AS (
    SELECT * FROM clean_events JOIN totals USING (council_id) WHERE session_date >= last_date - 180
), leaders AS (
    SELECT DISTINCT ON (council_id) council_id, author AS top_author, count(*) AS top_events
    FROM selected
    GROUP BY council_id, author
    ORDER BY top_events DESC, author NULLS LAST
)
SELECT
    council_id, first_date, last_date,
    count(*) AS n_events,
    nullif(count(*) - any_value(n), 0) AS delta,
    count(DISTINCT bill_id) AS n_bills,
    count(DISTINCT session_date) AS n_sessions,
    count(*) FILTER (status ILIKE '%aprovado%') AS n_approved,
    100.0 * n_approved / n_events AS approval_pct,
    top_author, top_events,
    regexp_split_to_array(top_author, '[\t-\r\x85\pZ]')[1] AS top_first_name
FROM selected
JOIN leaders USING (council_id)
GROUP BY council_id, first_date, last_date, top_author, top_events
