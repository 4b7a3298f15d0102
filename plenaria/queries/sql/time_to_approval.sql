-- uses: clean_events
SELECT
    council_id,
    year(first_date)::INT AS first_year,
    count(*) AS n_bills,
    count(approved_on) AS n_approved,
    100.0 * n_approved / n_bills AS approval_pct,
    median(approved_on - first_date) AS median_days,
    max(approved_on - first_date)::INT AS max_days
FROM (
    SELECT
        council_id,
        min(session_date) AS first_date,
        min(session_date) FILTER (status ILIKE '%aprovado%') AS approved_on
    FROM clean_events
    WHERE bill_id <> ''
    GROUP BY council_id, bill_id
)
GROUP BY council_id, first_year
