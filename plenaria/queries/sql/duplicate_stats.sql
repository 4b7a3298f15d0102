SELECT
    council_id,
    sum(n_rows)::BIGINT AS n_before,
    count(*) AS n_after,
    sum(n_rows - 1)::BIGINT AS n_removed,
    count(*) FILTER (n_versions > 1) AS n_conflicting
FROM (
    SELECT
        council_id,
        count(*) AS n_rows,
        count(DISTINCT [session_date, author, status]) AS n_versions
    FROM bill_events
    GROUP BY council_id, bill_id, source_file
)
GROUP BY council_id
