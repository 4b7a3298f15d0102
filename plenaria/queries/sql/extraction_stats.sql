-- uses: file_outcomes
SELECT
    council_id,
    count(*) FILTER (outcome = 'processed') AS n_processed,
    count(*) FILTER (outcome = 'no_date') AS n_no_date,
    count(*) FILTER (outcome = 'error') AS n_error,
    count(*) FILTER (date_origin = 'corpo') AS n_body_date,
    count(*) FILTER (date_origin = 'título') AS n_title_date,
    coalesce(sum(n_bills), 0)::BIGINT AS n_bills,
    coalesce(sum(n_no_author), 0)::BIGINT AS n_no_author
FROM file_outcomes
GROUP BY ROLLUP (council_id)
