-- uses: clean_events, resolve_author_names
WITH bills AS (
    SELECT
        bill_id,
        first(member_id ORDER BY session_date, row_id) FILTER (member_id IS NOT NULL) AS member_id,
        bool_or(status ILIKE '%aprovado%') AS approved
    FROM clean_events
    LEFT JOIN resolve_author_names USING (council_id, author)
    WHERE bill_id <> ''
    GROUP BY council_id, bill_id
)
SELECT
    member_id, council_id, member_name,
    count(bill_id) AS n_bills,
    count(*) FILTER (approved) AS n_approved,
    100.0 * n_approved / nullif(n_bills, 0) AS approval_pct,
    rank() OVER (PARTITION BY council_id ORDER BY n_approved DESC)::INT AS council_rank
FROM roster
LEFT JOIN bills USING (member_id)
GROUP BY member_id, council_id, member_name
