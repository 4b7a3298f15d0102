-- uses: clean_events
SELECT
    council_id,
    bill_id,
    first(author ORDER BY row_id) AS author,
    last(status ORDER BY row_id) AS current_status,
    min(session_date) AS first_date,
    max(session_date) AS last_date,
    count(*) AS n_hits
FROM clean_events
WHERE regexp_matches(concat_ws(chr(10), bill_id, author, status), '(?i)aprovado|COMISSÃO|26/2025')
GROUP BY council_id, bill_id
