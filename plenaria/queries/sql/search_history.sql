-- uses: clean_events
SELECT
    row_id, council_id, session_date, bill_id, author, status, source_file,
    row_number() OVER (PARTITION BY council_id, bill_id ORDER BY session_date, row_id) AS step
FROM clean_events
WHERE regexp_matches(concat_ws(chr(10), bill_id, author, status), '(?i)26/2025|éder|rejeit')
