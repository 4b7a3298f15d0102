-- uses: clean_events
WITH RECURSIVE heard AS (
    SELECT DISTINCT
        council_id, session_date, source_file, bill_id,
        min(source_file) OVER (PARTITION BY council_id, session_date, bill_id) AS first_file
    FROM clean_events
    WHERE bill_id <> '' AND source_file <> ''
), links AS (
    SELECT
        council_id,
        session_date,
        unnest([h.source_file, first_file]) AS source_file,
        unnest([first_file, h.source_file]) AS other
    FROM heard AS h
), reached AS (
    SELECT council_id, session_date, first_file AS source_file, first_file AS origin FROM heard
    UNION
    SELECT council_id, session_date, other, origin
    FROM reached
    JOIN links USING (council_id, session_date, source_file)
), grouped AS (
    SELECT council_id, session_date, source_file, min(origin) AS main_file FROM reached GROUP BY ALL
)
SELECT DISTINCT
    council_id, session_date, source_file, main_file,
    count(DISTINCT source_file) OVER same_session AS n_files,
    count(DISTINCT bill_id) OVER same_session AS n_bills
FROM grouped
JOIN heard USING (council_id, session_date, source_file)
WINDOW same_session AS (PARTITION BY council_id, session_date, main_file)
