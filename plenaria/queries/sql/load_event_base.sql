WITH preferred AS (
    SELECT *
    FROM event_csv_lines
    WHERE file_kind IN ('basic', 'complete')
    QUALIFY file_kind = max(file_kind) OVER (PARTITION BY council_id)
), parsed AS (
    SELECT
        line_id,
        council_id,
        [
            nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM preferred
    WHERE regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",]*),){7}')
)
SELECT
    line_id,
    council_id,
    try_cast(fields[1] AS DATE) AS session_date,
    regexp_replace(fields[2], '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bill_id,
    regexp_replace(fields[3], '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS author,
    regexp_replace(fields[4], '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS status,
    fields[5] AS votes,
    fields[6] AS attendees,
    fields[7] AS source_file,
    year(session_date)::INT AS session_year,
    month(session_date)::INT AS session_month,
    monthname(session_date) AS month_name,
    quarter(session_date)::INT AS session_quarter
FROM parsed
WHERE regexp_full_match(fields[1], '\d{4}-\d{2}-\d{2}') AND session_date >= DATE '2024-01-01'
