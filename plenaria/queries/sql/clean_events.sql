-- uses: trimmed_events
SELECT
    row_id, council_id, day AS session_date, bill_id, author, status, votes, attendees, source_file,
    year(day)::INT AS session_year,
    month(day)::INT AS session_month,
    monthname(day) AS month_name,
    quarter(day)::INT AS session_quarter
FROM trimmed_events
WHERE day >= DATE '2024-01-01'
