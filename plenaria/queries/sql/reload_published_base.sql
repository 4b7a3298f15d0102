-- uses: trimmed_events, clean_events
WITH published AS (
    SELECT e.*, day
    FROM bill_events AS e
    JOIN trimmed_events USING (row_id)
    WHERE day IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY e.council_id, e.bill_id, e.source_file)
), lines AS (
    SELECT *, row_number() OVER (ORDER BY council_id, day, row_id) AS line_id FROM published
)
SELECT
    line_id, c.council_id, c.session_date,
    if(lines.bill_id <> '', c.bill_id, NULL) AS bill_id,
    if(lines.author <> '', c.author, NULL) AS author,
    if(lines.status <> '', c.status, NULL) AS status,
    nullif(c.votes, '') AS votes,
    nullif(c.attendees, '') AS attendees,
    nullif(c.source_file, '') AS source_file,
    session_year, session_month, month_name, session_quarter
FROM lines
JOIN clean_events AS c USING (row_id)
