-- uses: clean_events
WITH appearances AS (
    SELECT council_id, session_date, author, min(row_id) AS first_row
    FROM clean_events
    WHERE author IS NOT NULL
    GROUP BY ALL
)
SELECT council_id, session_date, a.author AS author_1, b.author AS author_2
FROM appearances AS a
JOIN appearances AS b USING (council_id, session_date)
WHERE a.first_row < b.first_row
