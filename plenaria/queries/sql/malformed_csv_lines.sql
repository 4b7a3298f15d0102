SELECT
    *,
    CASE
        WHEN regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",]*),)*')
        THEN 'expected 7 fields, found '
            || len(regexp_extract_all(csv_line || ',', '("([^"]|"")*"|[^",]*),'))
        ELSE 'a quote is unclosed or does not enclose a whole field'
    END AS reason
FROM event_csv_lines
WHERE csv_line <> '' AND NOT regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",]*),){7}')
