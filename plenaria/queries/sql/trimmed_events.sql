-- All stored events with their text fields trimmed and, where it is real, their date as "day".
SELECT
    * REPLACE (
        regexp_replace(bill_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bill_id,
        regexp_replace(author, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS author,
        regexp_replace(status, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS status
    ),
    CASE
        WHEN regexp_full_match(session_date, '\d{4}-\d{2}-\d{2}') AND session_date >= '0001'
        THEN try_cast(session_date AS DATE)
    END AS day
FROM bill_events
