-- uses: clean_events
-- The distinct names in each session's roll calls.
SELECT DISTINCT
    council_id,
    session_date,
    regexp_replace(piece, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS attendee
FROM (SELECT *, unnest(string_split(attendees, ',')) AS piece FROM clean_events)
WHERE attendee NOT IN ('', 'Chamada não identificada')
