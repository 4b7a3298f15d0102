-- uses: session_attendees
SELECT
    a.council_id,
    attendee,
    count(*) AS n_sessions,
    min(session_date) AS first_date,
    max(session_date) AS last_date
FROM session_attendees AS a
ANTI JOIN (SELECT council_id, unnest(aliases || [member_name]) AS known FROM roster) AS r
    ON r.council_id = a.council_id AND lower(known) = lower(attendee)
GROUP BY ALL
