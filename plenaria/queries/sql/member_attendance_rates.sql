-- uses: session_attendees
WITH register AS (
    SELECT
        member_id,
        attendee IS NOT NULL AS present,
        count(attendee) OVER (PARTITION BY member_id ORDER BY s.session_date) AS stretch
    FROM roster AS r
    JOIN (SELECT DISTINCT council_id, session_date FROM session_attendees) AS s USING (council_id)
    LEFT JOIN session_attendees AS a
        ON a.council_id = r.council_id AND a.session_date = s.session_date AND attendee = member_name
), stretches AS (
    SELECT member_id, count(*) AS n, count(*) FILTER (NOT present) AS n_missed
    FROM register
    GROUP BY member_id, stretch
)
SELECT
    member_id, council_id, member_name,
    coalesce(sum(n), 0)::BIGINT AS n_sessions,
    coalesce(sum(n - n_missed), 0)::BIGINT AS n_present,
    100.0 * n_present / nullif(n_sessions, 0) AS attendance_pct,
    coalesce(max(n_missed), 0) AS longest_absence
FROM roster
LEFT JOIN stretches USING (member_id)
GROUP BY member_id, council_id, member_name
