-- uses: roll_call_blocks, alias_occurrences
WITH calls AS (
    SELECT
        transcript_id,
        strpos(text, roll_call) - 1 AS call_start,
        call_start + length(roll_call) AS call_end
    FROM transcripts
    JOIN roll_call_blocks USING (transcript_id)
), present AS (
    SELECT DISTINCT transcript_id, member_id, member_name
    FROM calls
    JOIN alias_occurrences USING (transcript_id)
    WHERE (start_pos = call_start OR start_pos > call_start AND starts_word)
        AND (end_pos = call_end OR end_pos < call_end AND ends_word)
)
SELECT
    transcript_id,
    coalesce(string_agg(member_name, ', ' ORDER BY member_id), 'Chamada não identificada')
        AS attendees,
    count(member_id)::INT AS n_present
FROM transcripts
LEFT JOIN present USING (transcript_id)
GROUP BY transcript_id
