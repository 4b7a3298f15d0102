-- uses: alias_occurrences
SELECT transcript_id, member_id, member_name, min(start_pos) AS first_pos
FROM alias_occurrences
WHERE starts_word AND ends_word
GROUP BY ALL
