-- uses: first_mentions, alias_occurrences
WITH spans AS (
    SELECT transcript_id, bill_id, pos, text[pos + 1:pos + 500] AS span
    FROM first_mentions
    JOIN transcripts USING (transcript_id)
), best AS (
    SELECT DISTINCT ON (transcript_id, bill_id)
        transcript_id,
        bill_id,
        member_name AS author,
        left(span, start_pos - pos) AS lead_in,
        CASE
            WHEN (ends_word OR end_pos = pos + 500)
                AND NOT contains(spoken, chr(10))
                AND regexp_matches(lead_in, '(?i)autor.*vereador.*$')
                THEN 1
            WHEN (ends_word AND end_pos < pos + 200 OR end_pos = pos + 200)
                AND regexp_matches(lead_in, '(?is)^.{0,149}vereadora?[\t-\r\x85\pZ]+$')
                THEN 2
        END AS tier
    FROM spans
    JOIN alias_occurrences USING (transcript_id)
    WHERE starts_word AND start_pos > pos AND end_pos <= pos + 500 AND tier IS NOT NULL
    ORDER BY tier, member_id
)
SELECT transcript_id, bill_id, author, tier
FROM first_mentions
LEFT JOIN best USING (transcript_id, bill_id)
