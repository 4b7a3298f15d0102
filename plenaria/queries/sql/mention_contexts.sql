-- uses: first_mentions
SELECT transcript_id, bill_id, pos, text[greatest(pos - 1000, 0) + 1:pos + 2000] AS context
FROM first_mentions
JOIN transcripts USING (transcript_id)
