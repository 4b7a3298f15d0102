-- uses: bill_mentions
SELECT transcript_id, bill_id, min(pos) AS pos
FROM bill_mentions
GROUP BY ALL
