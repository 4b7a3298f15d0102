-- uses: bill_mentions
WITH matched AS (
    SELECT
        transcript_id,
        replace(
            '(?i)(?:projeto +de +lei|pl) *(?:complementar +)?(?:n[úuº]mero|n[úº°])? *(\d+/\d{4})',
            ' ',
            '[\t-\r\x85\pZ]'
        ) AS pattern,
        regexp_extract_all(text, pattern) AS wordings,
        regexp_extract_all(text, pattern, 1) AS ids
    FROM transcripts
), citations AS (
    SELECT
        transcript_id,
        generate_subscripts(ids, 1) AS n,
        unnest(ids) AS bill_id,
        unnest(wordings) AS wording
    FROM matched
)
SELECT transcript_id, bill_id, count(*) AS n_references, arg_min(wording, n) AS wording
FROM citations
ANTI JOIN bill_mentions USING (transcript_id, bill_id)
GROUP BY transcript_id, bill_id
