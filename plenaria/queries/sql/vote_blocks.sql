WITH matched AS (
    SELECT
        transcript_id,
        '(?is)(votação do projeto.*?)(aprovado|rejeitado|encaminhado para comissão)' AS pattern,
        regexp_extract_all(text, pattern, 1) AS blocks,
        regexp_extract_all(text, pattern, 2) AS closings
    FROM transcripts
)
SELECT
    transcript_id,
    generate_subscripts(blocks, 1)::INT AS block_no,
    unnest(blocks) AS block,
    lower(unnest(closings)) AS closed_by
FROM matched
