-- uses: mention_contexts
SELECT
    transcript_id,
    bill_id,
    CASE
        WHEN spoken LIKE '%' || bill_id || '%aprovado%' THEN 1
        WHEN regexp_matches(spoken, 'em\s+votação.*aprovado') THEN 2
        WHEN spoken LIKE '%rejeitado%' THEN 3
        WHEN regexp_matches(spoken, 'encaminhad[oa]s?\s+(?:para|à|às)\s+(?:comiss[ãõ]|ccj)') THEN 4
        WHEN regexp_matches(spoken, 'em\s+discuss[ãa]o') THEN 5
        ELSE 6
    END AS rule_no,
    [
        'Aprovado (Votação Simbólica)', 'Aprovado (Votação Simbólica)', 'Rejeitado',
        'Encaminhado para Comissão', 'Em Discussão', 'Não identificado'
    ][rule_no] AS status
FROM (
    SELECT *, regexp_replace(lower(context), '[\v\x85\pZ]', ' ', 'g') AS spoken FROM mention_contexts
)
