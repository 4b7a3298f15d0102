-- uses: classify_status
WITH latest AS (
    SELECT transcript_id, bill_id, arg_max(reviewed_status, review_id) AS label
    FROM status_reviews
    WHERE reviewed_status IN (
        'Aprovado (Votação Simbólica)', 'Rejeitado', 'Encaminhado para Comissão',
        'Em Discussão', 'Não identificado'
    )
    GROUP BY ALL
)
SELECT
    rule_no,
    status,
    count(*) AS n_mentions,
    count(label) AS n_labelled,
    count(*) FILTER (label = status) AS n_right,
    100.0 * n_right / nullif(n_labelled, 0) AS accuracy_pct
FROM classify_status
LEFT JOIN latest USING (transcript_id, bill_id)
GROUP BY rule_no, status
