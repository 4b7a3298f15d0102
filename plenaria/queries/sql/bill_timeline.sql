-- uses: clean_events
SELECT
    row_id, council_id, bill_id,
    row_number() OVER (PARTITION BY council_id, bill_id ORDER BY session_date, row_id) AS step,
    session_date,
    status,
    CASE status
        WHEN 'Aprovado (Votação Simbólica)' THEN '✅'
        WHEN 'Rejeitado' THEN '❌'
        WHEN 'Encaminhado para Comissão' THEN '📤'
        WHEN 'Em Discussão' THEN '💬'
        WHEN 'Não identificado' THEN '❓'
        ELSE '📋'
    END AS marker,
    source_file
FROM clean_events
