-- uses: trimmed_events
WITH checked AS (
    SELECT
        row_id,
        council_id,
        day IS NULL AS bad_date,
        year(day) NOT BETWEEN 2024 AND 2026 AS date_out_of_range,
        NOT regexp_full_match(coalesce(bill_id, ''), '[0-9]{1,3}/202[4-6]') AS bad_bill,
        coalesce(author, '') = '' AS missing_author,
        coalesce(status, '') NOT IN (
            'Aprovado (Votação Simbólica)', 'Rejeitado', 'Encaminhado para Comissão',
            'Em Discussão', 'Não identificado'
        ) AS unknown_status,
        coalesce(source_file, '') = '' AS missing_source,
        row_id > min(row_id) OVER (PARTITION BY council_id, bill_id, source_file) AS repeated_key
    FROM trimmed_events
)
SELECT row_id, rule_name, council_id
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (row_id, council_id)) INTO NAME rule_name VALUE broken)
WHERE broken
