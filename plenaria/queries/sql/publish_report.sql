-- uses: trimmed_events
WITH published AS (
    SELECT e.*, day
    FROM bill_events AS e
    JOIN trimmed_events USING (row_id)
    WHERE day IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY e.council_id, e.bill_id, e.source_file)
), figures AS (
    SELECT
        council_id,
        count(*) AS n,
        1000 * count(*) FILTER (
            status IS DISTINCT FROM 'Não identificado'
            AND attendees IS DISTINCT FROM 'Chamada não identificada'
        ) AS scaled,
        scaled // n + (2 * (scaled % n) + scaled // n % 2 > n)::INT AS per_mille,
        MAP {
            'Total de Registros': n::VARCHAR,
            'PLs Únicos': count(DISTINCT bill_id)::VARCHAR,
            'Autores Únicos': count(DISTINCT author)::VARCHAR,
            'Data Inicial': strftime(min(day), '%d/%m/%Y'),
            'Data Final': strftime(max(day), '%d/%m/%Y'),
            'Período (dias)': (max(day) - min(day))::VARCHAR,
            'Aprovados': count(*) FILTER (status LIKE '%Aprovado%')::VARCHAR,
            'Em Discussão': count(*) FILTER (status = 'Em Discussão')::VARCHAR,
            'Encaminhados': count(*) FILTER (status LIKE '%Encaminhado%')::VARCHAR,
            'Não Identificados': count(*) FILTER (status = 'Não identificado')::VARCHAR,
            'Qualidade (%)': format('{}.{}%', per_mille // 10, per_mille % 10)
        } AS metrics
    FROM published
    GROUP BY council_id
)
SELECT
    council_id,
    unnest(range(1, 12))::INT AS position,
    unnest(map_keys(metrics)) AS metric,
    unnest(map_values(metrics)) AS metric_value
FROM figures
