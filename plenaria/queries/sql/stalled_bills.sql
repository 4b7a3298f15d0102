-- uses: clean_events
SELECT
    council_id,
    bill_id,
    last(status ORDER BY session_date, row_id)
        FILTER (status NOT IN ('', 'Não identificado')) AS known_status,
    max(session_date) AS last_date,
    (latest - last_date)::INT AS days_idle
FROM (SELECT *, max(session_date) OVER (PARTITION BY council_id) AS latest FROM clean_events)
WHERE bill_id <> ''
GROUP BY council_id, bill_id, latest
HAVING known_status IN ('Encaminhado para Comissão', 'Em Discussão') AND days_idle > 90
