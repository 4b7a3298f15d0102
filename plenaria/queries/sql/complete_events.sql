SELECT *
FROM bill_events
WHERE status IS DISTINCT FROM 'Não identificado'
    AND attendees IS DISTINCT FROM 'Chamada não identificada'
