-- uses: clean_events
SELECT row_id, council_id, session_date, bill_id, author, status, source_file
FROM clean_events
WHERE session_date BETWEEN DATE '2024-03-01' AND DATE '2026-06-30'
    AND author IN ('Brunundilha', 'Lúcia Torvubral', 'Poder Executivo', 'Mesa Diretora')
    AND status IN ('Aprovado (Votação Simbólica)', 'Rejeitado', 'Em Discussão')
    AND regexp_matches(bill_id, '(?i)^pl|/202[45]')
