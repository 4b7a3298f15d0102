SELECT
    transcript_id,
    nullif(regexp_extract(text, 'Projeto de Lei n[º°] ([0-9]+/[0-9]{4})', 1), '') AS bill_id
FROM transcripts
