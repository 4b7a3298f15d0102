SELECT
    transcript_id,
    nullif(
        regexp_extract(
            text,
            '(?is)chamada[\t-\r\x85\pZ]+dos[\t-\r\x85\pZ]+vereadores'
                || '.*?(?:questão|peço|execução|hino)'
        ),
        ''
    ) AS roll_call
FROM transcripts
