WITH matched AS (
    SELECT
        transcript_id,
        regexp_replace(text, '[\t-\r\x85\pZ]', ' ', 'g') AS spaced,
        '(?i)(?:Projeto +de +Lei|PL) +(?:n[úº]mero|n[úº])? *([0-9]{1,3}/202[4-6])' AS pattern,
        regexp_extract_all(spaced, pattern) AS wordings,
        regexp_extract_all(spaced, pattern, 1) AS ids,
        regexp_split_to_array('.' || spaced, pattern) AS gaps
    FROM transcripts
), pieces AS (
    SELECT
        transcript_id,
        generate_subscripts(ids, 1) AS n,
        unnest(ids) AS bill_id,
        length(unnest(wordings)) AS own_length,
        length(unnest(gaps)) AS gap_length
    FROM matched
)
SELECT
    transcript_id,
    n::INT AS mention_no,
    bill_id,
    (sum(gap_length + own_length) OVER so_far - own_length - 1)::INT AS pos
FROM pieces
WHERE bill_id IS NOT NULL
WINDOW so_far AS (PARTITION BY transcript_id ORDER BY n)
