-- uses: month_names
WITH phrases AS (
    SELECT
        transcript_id,
        regexp_extract_all(
            regexp_replace(lower(left(text, 5000)), '[\t-\r\x85\pZ]+', ' ', 'g'),
            '\d\d? de (?:janeiro|fevereiro|março|abril|maio|junho|julho|agosto|setembro|outubro'
                || '|novembro|dezembro) de 202[4-6]'
        ) AS found
    FROM transcripts
), chosen AS (
    SELECT
        transcript_id,
        [
            string_split(phrase, ' de ')
            FOR phrase IN found IF split_part(phrase, ' ', 1)::INT BETWEEN 1 AND 31
        ][1] AS parts
    FROM phrases
)
SELECT transcript_id, try_cast(parts[3] || '-' || month_no || '-' || parts[1] AS DATE) AS body_date
FROM chosen
LEFT JOIN month_names ON month_name = parts[2]
