-- Where each alias occurs in its council's transcripts, and whether a word boundary lies at each end.
WITH cut AS (
    SELECT
        transcript_id, member_id, member_name, spoken,
        string_split(lowered, spoken) AS pieces
    FROM (SELECT transcript_id, council_id, lower(text) AS lowered FROM transcripts)
    JOIN (SELECT DISTINCT * EXCLUDE (aliases), lower(unnest(aliases)) AS spoken FROM roster)
        USING (council_id)
    WHERE spoken <> '' AND contains(lowered, spoken)
), between_pieces AS (
    SELECT
        * EXCLUDE (pieces),
        len(pieces) - 1 AS n_occurrences,
        unnest(range(1, len(pieces))) AS n,
        unnest(pieces[:-2]) AS piece_before,
        unnest(pieces[2:]) AS piece_after
    FROM cut
)
SELECT
    transcript_id, member_id, member_name, spoken,
    sum(length(piece_before || spoken))
        OVER (PARTITION BY transcript_id, member_id, spoken ORDER BY n)::INT AS end_pos,
    (end_pos - length(spoken))::INT AS start_pos,
    NOT regexp_matches(right(if(n > 1, spoken, '') || piece_before, 1), '[\pL\pN_]') AS starts_word,
    NOT regexp_matches(left(piece_after || if(n < n_occurrences, spoken, ''), 1), '[\pL\pN_]')
        AS ends_word
FROM between_pieces
