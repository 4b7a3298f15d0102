-- uses: roll_call_blocks
WITH cut AS (
    -- A clause starts at every "presente" or "ausente". Capitals cannot occur in the lowered text,
    -- so "B" can mark the edges of words and "X" the start of a clause.
    SELECT
        transcript_id, council_id,
        string_split(replace(regexp_replace(
            regexp_replace(lower(roll_call), '[^\pL\pN_]', 'B\0B', 'g'),
            'B((?:pre|au)sentes?)B', 'X\1', 'g'
        ), 'B', ''), 'X') AS pieces
    FROM transcripts
    JOIN roll_call_blocks USING (transcript_id)
), clauses AS (
    SELECT
        *,
        '^(presente|ausente)(?:s|[\t-\r\x85\pZ]*:|[\t-\r\x85\pZ]+[oa]s?[\t-\r\x85\pZ])' AS leads,
        regexp_extract(piece, leads, 1) AS heading,
        regexp_extract(piece, '^(?:[\t-\r\x85\pZ][ds]ra?\.|[^.;])*') AS listing,
        if(regexp_matches(next_piece, leads), '', regexp_extract(next_piece, '^(pre|au)sente'))
            AS answer,
        regexp_replace(piece, '[,:?\t-\r\x85\pZ]+$', '') AS calling
    FROM (
        SELECT
            transcript_id, council_id, generate_subscripts(pieces, 1) AS clause_no,
            unnest(pieces) AS piece, unnest(pieces[2:]) AS next_piece
        FROM cut
    )
), sightings AS (
    SELECT
        *,
        answer <> ''
            AND ends_with('B' || regexp_replace(calling, '[^\pL\pN_]', 'B\0B', 'g') || 'B', key)
            AS is_last,
        heading <> '' AND contains(regexp_replace(listing, '[^\pL\pN_]', 'B\0B', 'g') || 'B', key)
            AS is_listed
    FROM clauses
    JOIN (
        SELECT *, 'B' || regexp_replace(lower(spoken), '[^\pL\pN_]', 'B\0B', 'g') || 'B' AS key
        FROM (SELECT * EXCLUDE (aliases), unnest(aliases) AS spoken FROM roster)
        WHERE spoken <> ''
    ) USING (council_id)
    WHERE contains(piece, lower(spoken))
), called AS (
    SELECT * FROM sightings WHERE is_last
    QUALIFY length(key) = max(length(key)) OVER (PARTITION BY transcript_id, clause_no)
), verdicts AS (
    SELECT
        *,
        count(DISTINCT member_id) OVER (PARTITION BY transcript_id, clause_no, key) = 1 AS is_sure
    FROM (
        SELECT *, answer AS verdict FROM called
        UNION ALL
        SELECT *, heading FROM sightings
        ANTI JOIN called USING (transcript_id, clause_no, member_id)
        WHERE is_listed
    )
)
SELECT
    transcript_id, member_id, member_name,
    bool_or(is_sure) AND bool_and(verdict = 'ausente') AS is_certain
FROM verdicts
GROUP BY ALL
HAVING bool_or(verdict = 'ausente') AND NOT bool_or(verdict = 'presente' AND is_sure)
