-- uses: clean_events, pair_frequencies
WITH RECURSIVE links AS (
    SELECT
        council_id, unnest([author_1, author_2]) AS author, unnest([author_2, author_1]) AS partner
    FROM pair_frequencies
    WHERE frequency >= 3
), reached AS (
    SELECT council_id, author, author AS origin FROM clean_events WHERE author IS NOT NULL
    UNION
    SELECT council_id, partner, origin FROM reached JOIN links USING (council_id, author)
)
SELECT *, count(*) OVER (PARTITION BY council_id, bloc) AS bloc_size
FROM (SELECT council_id, author, min(origin) AS bloc FROM reached GROUP BY ALL)
