-- uses: author_spellings
-- levenshtein counts bytes here, so this holds for names that fold to ASCII.
WITH RECURSIVE links AS (
    SELECT council_id, a.author, b.author AS other
    FROM author_spellings AS a
    JOIN author_spellings AS b USING (council_id)
    WHERE levenshtein(a.folded, b.folded) <= 1
        OR starts_with(a.folded, b.folded || ' ')
        OR starts_with(b.folded, a.folded || ' ')
), reached AS (
    SELECT council_id, author, author AS origin, n_events AS weight FROM author_spellings
    UNION
    SELECT council_id, other, origin, weight FROM reached JOIN links USING (council_id, author)
)
SELECT
    council_id, author, n_events,
    first(origin ORDER BY weight DESC, origin) AS main_spelling,
    count(*) AS group_size
FROM reached
JOIN author_spellings USING (council_id, author)
GROUP BY ALL
