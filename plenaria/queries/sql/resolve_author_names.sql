-- uses: author_spellings
-- levenshtein counts bytes here, so this holds for names that fold to ASCII.
WITH fits AS (
    SELECT
        council_id, author, member_id, member_name,
        strip_accents(lower(member_name)) AS official,
        CASE
            WHEN folded = official THEN 1
            WHEN folded IN [strip_accents(lower(a)) FOR a IN aliases] THEN 2
            WHEN starts_with(official, folded || ' ') THEN 3
            WHEN levenshtein(folded, official) = 1 THEN 4
        END AS rule
    FROM author_spellings
    JOIN roster USING (council_id)
    QUALIFY rule = min(rule) OVER (PARTITION BY council_id, author)
)
SELECT
    council_id, author, n_events,
    coalesce(['name', 'alias', 'prefix', 'typo'][rule], 'none') AS match_rule,
    count(member_id)::INT AS n_candidates,
    min(member_id) AS member_id,
    arg_min(member_name, member_id) AS member_name
FROM author_spellings
LEFT JOIN fits USING (council_id, author)
GROUP BY ALL
