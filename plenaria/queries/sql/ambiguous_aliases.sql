SELECT
    council_id,
    spoken AS "alias",
    count(DISTINCT member_id) AS n_members,
    arg_min(member_name, member_id) AS credited_member
FROM (SELECT *, lower(unnest(aliases)) AS spoken FROM roster)
WHERE spoken <> ''
GROUP BY ALL
HAVING n_members > 1
