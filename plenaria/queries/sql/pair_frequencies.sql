-- uses: session_pairs
SELECT
    council_id,
    least(p.author_1, p.author_2) AS author_1,
    greatest(p.author_1, p.author_2) AS author_2,
    count(*) AS frequency,
    count(*) FILTER (p.author_1 < p.author_2) AS n_first,
    count(*) FILTER (p.author_1 > p.author_2) AS n_second
FROM session_pairs AS p
GROUP BY 1, 2, 3
