-- uses: trimmed_events
-- Each council's distinct authors, also in lower case and without accents.
SELECT council_id, author, count(*) AS n_events, strip_accents(lower(author)) AS folded
FROM trimmed_events
WHERE author <> ''
GROUP BY ALL
