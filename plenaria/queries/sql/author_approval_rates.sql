-- uses: author_profile
SELECT council_id, author, n_events, n_approved, approval_pct
FROM author_profile
WHERE n_events >= 3
