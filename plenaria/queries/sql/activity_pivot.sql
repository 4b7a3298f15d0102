-- uses: clean_events
SELECT
    council_id,
    session_month,
    session_year,
    split_part('Jan Fev Mar Abr Mai Jun Jul Ago Set Out Nov Dez', ' ', session_month) AS month_label,
    count(bill_id) AS n_events
FROM (SELECT DISTINCT council_id, session_month FROM clean_events)
JOIN (SELECT DISTINCT council_id, session_year FROM clean_events) USING (council_id)
LEFT JOIN clean_events USING (council_id, session_month, session_year)
GROUP BY ALL
