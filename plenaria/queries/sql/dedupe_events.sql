SELECT *
FROM bill_events
QUALIFY row_id = min(row_id) OVER (PARTITION BY council_id, bill_id, source_file)
