SELECT CAST(row_number() OVER (ORDER BY event_id) AS BIGINT) AS line_no, event_id FROM event_store
