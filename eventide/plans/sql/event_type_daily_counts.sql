SELECT
  DATE '1970-01-01' + CAST(floor(timestamp_ms / 86400000) AS INTEGER) AS day,
  CASE WHEN json_type(payload, '$.type') = 'VARCHAR' THEN json_extract_string(payload, '$.type') END AS type,
  CAST(count(*) AS BIGINT) AS events,
  CAST(count(DISTINCT CASE WHEN json_type(payload, '$.userId') = 'VARCHAR'
                           THEN json_extract_string(payload, '$.userId') END) AS BIGINT) AS users
FROM event_store
GROUP BY ALL
