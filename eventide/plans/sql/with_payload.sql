WITH f AS (
  SELECT event_id,
    CASE WHEN json_type(payload, '$.id') = 'VARCHAR' THEN json_extract_string(payload, '$.id') END AS payload_id,
    CASE WHEN json_type(payload, '$.type') = 'VARCHAR' THEN json_extract_string(payload, '$.type') END AS type,
    CASE WHEN json_type(payload, '$.userId') = 'VARCHAR' THEN json_extract_string(payload, '$.userId') END AS user_id,
    CASE WHEN json_type(payload, '$.sessionId') = 'VARCHAR' THEN json_extract_string(payload, '$.sessionId') END AS session_id,
    CASE WHEN json_type(payload, '$.props.path') = 'VARCHAR' THEN json_extract_string(payload, '$.props.path') END AS path,
    CASE WHEN json_type(payload, '$.props.country') = 'VARCHAR' THEN json_extract_string(payload, '$.props.country') END AS country,
    CASE WHEN json_type(payload, '$.props.amount') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
         THEN CAST(json_extract(payload, '$.props.amount') AS DOUBLE) END AS amount
  FROM event_store
)
SELECT event_id, payload_id, coalesce(payload_id = event_id, false) AS id_matches,
  type, user_id, session_id, path, country, amount
FROM f
