WITH users AS (
  SELECT json_extract_string(payload, '$.userId') AS user_id, CAST(count(*) AS BIGINT) AS events
  FROM event_store
  WHERE json_type(payload, '$.userId') = 'VARCHAR'
  GROUP BY 1
), total AS (SELECT count(*) AS n FROM event_store)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id ASC) AS INTEGER) AS rank,
  user_id, events, events / n AS share
FROM users, total
ORDER BY events DESC, user_id ASC
LIMIT 10
