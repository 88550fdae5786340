SELECT CAST(count(*) AS BIGINT) AS stored_events, CAST(3000000 AS BIGINT) AS target,
  100.0 * count(*) / 3000000 AS percent
FROM event_store
