WITH l AS (
  SELECT DATE '1970-01-01' + CAST(floor(timestamp_ms / 86400000) AS INTEGER) AS day,
    (epoch_us(ingested_at) - timestamp_ms * 1000) / 1e6 AS lag
  FROM event_store
)
SELECT day, CAST(count(*) AS BIGINT) AS events, min(lag) AS min_lag, avg(lag) AS avg_lag, max(lag) AS max_lag
FROM l GROUP BY day
