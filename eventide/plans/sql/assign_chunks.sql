WITH ids AS (
  SELECT run_id, range_lo, range_hi, chunk_count, unnest(range(chunk_count)) AS i FROM ingest_runs
), layout AS (
  SELECT run_id, range_lo, range_hi, CAST(i AS INTEGER) AS chunk_id,
    CAST(floor(range_lo + ((range_hi - range_lo)::DOUBLE / chunk_count) * i) AS BIGINT) AS s,
    CASE WHEN i = chunk_count - 1 THEN range_hi + 1
         ELSE CAST(floor(range_lo + ((range_hi - range_lo)::DOUBLE / chunk_count) * (i + 1)) AS BIGINT) END AS e
  FROM ids
)
SELECT l.run_id, es.event_id, l.chunk_id
FROM event_store es JOIN layout l
  ON es.timestamp_ms BETWEEN l.range_lo AND l.range_hi AND es.timestamp_ms >= l.s AND es.timestamp_ms < l.e
