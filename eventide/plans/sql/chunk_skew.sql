WITH ids AS (
  SELECT run_id, range_lo, range_hi, chunk_count, unnest(range(chunk_count)) AS i FROM ingest_runs
), layout AS (
  SELECT run_id, chunk_count, range_lo, range_hi, CAST(i AS INTEGER) AS chunk_id,
    CAST(floor(range_lo + ((range_hi - range_lo)::DOUBLE / chunk_count) * i) AS BIGINT) AS s,
    CASE WHEN i = chunk_count - 1 THEN range_hi + 1
         ELSE CAST(floor(range_lo + ((range_hi - range_lo)::DOUBLE / chunk_count) * (i + 1)) AS BIGINT) END AS e
  FROM ids
), counted AS (
  SELECT l.run_id, l.chunk_id, l.chunk_count,
    CAST(count(es.event_id) AS BIGINT) AS events
  FROM layout l LEFT JOIN event_store es
    ON es.timestamp_ms BETWEEN l.range_lo AND l.range_hi AND es.timestamp_ms >= l.s AND es.timestamp_ms < l.e
  GROUP BY ALL
), totals AS (SELECT run_id, sum(events) AS t FROM counted GROUP BY run_id)
SELECT c.run_id, c.chunk_id, c.events,
  CASE WHEN t > 0 THEN c.events / t END AS share,
  CASE WHEN t > 0 THEN c.events / (t / c.chunk_count) END AS skew
FROM counted c JOIN totals USING (run_id)
