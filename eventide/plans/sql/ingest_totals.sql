WITH d AS (SELECT DISTINCT * FROM commit_log),
c AS (SELECT run_id, chunk_id, bool_or(exhausted) AS ex FROM d GROUP BY ALL),
t AS (
  SELECT run_id, CAST(sum(fetched) AS BIGINT) AS total_fetched, CAST(sum(inserted) AS BIGINT) AS total_inserted,
    min(committed_at) AS first_commit_at, max(committed_at) AS last_commit_at
  FROM d GROUP BY run_id
)
SELECT t.run_id, total_fetched, total_inserted,
  CAST((SELECT count(*) FROM c WHERE c.run_id = t.run_id AND NOT c.ex) AS BIGINT) AS active_chunks,
  first_commit_at, last_commit_at,
  (epoch_us(last_commit_at) - epoch_us(r.started_at)) / 1e6 AS elapsed_seconds
FROM t LEFT JOIN ingest_runs r USING (run_id)
