WITH d AS (SELECT DISTINCT * FROM commit_log),
c AS (SELECT run_id, chunk_id, bool_or(exhausted) AS ex, max(committed_at) AS last_commit_at FROM d GROUP BY ALL),
k AS (SELECT run_id, max(committed_at) AS clock FROM d GROUP BY run_id)
SELECT c.run_id, c.chunk_id, c.last_commit_at,
  (epoch_us(k.clock) - epoch_us(c.last_commit_at)) / 1e6 AS idle_seconds
FROM c JOIN k USING (run_id)
WHERE NOT c.ex AND (epoch_us(k.clock) - epoch_us(c.last_commit_at)) / 1e6 > 15 * 60
