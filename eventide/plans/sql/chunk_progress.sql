WITH d AS (SELECT DISTINCT * FROM commit_log),
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, chunk_id ORDER BY page_seq, committed_at, batch_id) AS rk FROM d
)
SELECT run_id, chunk_id, max(chunk_start_ts) AS chunk_start_ts, max(chunk_end_ts) AS chunk_end_ts,
  CAST(count(DISTINCT page_seq) AS BIGINT) AS pages, CAST(sum(fetched) AS BIGINT) AS fetched,
  CAST(sum(inserted) AS BIGINT) AS inserted,
  first(next_cursor ORDER BY rk DESC) AS cursor,
  max_by(last_ts, CASE WHEN last_ts IS NOT NULL THEN rk END) AS last_ts,
  bool_or(exhausted) AS exhausted,
  CASE WHEN bool_or(exhausted) THEN 'completed' ELSE 'running' END AS status,
  max(committed_at) AS updated_at
FROM r GROUP BY run_id, chunk_id
