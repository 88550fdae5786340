WITH o AS (
  SELECT run_id, range_lo, range_hi, chunk_count,
    lag(run_id) OVER w AS prev_run_id, lag(range_lo) OVER w AS plo, lag(range_hi) OVER w AS phi,
    lag(chunk_count) OVER w AS pn
  FROM ingest_runs WINDOW w AS (ORDER BY started_at, run_id)
)
SELECT run_id, prev_run_id,
  coalesce(prev_run_id IS NOT NULL AND (plo <> range_lo OR phi <> range_hi OR pn <> chunk_count), false) AS reset_needed
FROM o
