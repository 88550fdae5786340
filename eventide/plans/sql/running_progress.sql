WITH d AS (SELECT DISTINCT * FROM commit_log)
SELECT run_id, chunk_id, page_seq, batch_id,
  CAST(sum(fetched) OVER w AS BIGINT) AS cum_fetched,
  CAST(sum(inserted) OVER w AS BIGINT) AS cum_inserted,
  last_value(last_ts IGNORE NULLS) OVER w AS carried_last_ts
FROM d
WINDOW w AS (PARTITION BY run_id, chunk_id ORDER BY page_seq, committed_at, batch_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
