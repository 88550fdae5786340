SELECT run_id, chunk_id, page_seq, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT batch_id) AS BIGINT) AS batches,
  CAST(count(*) - count(DISTINCT batch_id) AS BIGINT) AS replayed_rows,
  CAST(count(DISTINCT batch_id) - 1 AS BIGINT) AS recommits
FROM commit_log GROUP BY run_id, chunk_id, page_seq HAVING count(*) > 1
