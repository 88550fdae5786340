WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, chunk_id, page_seq ORDER BY committed_at, batch_id) AS rn,
    count(DISTINCT batch_id) OVER (PARTITION BY run_id, chunk_id, page_seq) AS commits,
    count(*) OVER (PARTITION BY run_id, chunk_id, page_seq) AS rows
  FROM commit_log
)
SELECT run_id, chunk_id, page_seq, batch_id, fetched, inserted, last_ts, next_cursor, exhausted,
  CAST(commits AS BIGINT) AS commits, CAST(rows AS BIGINT) AS rows
FROM ranked WHERE rn = 1
