WITH p AS (SELECT DISTINCT page_id, run_id, chunk_id, http_status, fetched_at FROM feed_pages)
SELECT run_id, chunk_id, http_status, CAST(count(*) AS BIGINT) AS pages,
  min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM p GROUP BY ALL
