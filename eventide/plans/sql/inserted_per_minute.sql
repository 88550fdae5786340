WITH d AS (SELECT DISTINCT * FROM commit_log),
m AS (
  SELECT run_id, date_trunc('minute', committed_at) AS minute, CAST(count(*) AS BIGINT) AS pages,
    CAST(sum(inserted) AS BIGINT) AS inserted
  FROM d GROUP BY ALL
)
SELECT run_id, minute, pages, inserted,
  CAST(sum(inserted) OVER (PARTITION BY run_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_inserted
FROM m
