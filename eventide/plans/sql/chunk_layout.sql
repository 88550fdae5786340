WITH ids AS (
  SELECT run_id, range_lo, range_hi, chunk_count, unnest(range(chunk_count)) AS i FROM ingest_runs
)
SELECT run_id, CAST(i AS INTEGER) AS chunk_id,
  CAST(floor(range_lo + ((range_hi - range_lo)::DOUBLE / chunk_count) * i) AS BIGINT) AS chunk_start_ts,
  CASE WHEN i = chunk_count - 1 THEN range_hi + 1
       ELSE CAST(floor(range_lo + ((range_hi - range_lo)::DOUBLE / chunk_count) * (i + 1)) AS BIGINT)
  END AS chunk_end_ts
FROM ids
