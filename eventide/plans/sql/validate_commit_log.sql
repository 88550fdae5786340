WITH ids AS (
  SELECT run_id, range_lo, range_hi, chunk_count, unnest(range(chunk_count)) AS i FROM ingest_runs
), layout AS (
  SELECT run_id, CAST(i AS INTEGER) AS chunk_id,
    CAST(floor(range_lo + ((range_hi - range_lo)::DOUBLE / chunk_count) * i) AS BIGINT) AS s,
    CASE WHEN i = chunk_count - 1 THEN range_hi + 1
         ELSE CAST(floor(range_lo + ((range_hi - range_lo)::DOUBLE / chunk_count) * (i + 1)) AS BIGINT) END AS e
  FROM ids
), rows AS (
  SELECT c.*, r.run_id IS NOT NULL AS known, l.s, l.e, l.chunk_id IS NOT NULL AS in_layout
  FROM commit_log c LEFT JOIN ingest_runs r USING (run_id)
  LEFT JOIN layout l ON l.run_id = c.run_id AND l.chunk_id = c.chunk_id
), p AS (
  SELECT batch_id, 'unknown_run' AS problem FROM rows WHERE NOT known
  UNION ALL SELECT batch_id, 'bounds_mismatch' FROM rows
    WHERE known AND (NOT in_layout OR chunk_start_ts <> s OR chunk_end_ts <> e)
  UNION ALL SELECT batch_id, 'negative_count' FROM rows WHERE fetched < 0 OR inserted < 0
  UNION ALL SELECT batch_id, 'inserted_gt_fetched' FROM rows WHERE inserted > fetched
  UNION ALL SELECT batch_id, 'exhausted_with_cursor' FROM rows WHERE exhausted AND next_cursor IS NOT NULL
  UNION ALL SELECT batch_id, 'open_without_cursor' FROM rows WHERE NOT exhausted AND next_cursor IS NULL
)
SELECT DISTINCT batch_id, problem FROM p
