WITH run AS (SELECT * FROM ingest_runs ORDER BY started_at DESC, run_id DESC LIMIT 1),
ids AS (SELECT run_id, range_lo, range_hi, chunk_count, unnest(range(chunk_count)) AS i FROM run),
layout AS (
  SELECT run_id, CAST(i AS INTEGER) AS chunk_id,
    CAST(floor(range_lo + ((range_hi - range_lo)::DOUBLE / chunk_count) * i) AS BIGINT) AS chunk_start_ts,
    CASE WHEN i = chunk_count - 1 THEN range_hi + 1
         ELSE CAST(floor(range_lo + ((range_hi - range_lo)::DOUBLE / chunk_count) * (i + 1)) AS BIGINT) END AS chunk_end_ts
  FROM ids
),
d AS (SELECT DISTINCT * FROM commit_log WHERE run_id IN (SELECT run_id FROM run)),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, chunk_id ORDER BY page_seq, committed_at, batch_id) AS rk FROM d),
s AS (
  SELECT run_id, chunk_id, bool_or(exhausted) AS done,
    first(next_cursor ORDER BY rk DESC) AS cur, first(page_seq ORDER BY rk DESC) AS seq,
    max_by(last_ts, CASE WHEN last_ts IS NOT NULL THEN rk END) AS lts
  FROM r GROUP BY ALL
)
SELECT l.run_id, l.chunk_id, l.chunk_start_ts, l.chunk_end_ts,
  CASE WHEN s.done THEN 'skip' WHEN s.chunk_id IS NOT NULL THEN 'continue' ELSE 'start' END AS action,
  CASE WHEN NOT s.done THEN s.cur END AS resume_cursor,
  CASE WHEN s.done THEN NULL WHEN s.chunk_id IS NOT NULL THEN coalesce(s.lts, l.chunk_end_ts) ELSE l.chunk_end_ts END AS resume_ts,
  CAST(CASE WHEN s.done THEN NULL WHEN s.chunk_id IS NOT NULL THEN s.seq + 1 ELSE 0 END AS BIGINT) AS next_page_seq
FROM layout l LEFT JOIN s ON s.run_id = l.run_id AND s.chunk_id = l.chunk_id
