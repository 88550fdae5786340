"""Long series, extreme times, replays and odd ids. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.functions.json import parse
from eventide.functions.timestamps import normalize_timestamp
from eventide.operators import chunks
from eventide.plans import load, store

ROW = "event_id string, timestamp_ms long, payload string, ingested_at timestamp"
NOW = dt.datetime(2026, 1, 10)


def tables(spark, path, rows):
    spark.createDataFrame(rows, ROW).write.parquet(f"{path}/event_store.parquet")
    return str(path)


def test_reports_survive_extreme_times(spark, tmp_path):
    item = '{"id":"a","type":"t","userId":"u"}'
    path = tables(spark, tmp_path, [("a", 9 * 10**18, item, NOW), ("b", 1768000000000, item, NOW)])
    for job in (store.ingest_lag_stats, store.event_type_daily_counts, store.user_daily_counts, store.ingest_lag_quantiles_approx):
        assert sorted(r.day is None for r in job(spark, path).collect()) == [False, True]


def test_exported_ids_with_line_breaks(spark, tmp_path):
    ids = ["a\nb", "a\\nb", "c\r", "\\", "plain"]
    path = tables(spark, tmp_path, [(i, 1, "{}", NOW) for i in ids])
    assert [r.event_id for r in load.export_event_ids(spark, path).orderBy("line_no").collect()] == sorted(ids)


def test_balanced_bounds_when_events_crowd_or_lack(spark, tmp_path):
    path = tables(spark, tmp_path, [(str(i), 1000, "{}", NOW) for i in range(9)])
    for lo, hi in ((0, 1000), (1001, 2000)):
        rows = store.balanced_chunk_bounds_approx(spark, path, lo=lo, hi=hi, n=8).orderBy("chunk_id").collect()
        starts = [r.chunk_start_ts for r in rows]
        assert len(rows) == 8 and starts == sorted(set(starts)) and starts[0] == lo and rows[-1].chunk_end_ts == hi + 1
        assert sum(r.events for r in rows) == (9 if lo == 0 else 0)


def test_texts_that_only_look_like_times(spark):
    raw = {'"1768000000\\n"': None, '"2026-01-10 02:00:00 Europe/Paris"': None, '"2026-01-10T02:00:00.5+01:00"': 1768006800500,
           '"2026-01-10"': 1768003200000, "9.21e18": 9210000000000000000, "1e19": None}
    df = spark.createDataFrame([(k,) for k in raw], "raw string").select("raw", normalize_timestamp(parse(F.col("raw"))).alias("ms"))
    assert {r.raw: r.ms for r in df.collect()} == raw


def test_one_bound_is_an_error(spark):
    with pytest.raises(ValueError):
        chunks.filter_range(spark.range(1), start=3)


def test_offsets_and_commas_in_times(spark):
    from eventide.functions.timestamps import ms_from_text

    times = {"Sat, 10 Jan 2026 02:00:00 +0200": 1768003200000, "10 Jan 2026 00:00:00 GMT": 1768003200000,
             "2026-01-10T02:00:00,5Z": 1768010400500, "2026-01-10T02:00:00.5Z": 1768010400500, "Sat, 10 Jan 2026": None, "1,5": None}
    rows = spark.createDataFrame([(t,) for t in times], "t string").select("t", ms_from_text(F.col("t")))
    assert dict(map(tuple, rows.collect())) == times
