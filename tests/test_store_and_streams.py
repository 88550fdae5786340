"""Event store commits, stream restarts and agreement between batch and stream loads."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from eventide.plans import landing, load, progress
from eventide.sources import landed
from eventide.streaming import ingest

from .compare import assert_same
from .conftest import data_dir


def fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def test_a_changed_layout_scans_again(spark):
    from eventide.operators import chunks as C

    tables = data_dir("sf0.01")
    log = progress._log(spark, tables).select(
        "run_id", "chunk_id", "page_seq", "committed_at", "batch_id", "next_cursor", "last_ts", "exhausted")
    runs = landed.ingest_runs(spark, tables)
    # A new layout is a new run: none of the old progress applies to it.
    changed = runs.limit(1).withColumn("run_id", F.lit("new-layout")).withColumn("chunk_count", F.lit(5))
    plan = progress.resume_plan(C.chunk_layout(changed).select(
        "run_id", "chunk_id", "chunk_start_ts", "chunk_end_ts"), log).collect()
    assert len(plan) == 5 and {r.action for r in plan} == {"start"}
    assert all(r.resume_ts == r.chunk_end_ts and r.next_page_seq == 0 for r in plan)


def _split_landing(tables, parts):
    """Copy the landed pages into ``parts`` files in landing order."""
    folder = fresh("landing-")
    table = pq.read_table(f"{tables}/feed_pages.parquet")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:04d}.parquet")
    return folder


def test_dedupe_stream_emits_each_id_once_across_restarts(spark):
    tables = data_dir("odd")
    landing_dir = _split_landing(tables, 4)
    work = fresh("dedupe-")
    ingest.dedupe_pages_stream(spark, landing_dir, f"{work}/out", f"{work}/ck", files_per_trigger=1)
    ingest.dedupe_pages_stream(spark, landing_dir, f"{work}/out", f"{work}/ck", files_per_trigger=1)
    out = spark.read.parquet(f"{work}/out")
    ids = {r.event_id for r in landing.dedupe_events(spark, tables).collect()}
    assert out.count() == len(ids)
    assert {r.event_id for r in out.collect()} == ids


def test_progress_stream_equals_batch_progress(spark):
    tables = data_dir("odd")
    folder = fresh("log-")
    table = pq.read_table(f"{tables}/commit_log.parquet")
    step = -(-table.num_rows // 5)
    for i in range(5):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:04d}.parquet")
    work = fresh("progress-")
    ingest.progress_log_stream(spark, folder, f"{work}/out", f"{work}/ck", files_per_trigger=2)
    ingest.progress_log_stream(spark, folder, f"{work}/out", f"{work}/ck", files_per_trigger=2)
    got = ingest.latest_progress(spark, f"{work}/out")
    expected = progress.chunk_progress(spark, tables)
    assert_same(got, expected.collect(), expected.columns)


def test_progress_stream_reads_only_new_rows_and_survives_a_broken_trigger(spark):
    tables = data_dir("odd")
    table = pq.read_table(f"{tables}/commit_log.parquet")
    folder, work = fresh("log-"), fresh("progress-")
    run = lambda: ingest.progress_log_stream(spark, folder, f"{work}/out", f"{work}/ck")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{folder}/a.parquet")
    run()
    os.remove(f"{folder}/a.parquet")  # what was counted is not read again
    pq.write_table(table.slice(half - 50), f"{folder}/b.parquet")  # 50 rows come once more
    run()
    expected = progress.chunk_progress(spark, tables)
    assert_same(ingest.latest_progress(spark, f"{work}/out"), expected.collect(), expected.columns)
    # A snapshot that broke off is not read.
    os.makedirs(f"{work}/out/epoch=99")
    assert_same(ingest.latest_progress(spark, f"{work}/out"), expected.collect(), expected.columns)


def test_checkpoint_merge_is_idempotent(spark):
    tables = data_dir("odd")
    merged = progress.checkpoint_upsert(spark, tables)
    log = progress._log(spark, tables)
    again = progress.merge_checkpoints(merged, log).select(*merged.columns)
    assert_same(again, merged.collect())
    assert merged.count() == merged.select("run_id", "worker_id").distinct().count()


def test_export_is_sorted_binary_with_newlines(spark):
    tables = data_dir("sf0.01")
    out = load.export_event_ids(spark, tables).orderBy("line_no").collect()
    ids = sorted(pq.read_table(f"{tables}/event_store.parquet", columns=["event_id"]).column(0).to_pylist(),
                 key=lambda s: s.encode("utf-8"))
    assert [r.event_id for r in out] == ids
    assert [r.line_no for r in out] == list(range(1, len(ids) + 1))


def test_load_gives_the_same_rows_with_the_store_id_filter(spark):
    """Forcing the runtime id filter on the store scan (as on a large store) changes no
    row of a load, on the regular and the odd tables."""
    from eventide import session

    forced = {
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1B",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for scale in ("sf0.01", "odd"):
        tables = data_dir(scale)
        plain = load.backfill_load(spark, tables).drop("ingested_at").collect()
        with session.conf_scope(spark, forced):
            filtered = load.backfill_load(spark, tables).drop("ingested_at").collect()
        assert sorted(plain, key=str) == sorted(filtered, key=str)
