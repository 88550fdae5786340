"""Streaming jobs run to completion over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide import session
from eventide.operators import store as S
from eventide.sources import landed
from eventide.streaming import ingest


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load as a stream over landed pages; returns the rows appended to the store."""
    session.prepare(spark)
    work = session.new_work_dir(spark, "ingest_stream")
    store = S.EventStore(spark, f"{work}/store", base=landed.table_path(tables_dir, "event_store"))
    ingest.ingest_pages_stream(spark, landed.table_path(tables_dir, "feed_pages"), store,
                               f"{work}/checkpoint")
    return store.appended().select(*S.STORE_COLUMNS)


def dedupe_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid event id once over a stream of landed pages."""
    session.prepare(spark)
    work = session.new_work_dir(spark, "dedupe_stream")
    ingest.dedupe_pages_stream(spark, landed.table_path(tables_dir, "feed_pages"),
                               f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def progress_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-chunk progress kept current by a stream over the commit log."""
    session.prepare(spark)
    work = session.new_work_dir(spark, "progress_stream")
    ingest.progress_log_stream(spark, landed.table_path(tables_dir, "commit_log"),
                               f"{work}/out", f"{work}/checkpoint")
    return ingest.latest_progress(spark, f"{work}/out")
