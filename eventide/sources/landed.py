"""Declared schemas and readers for the landed ingestion tables.

Reading with a declared schema keeps jobs independent of whatever the files happen to
infer, and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_PAGES_SCHEMA = (
    "page_id long, run_id string, chunk_id int, chunk_start_ts long, chunk_end_ts long, "
    "page_seq long, request_cursor string, http_status int, fetched_at timestamp, body string"
)
COMMIT_LOG_SCHEMA = (
    "run_id string, batch_id long, chunk_id int, chunk_start_ts long, chunk_end_ts long, "
    "page_seq long, next_cursor string, last_ts long, fetched long, inserted long, "
    "exhausted boolean, committed_at timestamp"
)
CHECKPOINTS_SCHEMA = (
    "worker_id int, run_id string, chunk_start_ts long, chunk_end_ts long, cursor string, "
    "last_ts long, fetched_count long, inserted_count long, status string, updated_at timestamp"
)
INGEST_RUNS_SCHEMA = (
    "run_id string, range_lo long, range_hi long, chunk_count int, page_limit int, "
    "started_at timestamp, finished_at timestamp"
)
LOAD_BATCHES_SCHEMA = (
    "load_id long, fetched_from timestamp, fetched_until timestamp, committed_at timestamp"
)
EVENT_STORE_SCHEMA = "event_id string, timestamp_ms long, payload string, ingested_at timestamp"

SCHEMAS = {
    "feed_pages": FEED_PAGES_SCHEMA,
    "commit_log": COMMIT_LOG_SCHEMA,
    "chunk_checkpoints": CHECKPOINTS_SCHEMA,
    "ingest_runs": INGEST_RUNS_SCHEMA,
    "load_batches": LOAD_BATCHES_SCHEMA,
    "event_store": EVENT_STORE_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_pages")


def commit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "commit_log")


def chunk_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chunk_checkpoints")


def ingest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingest_runs")


def event_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_store")


def load_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_batches")
