"""Structured Streaming jobs over landed page files and the commit log.

Landed pages arrive as Parquet files. Streams read them with a declared schema, a
bounded number of files per trigger and a checkpoint in the shared work area, and run
with ``availableNow`` so a job processes what has landed and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import session
from eventide.operators import pages as P
from eventide.operators import progress as G
from eventide.operators import store as S
from eventide.sources.landed import COMMIT_LOG_SCHEMA, FEED_PAGES_SCHEMA

# Landed files each trigger reads at most.
DEFAULT_FILES_PER_TRIGGER = 16
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_path(path: str) -> str:
    """A folder streams as is; a single file is named through a one-file glob, because
    a file stream source lists folders or glob patterns."""
    if path.endswith(".parquet") and "*" not in path:
        return path[:-1] + "[t]"
    return path


def read_landed_pages(spark: SparkSession, path: str, files_per_trigger: int) -> DataFrame:
    """Stream of landed page rows from the Parquet files under ``path`` in arrival order."""
    return (
        spark.readStream.schema(FEED_PAGES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(stream_path(path))
    )


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_pages_stream(spark: SparkSession, pages_path: str, store: S.EventStore,
                        checkpoint: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> None:
    """Load landed pages into ``store`` as a stream, exactly once.

    Each trigger is one store batch numbered by the stream's own batch id. Its rows and page
    log appear together, and a trigger replayed after a restart finds its batch stored
    and changes nothing, or runs anew if it had not come that far.
    A trigger's events are checked against the store as it stands, so an id is never
    appended twice however late a copy lands.
    """
    session.prepare(spark)
    stream = read_landed_pages(spark, pages_path, files_per_trigger)

    def load_trigger(batch: DataFrame, batch_id: int) -> None:
        S.load_pages(store, batch, batch_id)

    _run(stream.writeStream.foreachBatch(load_trigger), checkpoint)


def dedupe_pages_stream(spark: SparkSession, pages_path: str, out: str, checkpoint: str,
                        files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> None:
    """Emit each valid event id once over a stream of landed pages into Parquet at ``out``.

    The seen ids are streaming state with no watermark: a newest-first feed makes older
    events look late, so no copy may be dropped for its age. State lives in the
    checkpoint (RocksDB, so it need not fit in memory) and survives restarts; the file
    sink's own log makes output exactly once.
    """
    session.prepare(spark)
    stream = read_landed_pages(spark, pages_path, files_per_trigger)
    events = P.to_events(P.explode_events(P.normalize_pages(stream)), payload=True)
    unique = events.select("event_id", "timestamp_ms", "payload").dropDuplicates(["event_id"])
    with session.conf_scope(spark, {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER}):
        _run(unique.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)


def progress_log_stream(spark: SparkSession, log_path: str, out: str, checkpoint: str,
                        files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> None:
    """Keep per-chunk progress current while the commit log grows.

    A log row counts once for its batch_id, and once for its page if no earlier row of
    the chunk named that page. Both are kinds of keys that one ``dropDuplicates`` remembers
    across triggers and restarts, so a trigger handles new rows only: it reduces them to a
    partial state per chunk and merges that with the state after the trigger before,
    however long the log is. Each trigger writes a snapshot ``out/epoch=N``;
    the newest complete one is the current progress table.
    """
    session.prepare(spark)
    log = spark.readStream.schema(COMMIT_LOG_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(stream_path(log_path))
    page = F.struct("run_id", "chunk_id", "page_seq")
    no_page, no_batch = F.lit(None).cast("struct<run_id:string,chunk_id:int,page_seq:bigint>"), F.lit(None).cast("long")
    keys = F.array(F.struct(F.col("batch_id").alias("batch"), no_page.alias("page")),
                   F.struct(no_batch.alias("batch"), page.alias("page")))
    stream = log.withColumn("_key", F.explode(keys)).dropDuplicates(["_key"])

    def update(batch: DataFrame, epoch: int) -> None:
        done = _epochs(spark, out)
        if epoch in done:
            return
        state = G.chunk_state(batch, commit=F.col("_key.page").isNull(), page=F.col("_key.page").isNotNull())
        if done:
            before = spark.read.schema(state.schema).parquet(f"{out}/epoch={max(done)}")
            state = G.merged_state(before.unionByName(state))
        state.write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    with session.conf_scope(spark, {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER}):
        _run(stream.writeStream.foreachBatch(update), checkpoint)


def _epochs(spark: SparkSession, out: str) -> list[int]:
    """Triggers whose snapshots below ``out`` are complete."""
    names = [name for name in S._listed(spark, out) if name.startswith("epoch=")]
    # Only the newest can be incomplete.
    found = sorted(int(name.split("=")[1]) for name in names)
    return found if not found or S._exists(spark, f"{out}/epoch={found[-1]}/_SUCCESS") else found[:-1]


def latest_progress(spark: SparkSession, out: str) -> DataFrame | None:
    """The newest progress table written by ``progress_log_stream`` (None if none)."""
    done = _epochs(spark, out)
    return G.state_progress(spark.read.parquet(f"{out}/epoch={done[-1]}")) if done else None
