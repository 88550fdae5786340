"""Monitoring jobs over the commit log, the checkpoint table and the run layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide import session
from eventide.functions.tokens import decode_token_ts
from eventide.operators import chunks as C
from eventide.operators import ordered
from eventide.operators import progress as G
from eventide.operators.sizing import broadcast_if_small
from eventide.sources import landed

# Events the monitor expects in total when no other target is given.
DEFAULT_TARGET = 3_000_000
# Minutes without a commit after which an unfinished chunk counts as stalled.
DEFAULT_IDLE_MINUTES = 15


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return G.distinct_commits(landed.commit_log(spark, tables_dir))


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broadcast_if_small(landed.ingest_runs(spark, tables_dir))


def commit_log_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One canonical log row per committed page: the first commit wins."""
    session.prepare(spark)
    log = landed.commit_log(spark, tables_dir)
    first = F.min(F.struct(
        "committed_at", "batch_id", "fetched", "inserted", "last_ts", "next_cursor", "exhausted"
    )).alias("_f")
    grouped = log.groupBy("run_id", "chunk_id", "page_seq").agg(
        first, F.count_distinct("batch_id").alias("commits"), F.count(F.lit(1)).alias("rows")
    )
    return grouped.select(
        "run_id", "chunk_id", "page_seq",
        *[F.col(f"_f.{c}").alias(c) for c in
          ("batch_id", "fetched", "inserted", "last_ts", "next_cursor", "exhausted")],
        "commits", "rows",
    )


def log_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages logged more than once: replayed copies versus re-commits after restarts."""
    session.prepare(spark)
    log = landed.commit_log(spark, tables_dir)
    grouped = log.groupBy("run_id", "chunk_id", "page_seq").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("batch_id").alias("batches")
    )
    return grouped.where(F.col("rows") > 1).select(
        "run_id", "chunk_id", "page_seq", "rows", "batches",
        (F.col("rows") - F.col("batches")).alias("replayed_rows"),
        (F.col("batches") - 1).alias("recommits"),
    )


def chunk_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every chunk in the log, with a derived status."""
    return G.chunk_progress(_log(spark, tables_dir))


def ingest_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: totals, active chunks, first and last commit, seconds since the start."""
    totals = G.run_totals(_log(spark, tables_dir))
    runs = _runs(spark, tables_dir).select("run_id", "started_at")
    return totals.join(runs, "run_id", "left").select(
        "run_id", "total_fetched", "total_inserted", "active_chunks", "first_commit_at",
        "last_commit_at",
        G.seconds_between(F.col("last_commit_at"), F.col("started_at")).alias("elapsed_seconds"),
    )


def running_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative counts after each committed page and the carried position."""
    return G.running_progress(_log(spark, tables_dir)).withColumnRenamed(
        "carried_last_ts", "carried_last_ts"
    )


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = _runs(spark, tables_dir).select("run_id", "started_at")
    return _log(spark, tables_dir).select(
        "run_id", "chunk_id", "batch_id", "committed_at", "inserted"
    ).join(runs, "run_id")


def throughput_ema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: inserted events per second between commits, smoothed with alpha 0.2."""
    rates = G.throughput_ema(_samples(spark, tables_dir), ["run_id"])
    return rates.select("run_id", "batch_id", "sampled_at", "total_inserted", "rate", "ema")


def completion_eta(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """Seconds left to ``target`` events at each throughput sample."""
    rates = G.throughput_ema(_samples(spark, tables_dir), ["run_id"])
    return G.completion_eta(rates, target).select(
        "run_id", "batch_id", "total_inserted", "ema", "eta_seconds"
    )


def chunk_throughput_ema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed insert rate per chunk, to spot slow workers."""
    rates = G.throughput_ema(_samples(spark, tables_dir), ["run_id", "chunk_id"])
    return rates.select(
        "run_id", "chunk_id", "batch_id", "sampled_at", "total_inserted", "rate", "ema"
    )


def progress_snapshot(spark: SparkSession, tables_dir: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """Monitor snapshot per run: totals, chunk states, uptime, smoothed rate and ETA."""
    totals = G.run_totals(_log(spark, tables_dir))
    runs = _runs(spark, tables_dir).select("run_id", "started_at")
    rates = G.completion_eta(G.throughput_ema(_samples(spark, tables_dir), ["run_id"]), target)
    last = rates.groupBy("run_id").agg(
        F.max_by(F.struct("ema", "eta_seconds"), F.struct("committed_at", "batch_id")).alias("_l")
    )
    out = totals.join(runs, "run_id", "left").join(last, "run_id", "left")
    return out.select(
        "run_id", "total_fetched", "total_inserted", "active_chunks", "done_chunks",
        G.seconds_between(F.col("last_commit_at"), F.col("started_at")).alias("uptime_seconds"),
        F.col("_l.ema").alias("rate_ema"), F.col("_l.eta_seconds").alias("eta_seconds"),
    )


def inserted_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and UTC minute: pages, inserted events and the running total."""
    log = _log(spark, tables_dir)
    per_minute = log.groupBy("run_id", F.date_trunc("minute", "committed_at").alias("minute")).agg(
        F.count(F.lit(1)).alias("pages"), F.sum("inserted").alias("inserted")
    )
    # One row per run and minute: a run's minutes are few, so this window is small.
    w = Window.partitionBy("run_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return per_minute.withColumn("cum_inserted", F.sum("inserted").over(w))


def stalled_chunks(spark: SparkSession, tables_dir: str,
                   idle_minutes: int = DEFAULT_IDLE_MINUTES) -> DataFrame:
    """Unfinished chunks whose last commit is more than ``idle_minutes`` before the
    run's latest commit."""
    flags = G.chunk_flags(_log(spark, tables_dir))
    clock = flags.groupBy("run_id").agg(F.max("last_commit_at").alias("_clock"))
    joined = flags.join(clock, "run_id")
    idle = G.seconds_between(F.col("_clock"), F.col("last_commit_at"))
    return joined.where(~F.col("exhausted") & (idle > idle_minutes * 60.0)).select(
        "run_id", "chunk_id", "last_commit_at", idle.alias("idle_seconds")
    )


def with_token_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position carried by every logged next cursor, null when it does not decode."""
    return _log(spark, tables_dir).select(
        "batch_id", "next_cursor", decode_token_ts(F.col("next_cursor")).alias("token_ts")
    )


def validate_commit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows that show impossible progress, one row per batch and problem."""
    session.prepare(spark)
    log = landed.commit_log(spark, tables_dir)
    layout = broadcast_if_small(C.chunk_layout(landed.ingest_runs(spark, tables_dir)).select(
        "run_id", F.col("chunk_id").alias("_cid"),
        F.col("chunk_start_ts").alias("_cs"), F.col("chunk_end_ts").alias("_ce"),
        F.col("chunk_count").alias("_n"), F.lit(True).alias("_known"),
    ))
    known = broadcast_if_small(landed.ingest_runs(spark, tables_dir).select(
        "run_id", "chunk_count"))
    rows = log.join(known, "run_id", "left").join(
        layout, (log["run_id"] == layout["run_id"]) & (log["chunk_id"] == layout["_cid"]), "left"
    ).drop(layout["run_id"])
    problems = F.array_compact(F.array(
        F.when(F.col("chunk_count").isNull(), F.lit("unknown_run")),
        F.when(F.col("chunk_count").isNotNull() & (
            F.col("_known").isNull()
            | (F.col("chunk_start_ts") != F.col("_cs")) | (F.col("chunk_end_ts") != F.col("_ce"))
        ), F.lit("bounds_mismatch")),
        F.when((F.col("fetched") < 0) | (F.col("inserted") < 0), F.lit("negative_count")),
        F.when(F.col("inserted") > F.col("fetched"), F.lit("inserted_gt_fetched")),
        F.when(F.col("exhausted") & F.col("next_cursor").isNotNull(), F.lit("exhausted_with_cursor")),
        F.when(~F.col("exhausted") & F.col("next_cursor").isNull(), F.lit("open_without_cursor")),
    ))
    return rows.select("batch_id", F.explode(problems).alias("problem")).distinct()


def checkpoint_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each saved checkpoint resumes: its cursor's time, its last time, or the end."""
    session.prepare(spark)
    cp = landed.chunk_checkpoints(spark, tables_dir).dropDuplicates(["run_id", "worker_id"])
    cursor_ts = decode_token_ts(F.col("cursor"))
    return cp.select(
        "run_id", "worker_id", cursor_ts.alias("cursor_ts"),
        F.coalesce(cursor_ts, F.col("last_ts"), F.col("chunk_end_ts")).alias("resume_ts"),
        F.when(cursor_ts.isNotNull(), F.lit("cursor"))
        .when(F.col("last_ts").isNotNull(), F.lit("last_ts"))
        .otherwise(F.lit("chunk_end")).alias("source"),
    )


def layout_reset_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each run's layout differs from the previous run's (progress not reusable)."""
    session.prepare(spark)
    runs = landed.ingest_runs(spark, tables_dir)
    # ingest_runs holds one row per run and stays small; one ordered window over it.
    w = Window.orderBy("started_at", "run_id")
    prev = F.lag(F.struct("run_id", "range_lo", "range_hi", "chunk_count")).over(w)
    out = runs.withColumn("_p", prev)
    changed = (
        (F.col("_p.range_lo") != F.col("range_lo")) | (F.col("_p.range_hi") != F.col("range_hi"))
        | (F.col("_p.chunk_count") != F.col("chunk_count"))
    )
    return out.select(
        "run_id", F.col("_p.run_id").alias("prev_run_id"),
        F.coalesce(F.col("_p").isNotNull() & changed, F.lit(False)).alias("reset_needed"),
    )


def chunk_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's inclusive range split into equal-width half-open chunks."""
    session.prepare(spark)
    return C.chunk_layout(landed.ingest_runs(spark, tables_dir)).select(
        "run_id", "chunk_id", "chunk_start_ts", "chunk_end_ts"
    )


def chunk_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chunk of every run: committed position, time covered and left, and an
    estimate of the pages still to fetch at the chunk's own pace."""
    layout = C.chunk_layout(_runs(spark, tables_dir))
    return G.chunk_lag(layout, _log(spark, tables_dir)).select(
        "run_id", "chunk_id", "chunk_start_ts", "chunk_end_ts", "status", "pages",
        "position_ts", "covered_ms", "remaining_ms", "covered_share", "est_pages_left",
        "updated_at",
    )


def forge_chunk_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The starting cursor of every chunk: a token that seeks the feed to its end."""
    from eventide.functions import tokens as T

    session.prepare(spark)
    layout = C.chunk_layout(landed.ingest_runs(spark, tables_dir))
    cursor = T.encode_token(
        F.lit(T.FORGED_TOKEN_ID), F.col("chunk_end_ts"), F.lit(T.TOKEN_VERSION),
        F.lit(T.TOKEN_EXPIRY_MS),
    )
    return layout.select("run_id", "chunk_id", "chunk_end_ts", cursor.alias("cursor"))


def resume_backfill(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Per chunk of a run: skip it, continue from the saved position, or start at its end."""
    log = _log(spark, tables_dir)
    runs = landed.ingest_runs(spark, tables_dir)
    if run_id is None:
        chosen = runs.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(1)
    else:
        chosen = runs.where(F.col("run_id") == run_id)
    layout = C.chunk_layout(chosen).select("run_id", "chunk_id", "chunk_start_ts", "chunk_end_ts")
    return resume_plan(layout, log)


def resume_plan(layout: DataFrame, log: DataFrame) -> DataFrame:
    """Decide per chunk of ``layout`` how to resume from the deduplicated ``log``."""
    latest = F.struct("page_seq", "committed_at", "batch_id")
    state = log.groupBy("run_id", "chunk_id").agg(
        F.bool_or("exhausted").alias("_done"),
        F.max_by(F.struct("next_cursor", "page_seq"), latest).alias("_last"),
        F.max_by("last_ts", F.when(F.col("last_ts").isNotNull(), latest)).alias("_last_ts"),
    )
    joined = layout.join(state, ["run_id", "chunk_id"], "left")
    action = (
        F.when(F.col("_done"), F.lit("skip"))
        .when(F.col("_last").isNotNull(), F.lit("continue"))
        .otherwise(F.lit("start"))
    )
    a = F.col("action")
    return joined.withColumn("action", action).select(
        "run_id", "chunk_id", "chunk_start_ts", "chunk_end_ts", "action",
        F.when(a == "continue", F.col("_last.next_cursor")).alias("resume_cursor"),
        F.when(a == "continue", F.coalesce("_last_ts", "chunk_end_ts"))
        .when(a == "start", F.col("chunk_end_ts")).alias("resume_ts"),
        F.when(a == "continue", F.col("_last.page_seq") + 1)
        .when(a == "start", F.lit(0).cast("long")).alias("next_page_seq"),
    )


CHECKPOINT_COLUMNS = [
    "run_id", "worker_id", "chunk_start_ts", "chunk_end_ts", "cursor", "last_ts",
    "fetched_count", "inserted_count", "status", "updated_at",
]


def merge_checkpoints(checkpoints: DataFrame, log: DataFrame) -> DataFrame:
    """Merge a deduplicated commit log into the checkpoint table, one row per chunk.

    A chunk's new log rows are those committed after its checkpoint was saved (all
    rows when it has none). Without new rows the checkpoint stays as it is; otherwise
    counts add the new sums, the cursor is the last new row's, the position is the last
    non-null new ``last_ts`` (else the saved one), the status turns 'completed' when a
    new row is exhausted, and ``updated_at`` is the latest new commit. Merging the same
    log again changes nothing.
    """
    keys = ["run_id", "chunk_id"]
    cp = checkpoints.dropDuplicates(["run_id", "worker_id"]).withColumnRenamed("worker_id", "chunk_id")
    saved = cp.select(*keys, F.col("updated_at").alias("_saved_at"))
    rows = log.join(saved, keys, "left").where(
        F.col("_saved_at").isNull() | (F.col("committed_at") > F.col("_saved_at"))
    )
    order = F.struct(*[F.col(c) for c in G.PAGE_ORDER])
    new = rows.groupBy(*keys).agg(
        F.max("chunk_start_ts").alias("_ns"), F.max("chunk_end_ts").alias("_ne"),
        F.sum("fetched").alias("_nf"), F.sum("inserted").alias("_ni"),
        F.max_by("next_cursor", order).alias("_nc"),
        F.max_by("last_ts", F.when(F.col("last_ts").isNotNull(), order)).alias("_nl"),
        F.bool_or("exhausted").alias("_nx"), F.max("committed_at").alias("_nu"),
    )
    both = cp.join(new, keys, "full")
    has_new = F.col("_nu").isNotNull()

    def pick(new_value, saved_value):
        return F.when(has_new, new_value).otherwise(saved_value)

    return both.select(
        "run_id", F.col("chunk_id").alias("worker_id"),
        F.coalesce("chunk_start_ts", "_ns").alias("chunk_start_ts"),
        F.coalesce("chunk_end_ts", "_ne").alias("chunk_end_ts"),
        pick(F.col("_nc"), F.col("cursor")).alias("cursor"),
        pick(F.coalesce("_nl", "last_ts"), F.col("last_ts")).alias("last_ts"),
        pick(F.coalesce("fetched_count", F.lit(0)) + F.col("_nf"), F.col("fetched_count")).alias("fetched_count"),
        pick(F.coalesce("inserted_count", F.lit(0)) + F.col("_ni"), F.col("inserted_count")).alias("inserted_count"),
        pick(F.when(F.col("_nx"), F.lit("completed")).otherwise(F.coalesce("status", F.lit("running"))),
             F.col("status")).alias("status"),
        pick(F.col("_nu"), F.col("updated_at")).alias("updated_at"),
    )


def checkpoint_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge commit log progress into a new version of the checkpoint table.

    The merged table replaces the checkpoint table in the work area (written, then read
    back); merging the same log into it again must leave it unchanged, which the job
    verifies on the written table.
    """
    log = _log(spark, tables_dir)
    out = session.new_work_dir(spark, "chunk_checkpoints")
    merged = merge_checkpoints(landed.chunk_checkpoints(spark, tables_dir), log)
    merged.select(*CHECKPOINT_COLUMNS).write.parquet(f"{out}/v=1")
    table = spark.read.schema(landed.CHECKPOINTS_SCHEMA).parquet(f"{out}/v=1")
    again = merge_checkpoints(table, log).select(*CHECKPOINT_COLUMNS)
    if again.exceptAll(table.select(*CHECKPOINT_COLUMNS)).limit(1).count():
        raise RuntimeError("merging the same log twice changed the checkpoint table")
    return table.select(*CHECKPOINT_COLUMNS)
