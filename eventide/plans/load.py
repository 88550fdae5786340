"""Load jobs: landed pages into the event store, with progress, quarantine and checks.

Each job writes below a fresh folder of the shared work area (``spark.checkpoint.dir``)
and returns what it wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import session
from eventide.operators import chunks as C
from eventide.operators import dedupe as D
from eventide.operators import ordered
from eventide.operators import pages as P
from eventide.operators import replay as R
from eventide.operators import store as S
from eventide.operators import withdraw as W
from eventide.operators.sizing import broadcast_if_small
from eventide.sources import landed

log = logging.getLogger(__name__)

# Run whose landed pages the append example loads by default.
DEFAULT_BATCH_RUN = "r-20260203-a"
# Pages fetched at or after this time count as not yet loaded by the incremental load.
DEFAULT_SINCE = "2026-02-03T00:00:00Z"


def _store_for(spark: SparkSession, tables_dir: str, purpose: str) -> S.EventStore:
    session.prepare(spark)
    return S.EventStore(spark, session.new_work_dir(spark, purpose),
                        base=landed.table_path(tables_dir, "event_store"))


def backfill_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed page into a new event store over the given one; returns the
    appended rows. Loading the same pages again appends nothing."""
    store = _store_for(spark, tables_dir, "backfill_load")
    pages = landed.feed_pages(spark, tables_dir)
    batch = store.next_batch_id()
    fetched, inserted = S.load_pages(store, pages, batch)
    log.info("backfill batch %d into %s: %d items fetched, %d rows inserted",
             batch, store.path, fetched, inserted)
    return S.batch_rows(store, batch)


def incremental_load(spark: SparkSession, tables_dir: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Load only pages fetched at or after ``since`` into the existing store.

    The time filter is pushed into the Parquet scan; older pages are taken as loaded.
    """
    store = _store_for(spark, tables_dir, "incremental_load")
    since_ts = dt.datetime.fromisoformat(since.replace("Z", "+00:00"))
    pages = landed.feed_pages(spark, tables_dir).where(F.col("fetched_at") >= F.lit(since_ts))
    batch = store.next_batch_id()
    fetched, inserted = S.load_pages(store, pages, batch)
    log.info("incremental batch %d since %s: %d items fetched, %d rows inserted",
             batch, since, fetched, inserted)
    return S.batch_rows(store, batch)


def _loaded(spark: SparkSession, tables_dir: str, purpose: str) -> S.EventStore:
    """A store over the given one after all committed loads, each a batch of its own."""
    store = _store_for(spark, tables_dir, purpose)
    ran = R.apply_loads(store, landed.feed_pages(spark, tables_dir), landed.load_batches(spark, tables_dir))
    log.info("ran %d loads into %s", ran, store.path)
    return store


def load_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of every committed load: its pages, what it fetched and inserted, and what it rejected why.

    Loads run one after another in the order of their commits, each over the pages of
    its window, so a load that repeats another inserts nothing. Loads that broke off have
    no row. The counts come from the page log and the rejects that the loads wrote.
    """
    store = _loaded(spark, tables_dir, "load_batch_report")
    logged = store.log().groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_usable"), F.sum("fetched").alias("fetched"), F.sum("inserted").alias("inserted"))
    reasons = [*R.PAGE_REASONS, *R.ITEM_REASONS]
    rejected = store.read("rejects").groupBy("batch_id").agg(*[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
    loads = landed.load_batches(spark, tables_dir).where("committed_at is not null").withColumn("batch_id", F.col("load_id"))
    counts = loads.join(logged, "batch_id", "left").join(rejected, "batch_id", "left").na.fill(
        0, ["_usable", "fetched", "inserted", *reasons])
    pages = (F.col("_usable") + F.col("http_error") + F.col("bad_body")).alias("pages")
    return counts.select("load_id", "committed_at", pages, *R.PAGE_REASONS, "fetched", "inserted", *R.ITEM_REASONS)


def compact_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event store after all committed loads, with their small batches merged into few files.

    ``load_id`` names the load that appended a row and is null for rows that were there
    before; such a row's ``ingested_at`` is the load's commit time. Merging changes no row.
    """
    store = _loaded(spark, tables_dir, "compact_store")
    log.info("merged %d batches of %s", store.merge(), store.path)
    appended = store.appended().select(*S.STORE_COLUMNS, F.col("batch_id").alias("load_id"))
    return store.base_rows().select(*S.STORE_COLUMNS, F.lit(None).cast("long").alias("load_id")).unionByName(appended)


def withdraw_pages(spark: SparkSession, tables_dir: str, bad_from: str = "2026-02-01T11:05:00Z",
                   bad_until: str = "2026-02-01T11:10:00Z") -> DataFrame:
    """Load all landed pages, then take those fetched in ``[bad_from, bad_until)`` back out.

    Returns the events that lost their row, or got that of a sound page. The store
    then holds what a load without the faulty pages gives.
    """
    store, pages = _store_for(spark, tables_dir, "withdraw_pages"), landed.feed_pages(spark, tables_dir)
    S.load_pages(store, pages, store.next_batch_id())
    low, high = (F.lit(dt.datetime.fromisoformat(at.replace("Z", "+00:00"))) for at in (bad_from, bad_until))
    faulty = pages.where((F.col("fetched_at") >= low) & (F.col("fetched_at") < high))
    return W.withdraw_pages(store, pages, faulty).select("event_id", "action", "page_id", "pos", "timestamp_ms")


def append_events(spark: SparkSession, tables_dir: str, batch_run: str = DEFAULT_BATCH_RUN) -> DataFrame:
    """Append one run's valid landed events (no range filter) to the event store.

    Returns the table after the append with ``is_new`` marking inserted rows.
    Appending the same batch again inserts nothing.
    """
    store = _store_for(spark, tables_dir, "append_events")
    pages = landed.feed_pages(spark, tables_dir).where(F.col("run_id") == batch_run)
    events = P.landed_events(pages, payload=True)
    winners = D.dedupe_events(events, carry=("timestamp_ms", "payload")).select(
        "event_id", "timestamp_ms", "payload"
    )
    batch = store.next_batch_id()
    inserted = store.append(winners, batch)
    log.info("appended batch %d of run %s: %d rows inserted", batch, batch_run, inserted)
    marked = store.appended().select(
        "event_id", "timestamp_ms", (F.col("batch_id") == batch).alias("is_new")
    )
    base = store.base_rows().select("event_id", "timestamp_ms", F.lit(False).alias("is_new"))
    return base.unionByName(marked)


def quarantine(pages: DataFrame, stored_ids: DataFrame, work: str) -> DataFrame:
    """Every landed page or item that one load of ``pages`` rejects: page_id, pos, reason, raw.

    Pages (pos null) are rejected as 'http_error' or 'bad_body', items by the rules of
    ``judge_pages`` and as 'repeat' (not the copy the load keeps) or 'stored' (the id is
    stored already). Bodies are parsed once, into a table below ``work``.
    """
    judged, items = R.judge_pages(pages, f"{work}/stage")
    kept = items.where("reason is null").withColumn("turn", F.lit(0))
    runner = kept.sparkSession
    with session.conf_scope(runner, session.id_filter_conf(runner, items.count())):
        R.settle(kept, stored_ids).write.parquet(f"{work}/settled")
    settled = runner.read.parquet(f"{work}/settled").drop("turn")
    late = kept.join(settled, "event_id").withColumn("reason", R.late_reason())
    cols = ["page_id", "pos", "reason", "raw"]
    return judged.select(*cols).unionByName(items.select(*cols)).unionByName(late.select(*cols)).where("reason is not null")


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every rejected page or item to a quarantine table and return it.

    The rejects per reason, the job report, are the table grouped by reason.
    """
    session.prepare(spark)
    work = session.new_work_dir(spark, "quarantine")
    rejects = quarantine(landed.feed_pages(spark, tables_dir),
                         landed.event_store(spark, tables_dir).select("event_id"), work)
    rejects.write.parquet(f"{work}/table")
    table = spark.read.parquet(f"{work}/table")
    # One row per reason: the job report of what was rejected and why.
    report = {r.reason: r.n for r in table.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    log.info("quarantined in %s: %s", work, report)
    return table


def reject_reasons_by_chunk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected items per run, chunk and reason (null run and chunk form a group)."""
    session.prepare(spark)
    pages = landed.feed_pages(spark, tables_dir)
    work = session.new_work_dir(spark, "reject_reasons")
    rejects = quarantine(pages, landed.event_store(spark, tables_dir).select("event_id"), work)
    chunk_of_page = P.distinct_pages(pages.select("page_id", "run_id", "chunk_id"))
    items = rejects.where(F.col("pos").isNotNull()).join(chunk_of_page, "page_id")
    return items.groupBy("run_id", "chunk_id", "reason").agg(F.count(F.lit(1)).alias("items"))


def feed_to_store_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: distinct ids a load keeps, how many the store already has, how many are new."""
    session.prepare(spark)
    # Only distinct ids are counted, which exact page copies cannot change, so the
    # copies are not removed first (that would shuffle every body).
    pages = landed.feed_pages(spark, tables_dir)
    usable = P.normalize_pages(pages).where((F.col("http_status") == 200) & (F.col("shape") != "invalid"))
    kept = P.to_events(P.explode_events(usable), payload=False).where(P.in_chunk())
    ids = kept.select("run_id", "event_id").distinct()
    stored = landed.event_store(spark, tables_dir).select("event_id").withColumn("_s", F.lit(1))
    joined = ids.join(stored, "event_id", "left")
    return joined.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("kept_ids"), F.count("_s").alias("already_stored")
    ).withColumn("new_ids", F.col("kept_ids") - F.col("already_stored"))


def validate_landed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of landed page rows against the layout and each other, one row each."""
    session.prepare(spark)
    raw = landed.feed_pages(spark, tables_dir).withColumn("_has_body", F.col("body").isNotNull())
    # Copies are exact, so one row per page_id carries every check but 'copies'.
    rows = raw.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.first(c).alias(c) for c in ("run_id", "chunk_id", "chunk_start_ts", "chunk_end_ts",
                                        "http_status")],
        F.bool_or("_has_body").alias("_any_body"),
        F.bool_and("_has_body").alias("_all_body"),
    )
    runs = landed.ingest_runs(spark, tables_dir)
    known = broadcast_if_small(runs.select("run_id", F.col("chunk_count").alias("_n")))
    layout = broadcast_if_small(C.chunk_layout(runs).select(
        F.col("run_id").alias("_lrun"), F.col("chunk_id").alias("_cid"),
        F.col("chunk_start_ts").alias("_cs"), F.col("chunk_end_ts").alias("_ce"),
    ))
    joined = rows.join(known, "run_id", "left").join(
        layout, (F.col("run_id") == F.col("_lrun")) & (F.col("chunk_id") == F.col("_cid")), "left"
    )
    run_set = F.col("run_id").isNotNull()
    problems = F.array_compact(F.array(
        F.when(F.col("_rows") > 1, F.lit("copies")),
        F.when(run_set & (F.col("chunk_id").isNull() | F.col("chunk_start_ts").isNull()
                          | F.col("chunk_end_ts").isNull()), F.lit("run_without_chunk")),
        F.when(~run_set & F.col("chunk_id").isNotNull(), F.lit("chunk_without_run")),
        F.when(run_set & F.col("_n").isNull(), F.lit("unknown_run")),
        F.when(run_set & F.col("_n").isNotNull() & F.col("chunk_id").isNotNull() & (
            F.col("_cid").isNull()
            | F.coalesce(F.col("chunk_start_ts") != F.col("_cs"), F.lit(False))
            | F.coalesce(F.col("chunk_end_ts") != F.col("_ce"), F.lit(False))
        ), F.lit("bounds_mismatch")),
        F.when((F.col("http_status") == 200) & ~F.col("_all_body"), F.lit("ok_without_body")),
        F.when(F.col("http_status").isNull() & F.col("_any_body"), F.lit("body_without_status")),
    ))
    return joined.select("page_id", F.explode(problems).alias("problem")).distinct()


def export_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    r"""Write every stored id in ascending binary order, one per line, to a text file.

    A range-partitioned sort writes part files whose name order is the id order, so
    the file set read in name order is the sorted list. Returns the ids with line_no.
    Line breaks within an id are written as ``\n`` and ``\r``, and a backslash as two.
    """
    session.prepare(spark)
    out = session.new_work_dir(spark, "export_event_ids")
    ids = landed.event_store(spark, tables_dir).select("event_id")
    # Strings compare by their UTF-8 bytes, which is the required binary order.
    ordered_ids = ids.orderBy("event_id")
    escaped = F.col("event_id")
    for raw, text in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        escaped = F.replace(escaped, F.lit(raw), F.lit(text))
    ordered_ids.select(escaped.alias("event_id")).write.text(out)

    def breaks(part):
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    # Two backslashes are one; what stands between such pairs holds the line breaks.
    parts = F.split("event_id", r"\\\\", -1)
    return numbered_lines(spark, out).withColumn("event_id", F.array_join(F.transform(parts, breaks), "\\"))


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read an exported id list back with its 1-based line number.

    Files are taken in name order and lines in file order. Within one read split the
    generated row ids are consecutive, so each split's offset is the count of lines in
    the splits before it, taken from a small per-split summary.
    """
    lines = spark.read.text(folder).select(
        F.col("value").alias("event_id"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    splits = lines.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    from pyspark.sql import Window

    # One row per file split: the summary is small.
    w = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_block", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off")
    )
    return lines.join(offsets, ["_file", "_block"]).select(
        (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("long").alias("line_no"),
        "event_id",
    )
